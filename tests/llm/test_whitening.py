"""Whitened embeddings against numpy and plain whole-number sums, on small random vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleflow.llm.whitening import covariance, fixed_point, whitened

SCHEMA = "vec_id bigint, v array<double>, x string, id string, p string"


def vectors(spark, found):
    return spark.createDataFrame([(i, v, "x", "i", "p") for i, v in enumerate(found)], SCHEMA)


def run(spark, found, scale=64, components=16, shift=0):
    x = F.transform(fixed_point(F.col("v"), scale), lambda v: v + shift)
    return whitened(vectors(spark, found).withColumn("v", x), "vec_id", "v", components).collect()


def test_covariance_is_exact():
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (40, 5))
    pairs = [int(((x[:, i] + x[:, j]) ** 2).sum()) for i in range(5) for j in range(i + 1, 5)]
    got = covariance(40, x.sum(axis=0).tolist(), [*(x**2).sum(axis=0).tolist(), *pairs])
    assert np.allclose(got, np.cov(x.T, bias=True), rtol=1e-14)


@pytest.mark.parametrize("scale, shift", [(64, 1_000_000), (2**32, 0)])
def test_components_match_numpy(spark, scale, shift):
    rng = np.random.default_rng(2)
    found = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    found += [found[0]] * 150 + [None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0], []]
    rows = run(spark, found, scale, 4, shift)
    x = [[int(np.floor(c * scale)) + shift for c in v] for v in found[:450]]
    distinct = np.array(x[:300], dtype=object)
    n, sums = 300, distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((distinct - distinct[0]).astype(float).T, bias=True))
    assert len(rows) == 450 * 4 and {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    sign = {}
    for r in rows:
        k = 6 - r.component
        z = [n * c - s for c, s in zip(x[r.vec_id], sums)]
        assert int(r.distance) == sum(c * c for c in z)
        want = float(np.array(z, dtype=float) / n @ axes[:, k] / np.sqrt(values[k]))
        if abs(want) > 1e-3:
            assert sign.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(abs(want) - abs(r.whitened)) < 1e-7 and abs(r.explained - values[k] / values.sum()) < 1e-9


def test_tables_without_variance(spark):
    assert run(spark, []) == [] and run(spark, [None, []]) == [] and run(spark, [[1.0, 2.0]] * 3) == []
    assert {r.component for r in run(spark, [[1.0, 5.0], [2.0, 5.0]])} == {1}
