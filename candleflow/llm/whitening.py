"""Whitening of embeddings: decorrelated components of equal variance, from exact covariances.

Vectors are whole numbers (fixed point), so every sum is exact, whatever the order
in which tasks add it up. Covariances come by polarisation: the squares of all
centred entries and of the sums of all pairs of entries are added up, and

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.

Entries are centred on the whole number next to their mean before squaring, and
the rest of the mean is taken off exactly. Tasks return one row per dimension and
pair; the driver gets their totals, which grow with the square of the dimensions
and not with the data, and finds the components.

Copies count once for mean and covariance, so a vector that a third of all rows
share has no more weight than others.

Defined results: null vectors, those with null entries, and those of another
length than most have no result; equal rows get equal results; components without
variance are left out, so a single vector has none; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.storage import stored

COMPONENTS = 16
LEAST_VARIANCE = 1e-12  # of a component, as a share of the greatest

_WHOLE = pa.decimal128(38, 0)


class Fit(NamedTuple):
    n: int
    sums: list[int]  # per dimension
    variances: np.ndarray  # of the components, falling
    axes: np.ndarray  # (dimensions, components), unit columns
    total: float  # variance over all dimensions


def fixed_point(vector: Column, scale: int) -> Column:
    """The entries times ``scale``, rounded down.

    Null for a null vector and for one with entries that are null, not finite or
    2**40 and more after scaling, whose squares could not be added up exactly.
    """
    entries = F.transform(vector, lambda c: c.cast("double") * scale)
    return F.when(F.forall(entries, lambda c: F.abs(c) < 2.0**40), F.transform(entries, lambda c: F.floor(c).cast("long")))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _exact(values: np.ndarray, most: int) -> np.ndarray:
    """The values in a type that holds whole numbers up to ``most``."""
    return values if most < 2**63 else values.astype(object)


def _greatest(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min())) if values.size else 0


def _totals(vectors: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors of what ``measure`` gives per batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(t["x"], dimensions)).astype(object) for t in batches if t.num_rows)
        values = [] if isinstance(total, int) else [Decimal(int(v)) for v in total]
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(values)), pa.int32()), "total": pa.array(values, _WHOLE)})

    partial = vectors.select("x").mapInArrow(add, "at int, total decimal(38,0)")
    return [int(r.total) for r in partial.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Per batch: the summed squares of all entries, then those of the sums of all pairs (0, 1), (0, 2), ..., (1, 2), ..."""

    def measure(x: np.ndarray) -> np.ndarray:
        y = x - centre
        y = _exact(y, 4 * _greatest(y) ** 2 * len(y))
        pairs = [((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(axis=0) for i in range(y.shape[1])]
        return np.concatenate([(y**2).sum(axis=0), *pairs])

    return measure


def covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from the sums of centred entries (``rest``) and of squares, each entry rounded once."""
    d = len(rest)
    spread = [n * squares[i] - rest[i] ** 2 for i in range(d)]  # n * n times the variance
    out, pairs = np.zeros((d, d)), iter(squares[d:])
    for i in range(d):
        out[i, i] = Fraction(spread[i], n * n)
        for j in range(i + 1, d):
            both = n * next(pairs) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = Fraction(both - spread[i] - spread[j], 2 * n * n)
    return out


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """The components of vectors ``x``, all of one length; None without vectors."""
    n, d = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not d:
        return None
    sums = _totals(distinct, d, lambda x: _exact(x, _greatest(x) * len(x)).sum(axis=0))
    centre = [s // n for s in sums]
    squares = _totals(distinct, d, _squares(np.array(centre)))
    v = covariance(n, [s - n * c for s, c in zip(sums, centre)], squares)
    variances, axes = np.linalg.eigh(v)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), 0)]
    return Fit(n, sums, variances[order], axes[:, order], float(np.trace(v)))


def _whiten(x: np.ndarray, found: Fit) -> np.ndarray:
    centre = [s // found.n for s in found.sums]
    rest = np.array([float(Fraction(s - found.n * c, found.n)) for s, c in zip(found.sums, centre)])
    return ((x - np.array(centre)) - rest) @ (found.axes / np.sqrt(found.variances))


def _distances(x: np.ndarray, found: Fit) -> np.ndarray:
    """Squared distance of n times each vector to the sums, in whole numbers."""
    centre = np.array([s // found.n for s in found.sums])
    rest = np.array([s - found.n * int(c) for s, c in zip(found.sums, centre)])
    y = x - centre
    y = _exact(y, len(rest) * (found.n * (_greatest(y) + 1)) ** 2)
    return ((found.n * y - rest) ** 2).sum(axis=1)


def identity_error(distinct: DataFrame, found: Fit) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at its worst entry."""
    k = len(found.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for t in batches:
            w = _whiten(_matrix(t["x"], len(found.sums)), found)
            total += w.T @ w
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(k * k), pa.int32()), "total": pa.array(total.ravel())})

    rows = distinct.select("x").mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    return max((abs(r.total / found.n - (r.at // k == r.at % k)) for r in rows), default=0.0)


def whitened(vectors: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: id, component (from 1, by falling variance), n, distance (squared, of n times
    the vector to the sum of all distinct vectors), whitened, explained (share of all variance) and identity_error.

    ``vector_column`` holds arrays of whole numbers, such as ``fixed_point`` gives.
    """
    rows = vectors.select(vectors[id_column].alias("id"), vectors[vector_column].cast("array<bigint>").alias("x"))
    rows = stored(rows.where(F.forall("x", lambda v: v.isNotNull())), "vectors")
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    rows = rows.where(F.size("x") == (length.d if length else 0))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    found = fit(distinct, components)
    shape = "array<struct<component: int, whitened: double, explained: double>>"
    out = [F.col("id").alias(id_column), "p.component", F.lit(found.n if found else 0).cast("long").alias("n"), "distance", "p.whitened", "p.explained"]
    if found is None:
        empty = rows.limit(0).select("id", F.lit(0).cast("decimal(38,0)").alias("distance"), F.explode(F.array().cast(shape)).alias("p"))
        return empty.select(*out, F.lit(0.0).alias("identity_error"))

    shared = rows.sparkSession.sparkContext.broadcast(found)
    k, explained = len(found.variances), found.variances / found.total if found.total else found.variances

    @F.arrow_udf("struct<distance: decimal(38,0), values: array<double>>")
    def project(x: pa.Array) -> pa.Array:
        m = _matrix(x, len(shared.value.sums))
        far = _distances(m, shared.value)
        far = pa.array([Decimal(v) for v in far], _WHOLE) if far.dtype == object else pa.array(far).cast(_WHOLE)
        offsets = pa.array(np.arange(len(m) + 1) * k, pa.int32())
        return pa.StructArray.from_arrays([far, pa.ListArray.from_arrays(offsets, pa.array(_whiten(m, shared.value).ravel()))], ["distance", "values"])

    shares = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    parts = F.transform("w.values", lambda v, i: F.struct((i + 1).cast("int").alias("component"), v.alias("whitened"), F.get(shares, i).alias("explained")))
    error = identity_error(distinct, found)
    projected = rows.select("id", project("x").alias("w")).select("id", "w.distance", F.explode(parts).alias("p"))
    return projected.select(*out, F.lit(error).alias("identity_error"))
