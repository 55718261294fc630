"""The adaptive depth of the near-duplicate forest, on made-up texts."""

import random

import pytest

from candleflow.llm import near_duplicates as module


def shingled(text):
    w = text.split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


@pytest.mark.parametrize("trees, recall, deepened", [(28, 0.99, False), (28, 0.999, True), (4, 0.95, True)])
def test_prefixes_are_shortened_until_the_recall_is_reached(spark, monkeypatch, trees, recall, deepened):
    monkeypatch.setattr(module, "BLOCK_DOCS", 7)
    depths, links = [], module._links
    monkeypatch.setattr(module, "_links", lambda *a: depths.append(a[3]) or links(*a))
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        for edits in (0, 1, 2, 3, 3):
            copy = list(base)
            for at in rng.sample(range(5, 145), edits):
                copy[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [shingled(t) for t in texts]
    want = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    got = {r.doc_id: r.n_links for r in module.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), recall=recall, trees=trees).collect()}
    assert all(got[i] <= want[i] for i in want) and sum(got.values()) >= (recall - 0.03) * sum(want.values())
    assert depths == list(range(module.DEPTH, module.DEPTH - len(depths), -1)) and (len(depths) > 1) == deepened
