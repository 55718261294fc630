"""Language identification with bit-sliced Bloom filters of n-grams.

All languages share one table of slots; bit ``l`` of a slot belongs to the Bloom
filter of language ``l``. A lookup combines the slots of an n-gram with a
bitwise and, which returns every language that contains it at once. Per text,
the hits of each language are counted, reduced by the false positives expected
from how full its filter is, and the greatest count decides.

N-grams are four UTF-8 bytes of text in which everything but letters became a
space. A language contains an n-gram if it is there at least a quarter as
frequent as in the language where it is most frequent.

The filters are fitted on a bounded sample, about ``sample_docs`` documents per
language, chosen by a hash of the id. Defined results: null texts and texts
without a letter are ``und`` with score 0; without any labelled document every
text is; ties go to the first language by code point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.arrow import batches
from candleflow.llm.hashing import mix

GRAM = 4
SLOTS = 1 << 20
LOOKUPS = 3
SAMPLE_DOCS = 5000
LEAST_SHARE = 0.25
PIECE = 1_000_000

_BYTES = np.full(256, 32, dtype=np.uint8)
_BYTES[128:] = np.arange(128, 256)
for _upper, _lower in zip(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"):
    _BYTES[[_upper, _lower]] = _lower


class Filters(NamedTuple):
    languages: list[str]
    slots: np.ndarray  # (SLOTS, words of 64 languages)
    false_positives: np.ndarray  # by language


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as numbers, and the bounds of each text."""
    joined = _BYTES[np.frombuffer(b"\n\n\n".join([*texts, b""]), dtype=np.uint8)].astype(np.uint32)
    n = max(len(joined) - GRAM + 1, 0)
    codes = np.zeros(n, dtype=np.uint32)
    for j in range(GRAM):
        codes = (codes << np.uint32(8)) | joined[j : j + n]
    return codes, np.minimum(np.cumsum([0] + [len(t) + 3 for t in texts]), n)


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    h = mix(codes.astype(np.uint64))
    return [((h >> np.uint64(21 * j)) & np.uint64(SLOTS - 1)).astype(np.int64) for j in range(LOOKUPS)]


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Filters:
    """Fit the filters on documents with ``doc_id``, ``text`` and a non-null ``lang``."""
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Filters([], np.zeros((SLOTS, 1), dtype=np.uint64), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / sizes[lang]))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.element_at(shares, F.col("lang")) * (1 << 30)

    def count(tables):
        for t in tables:
            labels = np.array(t["lang"].to_pylist(), dtype=object)
            for lang in sorted(set(labels)):
                for some in batches(t["text"].filter(pa.array(labels == lang)), PIECE):
                    codes, times = np.unique(grams(some)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes)), "gram": pa.array(codes.astype(np.int64)), "n": pa.array(times)})

    counted = labelled.where(chosen).select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = F.create_map(*[F.lit(x) for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect() for x in (r.lang, float(r.n))])
    share = F.struct((F.col("n") / F.element_at(totals, F.col("lang"))).alias("share"), "lang")
    # At most one entry per language in a group.
    by_gram = counted.where("n > 1").groupBy("gram").agg(F.collect_list(share).alias("in"), F.max(share).alias("top"))
    kept = by_gram.select("gram", F.filter("in", lambda x: x["share"] >= LEAST_SHARE * F.col("top.share")).alias("in")).select("gram", F.col("in.lang").alias("langs"))

    slots = np.zeros((SLOTS, (len(languages) + 63) // 64), dtype=np.uint64)
    number = {lang: i for i, lang in enumerate(languages)}
    for row in kept.toLocalIterator():  # n-grams of the bounded sample
        for at in _slots(np.array([row.gram])):
            for lang in row.langs:
                slots[at, number[lang] // 64] |= np.uint64(1 << number[lang] % 64)
    full = np.array([np.mean((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))])
    return Filters(languages, slots, full**LOOKUPS)


def scores(texts: list[bytes], filters: Filters) -> np.ndarray:
    """For each text and language the number of n-grams it contains, without expected false positives."""
    codes, bounds = grams(texts)
    known = np.bitwise_and.reduce([filters.slots[at] for at in _slots(codes)])
    known[codes == 0x20202020] = 0
    total = np.diff(bounds)
    out = np.zeros((len(texts), len(filters.languages)))
    for i, wrong in enumerate(filters.false_positives):
        hits = np.concatenate([[0], np.cumsum((known[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1))])
        out[:, i] = np.maximum((hits[bounds[1:]] - hits[bounds[:-1]] - total * wrong) / (1 - wrong), 0)
    return out


def detect(text: Column, filters: Filters, spark) -> Column:
    """A struct of the language of each text and its share of all languages' counts."""
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        known, langs, shares = shared.value, [], []
        for some in batches(texts, PIECE):
            found = scores(some, known)
            langs += [known.languages[i] for i in found.argmax(axis=1)]
            shares += (found.max(axis=1) / np.maximum(found.sum(axis=1), 1e-9)).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(shares, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(text)).otherwise(nothing)
