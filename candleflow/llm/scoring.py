"""Language-model scores of documents from the corpus's own n-grams.

The model is a bigram model with stupid backoff: a word after another has the
score count(pair) / count(first word) if the pair occurs, else 0.4 times the
word's share of all words. A document's own words don't count for it, so the
score tells how well the rest of the corpus predicts it.

Documents are dealt to chunks of bounded size. Each chunk sends its distinct
n-grams with their counts to the count tables, which are partitioned by hash;
the tables add them up and join the totals back to the chunks, where the scores
are summed per document. An n-gram that every document holds costs one entry
per chunk.

Defined results: a null, empty or blank text has no words and a null score; a
word that occurs nowhere else counts as occurring half a time; equal rows get
equal scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.arrow import batches
from candleflow.llm.hashing import mix, word_hashes
from candleflow.llm.text import word_count

BACKOFF = 0.4
CHUNK_CHARS = 8_000_000
_FIRST = np.uint64(0x9E3779B97F4A7C15)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, hashes of each word with its predecessor (0 for a first word), and bounds by text."""
    words, bounds = word_hashes(texts)
    pairs = np.zeros_like(words)
    pairs[1:] = mix(words[:-1] * _FIRST + words[1:])
    pairs[bounds[:-1][np.diff(bounds) > 0]] = 0
    return words, pairs, bounds


def _texts(table: pa.Table) -> list[bytes]:
    return [t for some in table["text"].chunks for part in batches(some) for t in part]


def _asked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, _ = _grams(texts)
    return np.unique(np.concatenate([words, pairs[pairs != 0]]), return_counts=True)


def _parts(grams: np.ndarray, tables: int) -> np.ndarray:
    """Where each count table's share of the sorted n-grams begins, closed by their number."""
    return np.searchsorted(grams, np.array([(t << 64) // tables for t in range(tables)], dtype=np.uint64)).tolist() + [len(grams)]


def lm_scores(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, log_score (natural logarithm, summed) and mean_log_score."""
    size = docs.agg(F.sum(F.length("text")).alias("chars"), F.sum(word_count(docs["text"])).alias("words")).first()
    chunks, total = (size.chars or 0) // CHUNK_CHARS + 1, float(size.words or 0)
    tables = chunks
    row = F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(chunks)).cast("int")
    dealt = docs.select(row.alias("chunk"), docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))

    def ask(key, table):
        grams, counts = _asked(_texts(table))
        cuts = _parts(grams, tables)
        parts = list(zip(cuts[:-1], cuts[1:]))
        return pa.table({
            "part": pa.array(range(tables), pa.int32()),
            "chunk": pa.array([key[0].as_py()] * tables, pa.int32()),
            "grams": pa.array([grams[a:b].tobytes() for a, b in parts], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in parts], pa.binary()),
        })

    def add_up(key, table):
        grams = [np.frombuffer(x, dtype=np.uint64) for x in table["grams"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, dtype=np.uint32) for x in table["counts"].to_pylist()])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, weights=counts)[which].astype(np.uint64) if len(which) else np.zeros(0, np.uint64)
        cuts = np.cumsum([0] + [len(g) for g in grams])
        return pa.table({
            "chunk": table["chunk"].cast(pa.int32()),
            "part": table["part"].cast(pa.int32()),
            "totals": pa.array([totals[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        })

    def score(table, answers):
        texts = _texts(table)
        words, pairs, bounds = _grams(texts)
        grams, _ = _asked(texts)
        answers = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist()))
        totals = np.concatenate([np.frombuffer(x, dtype=np.uint64) for _, x in answers] or [np.zeros(0, np.uint64)]).astype(np.float64)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))

        def elsewhere(items):
            """Occurrences of each item outside its own document."""
            at = np.searchsorted(grams, items)
            _, which, own = np.unique(owner * len(grams) + at, return_inverse=True, return_counts=True)
            return totals[np.minimum(at, len(grams) - 1)] - own[which] if len(items) else np.zeros(0)

        alone = elsewhere(words)
        first = pairs == 0
        together = np.where(first, 0, elsewhere(np.where(first, words, pairs)))
        before = np.concatenate([[1.0], alone[:-1]]) if len(alone) else alone
        seen = together > 0
        value = np.where(seen, together / np.maximum(before, 1), BACKOFF * np.maximum(alone, 0.5) / max(total, 1))
        sums = np.concatenate([[0.0], np.cumsum(np.log(value))])
        n = np.diff(bounds)
        logs = sums[bounds[1:]] - sums[bounds[:-1]]
        none = n == 0
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": pa.array(n, pa.int64()),
            "log_score": pa.array(logs, pa.float64(), mask=none),
            "mean_log_score": pa.array(logs / np.maximum(n, 1), pa.float64(), mask=none),
        })

    asked = dealt.groupBy("chunk").applyInArrow(ask, "part int, chunk int, grams binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(add_up, "chunk int, part int, totals binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, log_score double, mean_log_score double"
    return dealt.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(score, schema)
