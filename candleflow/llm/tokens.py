"""Token counts of a unigram tokenizer by dynamic programming over a trie.

A text's pre-tokens are its words, each led by the mark of a space. The distinct
pre-tokens of a piece of the corpus are inserted in a trie, level by level, and
the best segmentation of every prefix is computed once per trie node, however
many pre-tokens share it. The nodes where pre-tokens end hold their token
counts, and a text's count is the sum over its words.

Pieces and scores come from a tokenizer file, whose path is a parameter; nothing
is trained. Where a file only ranks its pieces, by merges, their probabilities
follow from the ranks by the law of Zipf and Mandelbrot; totals then come within
about 1% of those of the merges.

Defined results: a character without a piece falls back to one token per byte;
white space beyond the word marks is not counted; null, empty and blank texts have
no tokens; equal texts have equal counts; a word of any length is counted whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.arrow import batches
from candleflow.llm.hashing import inverses, mix, powers, running_sums, word_hashes, word_spans

MARK = "▁".encode()
UNKNOWN_PENALTY = 10.0
MANDELBROT = 2.7  # how much flatter than 1 / rank the shares of the most frequent words are


class Pieces:
    """The pieces of a vocabulary by the hash of their bytes."""

    def __init__(self, scores: dict[bytes, float]):
        hashes = np.array([_hash(p) for p in scores], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hash = np.concatenate([hashes[order], [np.uint64(2**64 - 1)]])
        self.score = np.concatenate([np.array(list(scores.values()))[order], [-np.inf]])
        self.lengths = sorted({len(p) for p in scores})
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The score of each hashed piece; minus infinity for no piece."""
        at = np.searchsorted(self.hash, hashes)
        return np.where(self.hash[at] == hashes, self.score[at], -np.inf)


def _hash(piece: bytes) -> int:
    return int(mix(running_sums(np.frombuffer(piece, dtype=np.uint8))[-1:])[0])


def _from_ranks(ranks: list[float]) -> list[float]:
    """Logarithms of word-like probabilities for pieces that are only ranked, the greatest first."""
    place = np.argsort(np.argsort([-r for r in ranks], kind="stable"), kind="stable")
    share = 1 / (place + 1 + MANDELBROT)
    return np.log(share / share.sum()).tolist()


def read_pieces(path: str) -> Pieces:
    """The normal pieces of a SentencePiece file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        scores = _from_ranks(scores)
    return Pieces({model.id_to_piece(i).encode(): s for i, s in zip(ids, scores)})


def count_pretokens(tokens: list[bytes], pieces: Pieces) -> np.ndarray:
    """The number of tokens of each distinct pre-token."""
    order = np.argsort([-len(t) for t in tokens], kind="stable")
    tokens = [tokens[i] for i in order]
    joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    sums, back = running_sums(joined), inverses(len(joined) + 1)
    sizes = np.array([len(t) for t in tokens])
    starts = np.cumsum(sizes) - sizes
    lead = np.maximum.accumulate(np.where((joined & 0xC0) != 0x80, np.arange(len(joined)), 0))
    closes = np.concatenate([(joined[1:] & 0xC0) != 0x80, [True]])

    node = [np.zeros(len(tokens), dtype=np.int64)]  # by level, the trie node of each token that is long enough
    best, count = [np.zeros(1)], [np.zeros(1, dtype=np.int64)]
    result = np.zeros(len(tokens), dtype=np.int64)
    for depth in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
        active = int(np.searchsorted(-sizes, -depth, side="right"))
        ends = starts[:active] + depth
        _, one, here = np.unique(node[-1][:active] * 256 + joined[ends - 1], return_index=True, return_inverse=True)
        end = ends[one]
        score, tokens_to = np.full(len(one), -np.inf), np.zeros(len(one), dtype=np.int64)

        def offer(length, value, times, some=slice(None)):
            level = depth - length
            for at in np.unique(level) if isinstance(level, np.ndarray) else [level]:
                mine = np.arange(len(one))[some] if not isinstance(level, np.ndarray) else np.arange(len(one))[some][level == at]
                own = value if np.isscalar(value) else value[mine]
                before = node[at][one[mine]]
                total = best[at][before] + own
                better = total > score[mine]
                score[mine[better]] = total[better]
                extra = times if np.isscalar(times) else depth - at
                tokens_to[mine[better]] = count[at][before][better] + extra

        single = end - lead[end - 1]
        known = np.zeros(len(one), dtype=bool)
        for length in pieces.lengths:
            if length > depth:
                break
            value = pieces.look_up(mix((sums[end] - sums[end - length]) * back[end - length]))
            known |= (single == length) & np.isfinite(value)
            if np.isfinite(value).any():
                offer(length, value, 1)
        foreign = np.flatnonzero(closes[end - 1] & ~known)
        if len(foreign):
            offer(single[foreign], pieces.unknown, None, foreign)
        node.append(here)
        best.append(score)
        count.append(tokens_to)
        done = slice(int(np.searchsorted(-sizes, -depth, side="left")), active)
        result[done] = tokens_to[here[done]]
    out = np.zeros(len(tokens), dtype=np.int64)
    out[order] = result
    return out


def count_tokens(texts: list[bytes], pieces: Pieces) -> np.ndarray:
    """The number of tokens of each text."""
    hashes, bounds = word_hashes(texts)
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    joined = b"\n".join(texts)
    starts, ends = word_spans(np.frombuffer(joined, dtype=np.uint8))
    counts = count_pretokens([MARK + joined[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())], pieces)
    sums = np.concatenate([[0], np.cumsum(counts[which])]).astype(np.int64)
    return sums[bounds[1:]] - sums[bounds[:-1]]


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """The token count of a text column under the tokenizer file at ``path`` on the driver."""
    shared = spark.sparkContext.broadcast(read_pieces(path))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        found = [count_tokens(some, shared.value) for some in batches(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.int64())

    return count(text)
