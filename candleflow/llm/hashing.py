"""Hashes of all words of many texts at once, in numpy.

The hash of a word is a polynomial of its bytes modulo 2**64, read off running
sums over the joined texts, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_BASE, -1, 2**64)
_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def _grown(known: np.ndarray, base: int, size: int) -> np.ndarray:
    while len(known) < size:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    return known


def powers(size: int) -> np.ndarray:
    global _powers
    _powers = _grown(_powers, _BASE, size)
    return _powers[:size]


def inverses(size: int) -> np.ndarray:
    global _inverse
    _inverse = _grown(_inverse, _BACK, size)
    return _inverse[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    white = (joined == 32) | ((joined >= 9) & (joined <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], white, [True]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def running_sums(joined: np.ndarray) -> np.ndarray:
    """Polynomial sums up to each byte; times an inverse power, a difference of two is the hash of what lies between."""
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    # Bytes count from 1, so that a zero byte changes the hash.
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * powers(len(joined)), out=sums[1:])
    return sums


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text after text, and for each text where its words begin, closed by the total."""
    joined = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, ends = word_spans(joined)
    sums = running_sums(joined)
    hashes = mix((sums[ends] - sums[starts]) * inverses(len(joined) + 1)[starts])
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, begins)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``size`` words that lie within one text, and their bounds by text."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + hashes[j : j + n]
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    ends = np.cumsum(counts)
    first = np.repeat(bounds[:-1] - (ends - counts), counts)
    return mix(out[first + np.arange(int(ends[-1]) if len(ends) else 0)]), np.concatenate([[0], ends])
