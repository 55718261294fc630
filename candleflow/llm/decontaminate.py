"""Benchmark decontamination by template windows.

A benchmark question stays recognisable after its numbers, names and units are
exchanged. So each word is first put into a canonical form: numbers in digits or
words, numbers joined to a unit, names and units become typed placeholders
(slots), other words lose case and outer punctuation. Windows of five canonical words of the corpus are hash-joined with
those of the benchmark. A document leaks an item when at least 80% of the
item's windows occur in it with consistent slots: one item value must stand for
one document value throughout.

A copy in other letter case has other names, or none. So names are also looked up
as plain words in lower case, and an item may be found either way. Windows of
placeholders alone fit any run of numbers and are left out; an item that has no
others is looked up by its numbers and names as they are.

The benchmark side of the join is broadcast in blocks of bounded size; a larger
benchmark takes more blocks, never a larger broadcast. The corpus is read once,
in Arrow batches, without a shuffle.

Words are split as bytes: the white space that bytes.split() knows is the space
and the control characters tab to carriage return.

Defined results: null, empty and blank texts leak nothing and are never leaked;
an item shorter than the window counts as one window of its own length; equal
documents get equal results; items with equal text are all reported.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.arrow import batches

WINDOW = 5
LEAST_COVERAGE = 0.8
BLOCK_WORDS = 2_000_000  # benchmark words in one broadcast
CACHED_WORDS = 200_000  # canonical forms a task remembers

LEAKS = "array<struct<item_id: bigint, coverage: double, first_word: int, last_word: int, exact: boolean>>"
_LEAKS_ARROW = pa.list_(pa.struct([
    ("item_id", pa.int64()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("exact", pa.bool_()),
]))

_EDGES = b".,;:!?\"'()[]{}<>|*%$&#"
_NUMBER = re.compile(rb"[+-]?[0-9][0-9.,/:]*(?:st|nd|rd|th)?")
# A number with its unit: 5kg, 2.5-litre, 12-year-old, 7pm, 20°C, 60km/h, or a currency before it.
_MEASURED = re.compile(r"[+-]?[0-9][0-9.,/:]*(?:-?[^\W\d_]|[°µ%])[^\W\d_°µ²³/%-]*(?:[-/][^\W\d_]+)*[²³%]?|[+-]?[£€¥₹][+-]?[0-9][0-9.,]*[^\W\d_]*")
_SMALL = "one two three four five six seven eight nine".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_NUMBER_WORDS = frozenset(
    w.encode()
    for w in [
        *"zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen hundred thousand million billion trillion".split(),
        *"dozen half twice thrice third fourth fifth sixth seventh eighth ninth tenth".split(),
        *_SMALL, *_TENS, *(f"{t}-{s}" for t in _TENS for s in _SMALL),
    ]
)
# Words of everyday quantities: when one of them is exchanged, the question stays the same.
_UNITS = frozenset(
    b"mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    b"ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    b"cent cents dollar dollars euro euros degree degrees percent meter meters metre metres kilometer kilometers kilometre kilometres".split()
)
_OTHER, _NUM, _UNIT, _NAME, _MEASURE, _FIRST = 0, 1, 2, 3, 4, 5
_SLOTS = (_NUM, _UNIT, _NAME, _MEASURE)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _value(word: bytes) -> bytes:
    return word.strip(_EDGES)


def _plain(word: bytes) -> bytes:
    """The word without outer punctuation and letter case."""
    bare = _value(word)
    return bare.lower() if bare.isascii() else bare.decode().casefold().encode()


def canonical(word: bytes) -> int | bytes:
    """The number of a placeholder, or the word in lower case without outer punctuation."""
    bare = _value(word)
    first = bare[:1]
    low = _plain(word)
    if low in _NUMBER_WORDS:
        return _NUM
    head, joined, tail = low.partition(b"-")
    if joined and head in _NUMBER_WORDS and tail.split(b"-")[0] in _UNITS:
        return _MEASURE
    if not b"a" <= first <= b"z":
        if first <= b"9" and _NUMBER.fullmatch(bare):
            return _NUM
        text = bare.decode()
        if _MEASURED.fullmatch(text):
            return _MEASURE
        if len(text) > 1 and text[0].isupper() and text[1:].islower():
            return _NAME
    return _UNIT if low in _UNITS else low


class _Forms(dict):
    """Canonical word numbers by raw word; forgets all when it has grown too large."""

    def __init__(self, vocabulary: dict[bytes, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> int:
        form = canonical(word)
        number = form if isinstance(form, int) else self.vocabulary.get(form, _OTHER)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = number
        return number


def _hashes(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` word numbers from each start on."""
    out = np.full(len(starts), size, dtype=np.uint64)
    for j in range(size):
        out = (out ^ ids[starts + j].astype(np.uint64)) * _MIX
        out ^= out >> np.uint64(29)
    return out


def _count(marks: np.ndarray, size: int) -> np.ndarray:
    """How many of the ``size`` words from each start on are marked; starts without so many words are left out."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return sums[size:] - sums[:-size]


def _as_words(ids: np.ndarray, ws: list[bytes], forms: _Forms) -> np.ndarray:
    """The ids with names as plain words."""
    out = ids.copy()
    for at in np.flatnonzero(ids == _NAME):
        out[at] = forms[_plain(ws[at])]
    return out


class Block:
    """Template windows of some benchmark items, ready to be looked up.

    Every item is entered once with placeholders for its names and, if it has
    names, once more with the names as words.
    """

    def __init__(self, items: list[tuple[int, str]]):
        split = [(i, w) for i, t in items if (w := t.encode().split())]
        self.vocabulary: dict[bytes, int] = {}
        forms = _Forms(self.vocabulary)
        for _, ws in split:
            for w in ws:
                form = canonical(w)
                for known in (_plain(w), _value(w)) if isinstance(form, int) else (form,):
                    self.vocabulary.setdefault(known, len(self.vocabulary) + _FIRST)
        self.items: list[tuple[int, list[bytes], np.ndarray]] = []  # number in the benchmark, words and their ids
        found, self.distinct, self.ids = [], [], [i for i, _ in split]
        for n, (_, ws) in enumerate(split):
            named = np.array([forms[w] for w in ws])
            for ids in [named, _as_words(named, ws, forms)] if (named == _NAME).any() else [named]:
                size = min(WINDOW, len(ws))
                starts = np.flatnonzero(_count(ids > _MEASURE, size))
                if not len(starts):
                    ids, starts = self._as_values(ids, ws), np.arange(len(ws) - size + 1)
                h, first = np.unique(_hashes(ids, starts, size), return_index=True)
                found += [(int(x), len(self.items), int(starts[at])) for x, at in zip(h, first)]
                self.items.append((n, ws, ids))
                self.distinct.append(len(h))
        found.sort()
        # Sorted by hash, so that a window finds its items by binary search.
        self.hash = np.array([x for x, _, _ in found], dtype=np.uint64)
        self.item = np.array([k for _, k, _ in found], dtype=np.int64)
        self.at = np.array([a for _, _, a in found], dtype=np.int64)
        self.sizes = sorted({min(WINDOW, len(ws)) for _, ws, _ in self.items})

    def _as_values(self, ids: np.ndarray, ws: list[bytes], where: np.ndarray | None = None) -> np.ndarray:
        """The ids with placeholders replaced by what they stand for."""
        out = ids.copy()
        for at in np.flatnonzero((ids > _OTHER) & (ids < _FIRST) & (True if where is None else where)):
            out[at] = self.vocabulary.get(_value(ws[at]), _OTHER)
        return out

    def leaks(self, texts: list[bytes], forms: _Forms) -> list[list[dict]]:
        """The leaked items of each text; the words of all texts are looked up in one go."""
        split = [t.split() for t in texts]
        ends = np.cumsum([len(ws) for ws in split])
        flat = list(chain.from_iterable(split))
        ids = np.fromiter(map(forms.__getitem__, flat), dtype=np.int64, count=len(flat))
        words = _as_words(ids, flat, forms)
        slots = (ids > _OTHER) & (ids < _FIRST)
        hits: dict[int, dict[int, list[tuple[int, int, int]]]] = defaultdict(lambda: defaultdict(list))
        for size in self.sizes:
            bare = _count(slots, size) == size
            alone = np.convolve(bare, np.ones(size, dtype=np.int64)) > 0 if bare.any() else np.zeros(len(ids), dtype=bool)
            values = self._as_values(ids, flat, alone) if bare.any() else ids
            # Windows without names are the same in both forms and are looked up once.
            for view, wanted in ((ids, ~bare), (words, _count(ids != words, size) > 0), (values, bare)):
                starts = np.flatnonzero(wanted & (_count(view == _OTHER, size) == 0))
                of = np.searchsorted(ends, starts, "right")
                inside = starts + size <= ends[np.minimum(of, len(ends) - 1)]
                starts, of = starts[inside], of[inside]
                spans = _hashes(view, starts, size)
                lo, hi = np.searchsorted(self.hash, spans, "left"), np.searchsorted(self.hash, spans, "right")
                for n in np.flatnonzero(hi > lo):
                    first = ends[of[n]] - len(split[of[n]])
                    for row in range(lo[n], hi[n]):
                        hits[int(of[n])][int(self.item[row])].append((int(self.hash[row]), int(self.at[row]), int(starts[n] - first)))
        return [self._leaks_of(hits[d], ws) if d in hits else [] for d, ws in enumerate(split)]

    def _leaks_of(self, hits: dict[int, list[tuple[int, int, int]]], ws: list[bytes]) -> list[dict]:
        """Each leaked item once, in the form that covers more of it."""
        best: dict[int, dict] = {}
        for k, found in sorted(hits.items()):
            leak, n = self._checked(k, found, ws), self.items[k][0]
            if leak and (n not in best or leak["coverage"] > best[n]["coverage"]):
                best[n] = leak
        return list(best.values())

    def _checked(self, k: int, found: list[tuple[int, int, int]], ws: list[bytes]) -> dict | None:
        """Coverage of item ``k`` by windows whose slots agree with the most common exchange of values."""
        if len({h for h, _, _ in found}) < LEAST_COVERAGE * self.distinct[k]:
            return None
        n, own, kind = self.items[k]
        size = min(WINDOW, len(own))
        # The passage is where most windows keep their distance; windows elsewhere are chance.
        shifts = Counter(there - at for _, at, there in found)
        main = max(shifts, key=lambda s: (shifts[s], -s))
        near = [x for x in found if abs(x[2] - x[1] - main) <= len(own) // 4]
        slots: dict[tuple[int, bytes], Counter] = defaultdict(Counter)
        pairs = {(at + j, there + j) for _, at, there in near for j in range(size)}
        for at, there in pairs:
            if kind[at] in _SLOTS:
                slots[kind[at], _value(own[at])][_value(ws[there])] += 1
        usual = {s: max(c, key=lambda v: (c[v], v)) for s, c in slots.items()}
        agrees = {(at, there): kind[at] not in _SLOTS or usual[kind[at], _value(own[at])] == _value(ws[there]) for at, there in pairs}
        good = [(h, at, there) for h, at, there in near if all(agrees[at + j, there + j] for j in range(size))]
        coverage = len({h for h, _, _ in good}) / self.distinct[k]
        if coverage < LEAST_COVERAGE:
            return None
        return {
            "item_id": self.ids[n],
            "coverage": coverage,
            "first_word": min(there for _, _, there in good),
            "last_word": max(there for _, _, there in good) + size - 1,
            "exact": all(v == s for (_, s), v in usual.items()),
        }


def _blocks(benchmark: DataFrame) -> Iterator[Block]:
    """The benchmark in blocks of a bounded number of words; rows arrive one partition at a time."""
    items, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        items.append((row.item_id, row.text))
        size += len(row.text) // 4 + 1
        if size >= BLOCK_WORDS:
            yield Block(items)
            items, size = [], 0
    if items:
        yield Block(items)


def leaks(text: Column, benchmark: DataFrame) -> Column:
    """An array of leaked benchmark items for each text: id, coverage, word span, and whether slots kept their values."""
    context = benchmark.sparkSession.sparkContext

    def against(block: Block) -> Column:
        shared = context.broadcast(block)

        @F.arrow_udf(LEAKS)
        def found(texts: pa.Array) -> pa.Array:
            known = shared.value
            forms = _Forms(known.vocabulary)
            out: list[list[dict]] = []
            for some in batches(texts):
                out += known.leaks(some, forms)
            return pa.array(out, type=_LEAKS_ARROW)

        return found(text)

    parts = [against(b) for b in _blocks(benchmark)]
    return F.concat(*parts) if parts else F.array().cast(LEAKS)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it leaks."""
    return docs.select(docs["doc_id"], F.explode(leaks(docs["text"], benchmark)).alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    return docs.where(F.size(leaks(docs["text"], benchmark)) == 0)
