"""Near-duplicate documents: an n-gram Jaccard join through a MinHash LSH forest.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of at least 0.8.

1. Every text gets a signature of MinHash values, cut into trees. Texts with
   the same words are one class; only classes are compared.
2. A tree is a trie of its part of the signatures. Classes whose signatures begin
   alike, at first over the full depth, are below one trie node and are candidates.
3. Candidates form connected components. Within a component, blocks of bounded
   size meet pairwise and all shingle sets are compared exactly; each pair of
   blocks returns link counts and group labels, never pairs.
4. A link of some similarity is found at some depth with a known probability. So
   the links found tell how many were missed. While that is more than the target
   recall allows, the matched prefixes are shortened by one value and steps 2 and 3
   are repeated. Corpora of close copies stay at the full depth, with few false
   candidates; those with many links near the least similarity go deeper down.

Defined results: texts of fewer than five words have one shingle, all their
words; null, empty and blank texts are copies of each other; copies are always
linked. Rows equal in id and text are alike in the result. Document ids may be
null or repeat; the least id names the group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.arrow import batches
from candleflow.llm.components import components
from candleflow.llm.hashing import mix, powers, windows, word_hashes
from candleflow.llm.storage import stored

SHINGLE = 5
SIMILARITY = 0.8
TREES = 28
DEPTH = 8
RECALL = 0.999
BLOCK_DOCS = 1000
BLOCK_CHARS = 8_000_000
PIECE = 1_000_000

VALUE = 2  # bytes of a MinHash value that signatures keep

_SKETCH = "struct<copy: binary, trees: array<binary>>"
_SKETCH_ARROW = pa.struct([("copy", pa.binary()), ("trees", pa.list_(pa.binary()))])


def found_share(similarity: np.ndarray, depth: int, trees: int) -> np.ndarray:
    """The probability that two sets of this Jaccard similarity begin alike in one tree at least."""
    return 1 - (1 - similarity**depth) ** trees


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and their bounds by text; a short text is one shingle."""
    words, bounds = word_hashes(texts)
    found, ends = windows(words, bounds, SHINGLE)
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    if len(short):
        whole = [mix(np.array([words[bounds[d] : bounds[d + 1]] @ powers(SHINGLE)[: sizes[d]] + np.uint64(sizes[d])]))[0] for d in short]
        found = np.insert(found, ends[short], whole)
        ends = ends + np.concatenate([[0], np.cumsum(np.isin(np.arange(len(sizes)), short))])
    return found, ends


def sketches(texts: list[bytes], n_trees: int) -> list[dict]:
    """For each text the id of its word sequence and its signature in every tree."""
    words, bounds = word_hashes(texts)
    found, ends = shingles(texts)
    full = np.flatnonzero(np.diff(ends) > 0)
    trees = np.zeros((len(full), n_trees, DEPTH), dtype=">u2")
    seeds = mix(np.arange(1, 2 * n_trees * DEPTH + 1, dtype=np.uint64)).reshape(n_trees, DEPTH, 2)
    if len(full):
        for tree in range(n_trees):
            for level in range(DEPTH):
                by, plus = seeds[tree, level]
                least = np.minimum.reduceat((found * (by | np.uint64(1)) + plus) >> np.uint64(16), ends[full])
                trees[:, tree, level] = mix(least) >> np.uint64(48)
    order = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    place = powers(int(order.max()) + 1 if len(order) else 0)[order]
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (words * place, mix(words ^ mix(place)))]
    copy = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
    by_text = {d: [tree.tobytes() for tree in own] for d, own in zip(full.tolist(), trees)}
    return [{"copy": copy[d].tobytes(), "trees": by_text.get(d, [])} for d in range(len(texts))]


def similar(sets: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Two square matrices: which sets have at least this Jaccard similarity, and the similarities.

    Shingles held by the same sets are counted together, so copies with a few
    edits, which share most shingles, cost a small matrix product.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    everything = np.concatenate(sets) if n else np.zeros(0, dtype=np.uint64)
    order = np.argsort(everything, kind="stable")
    everything, owner = everything[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], everything[1:] != everything[:-1]])) if len(everything) else np.zeros(0, dtype=np.int64)
    held = np.diff(np.concatenate([first, [len(everything)]]))
    first, held = first[held > 1], held[held > 1]
    common = np.zeros((n, n), dtype=np.float32)
    if len(first):
        marks = mix(np.arange(1, n + 1, dtype=np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(marks[owner], dtype=np.uint64)])
        _, one, times = np.unique(sums[first + held] - sums[first], return_index=True, return_counts=True)
        for at in range(0, len(one), 4096):
            some = one[at : at + 4096]
            has = np.zeros((len(some), n), dtype=np.float32)
            rows = np.repeat(np.arange(len(some)), held[some])
            within = np.arange(len(rows)) - np.repeat(np.cumsum(held[some]) - held[some], held[some])
            has[rows, owner[np.repeat(first[some], held[some]) + within]] = 1
            common += (has * times[at : at + 4096, None].astype(np.float32)).T @ has
    # common / (a + b - common) >= least, without a division
    both = sizes[:, None] + sizes[None, :]
    return common * (1 + least) >= least * both - 1e-6 * (sizes[:, None] + 1), common / np.maximum(both - common, 1)


def _labels(linked: np.ndarray) -> np.ndarray:
    """The least index in each connected component of a boolean matrix."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label[None, :], len(linked)).min(axis=1)
        new = np.minimum(new, label)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(similarity: float, depth: int, trees: int):
    def compare(key, table):
        left, right = key[1].as_py(), key[2].as_py()
        rows = {}
        for node, block, size, text in zip(*(table[c].to_pylist() for c in ("node", "block", "size", "text"))):
            rows.setdefault(node, (block, size, text))
        names = sorted(rows)
        found, ends = shingles([(rows[x][2] or "").encode() for x in names])
        sets = [np.unique(found[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        linked, alike = similar(sets, similarity)
        np.fill_diagonal(linked, False)
        block = np.array([rows[x][0] for x in names])
        if left != right:  # pairs within one block are counted where the block meets itself
            linked &= block[:, None] != block[None, :]
        links = linked @ np.array([rows[x][1] for x in names], dtype=np.int64)
        # Each link stands for those like it that were missed.
        expected = np.where(linked, 1 / found_share(np.clip(alike, similarity, 1), depth, trees), 0).sum(axis=1)
        label = _labels(linked)
        return pa.table({"a": pa.array(names, pa.binary()), "b": pa.array([names[x] for x in label], pa.binary()), "links": pa.array(links, pa.int64()),
                         "pairs": pa.array(linked.sum(axis=1), pa.int64()), "expected": pa.array(expected, pa.float64())})

    return compare


def _links(classes: DataFrame, texts: DataFrame, similarity: float, depth: int, trees: int) -> DataFrame:
    """Links and group labels of all classes that begin alike at this depth, by pair of blocks."""
    prefix = lambda tree, i: F.xxhash64(i, F.substring(tree, 1, VALUE * depth))
    below = classes.select("node", F.explode(F.transform("trees", prefix)).alias("trie"))
    heads = below.groupBy("trie").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    # Plain tables on both sides of a join let Spark split a node or group that holds very many classes.
    heads = stored(heads, "near-duplicate-heads")
    candidates = components(below.join(heads, "trie").select(F.col("node").alias("a"), F.col("head").alias("b")), "near-duplicate-candidates")

    members = candidates.unionAll(candidates.select(F.col("root").alias("node"), "root").distinct())
    members = classes.drop("trees").join(members, "node")
    totals = stored(members.groupBy("root").agg(F.count("*").alias("n"), F.sum("chars").alias("total")), "near-duplicate-sizes")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("total") / BLOCK_CHARS, F.lit(1)))
    members = members.join(totals, "root").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    members = members.join(texts, (members["text_key"] == texts["key"]) & members["doc_id"].eqNullSafe(texts["of"]))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    meeting = members.select("root", "node", "block", "size", "text", other.alias("other")).select(
        "root", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "node", "block", "size", "text"
    )
    found = meeting.groupBy("root", "left", "right").applyInArrow(
        _compare(similarity, depth, trees), "a binary, b binary, links bigint, pairs bigint, expected double"
    )
    return stored(found, "near-duplicate-links")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES) -> DataFrame:
    """Per document: doc_id, text_key (MD5 of the text), class_id, group_key and n_links.

    ``class_id`` is the least doc_id of the documents connected by links,
    ``n_links`` the number of other documents linked to this one, copies
    included.
    """

    @F.arrow_udf(_SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([s for some in batches(texts, PIECE) for s in sketches(some, trees)], type=_SKETCH_ARROW)

    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.md5(text).alias("text_key"), F.length(text).alias("chars"), sketch(docs["text"]).alias("s"))
    rows = stored(rows.select("doc_id", "text_key", "chars", F.col("s.copy").alias("node"), F.col("s.trees").alias("trees")), "near-duplicate-sketches")

    # One row per class of copies, with one document to stand for it.
    one = F.min(F.struct("doc_id", "text_key", "chars", "trees"))
    classes = rows.groupBy("node").agg(F.count("*").alias("size"), one.alias("one")).select("node", "size", "one.*")
    classes = stored(classes, "near-duplicate-classes")

    texts = docs.select(docs["doc_id"].alias("of"), F.md5(text).alias("key"), text.alias("text"))
    for depth in range(DEPTH, 0, -1):
        met = _links(classes, texts, similarity, depth, trees)
        sums = met.agg(F.sum("pairs").alias("found"), F.sum("expected").alias("expected")).first()
        if (sums.found or 0) >= recall * (sums.expected or 0):
            break

    groups = components(met.select("a", "b"), "near-duplicate-groups")
    links = met.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = classes.select("node", "size", F.col("doc_id").alias("one_id")).join(groups, "node", "left").join(links, "node", "left")
    classes = classes.select("node", F.coalesce("root", "node").alias("group"), "one_id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    names = classes.groupBy("group").agg(F.min("one_id").alias("class_id"))
    classes = stored(classes.drop("one_id").join(names, "group"), "near-duplicate-names")
    return rows.select("doc_id", "text_key", "node").join(classes, "node").select(
        "doc_id", "class_id", "n_links", "text_key", F.hex("group").alias("group_key")
    )


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near-duplicates, that with the least id, with all its columns."""
    found = near_duplicates(docs, similarity)
    keep = found.groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("keep")).select("keep.*")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("of"), F.md5(F.coalesce(docs["text"], F.lit(""))).alias("key"))
    kept = packed.join(keep, (packed["key"] == keep["text_key"]) & packed["of"].eqNullSafe(keep["doc_id"]), "left_semi")
    return kept.dropDuplicates(["key", "of"]).select("row.*")
