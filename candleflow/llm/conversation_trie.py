"""The trie of all conversations by their turns: which beginnings are shared, by how many, and what that saves.

A node is a distinct sequence of first turns; its members are the conversations
that start with it. A model that reads conversations can compute a shared
beginning once, so a node saves its last turn's bytes for every member but one.

1. Every turn becomes a digest, and a conversation the string of its digests,
   its path. Sorted by path, the members of a node follow each other.
2. Paths are range-partitioned into shards by splitter paths from a sample. Only
   beginnings of splitters can have members in several shards; the trie of the
   splitters, the skeleton, is broadcast.
3. Each shard, sorted, finishes all its other nodes in one pass and returns
   partial sums for skeleton nodes. These are added up, then rolled up the
   skeleton, which has no more nodes than the splitters have turns.

So a beginning or a whole conversation that a third of all rows share is spread
over many shards and costs one partial row in each.

Defined results: turns go by number, null first, and equal numbers by digest;
repeated rows are repeated turns; null roles and texts are empty ones; rows
without conversation id are left out; conversations without turns belong to the
root only; without conversations there is no node. Texts of any length count by
their digest. One conversation's digests, some 50 bytes a turn, must fit a task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.llm.storage import stored

KEY = 16  # bytes of a turn's digest
SHARD_BYTES = 32_000_000
SAMPLES_PER_SHARD = 20
SPLITTER_TURNS = 1000  # bounds the broadcast; only copies of longer conversations stay together
PART = 10_000  # conversation ids in one row of ``ends``

_OUT = pa.schema(
    [("skeleton", pa.int64()), ("under", pa.int64())]
    + [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "turn_bytes")]
    + [("members", pa.list_(pa.int64()))]
)
_ROLLED = "skeleton bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint"


class Trie(NamedTuple):
    """``nodes``: conv_id (the least member; with depth it names the node), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_bytes, the last two over the whole subtree.

    ``ends``: conv_id and depth of a node, and ``members``, the conversations that end there, in ascending order
    and in lists of bounded length; the lists of one node ascend by their first entry.
    """

    nodes: DataFrame
    ends: DataFrame


class Skeleton:
    """The trie of the splitter paths; node 0 is the root, and parents come before their children."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents = [-1]
        for path, _ in splitters:
            at = 0
            for i in range(0, len(path), KEY):
                step = (at, path[i : i + KEY])
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(at)
                at = self.children[step]


class _Node:
    __slots__ = ("skeleton", "depth", "turn_bytes", "low", "n", "children", "leaves", "saved", "ends", "done")

    def __init__(self, skeleton: int | None, depth: int, turn_bytes: int):
        self.skeleton, self.depth, self.turn_bytes = skeleton, depth, turn_bytes
        self.low, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[int] = []
        self.done: list[tuple] = []  # finished children that wait for this node's name


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _close(node: _Node, parent: _Node | None) -> Iterator[tuple]:
    """Rows that can be told once all members of a node in this shard are known."""
    if node.skeleton is not None:
        yield (node.skeleton, None, node.low, node.depth, None, node.n, node.children, node.leaves, node.saved, node.turn_bytes, None)
        yield from _ends(node)
        return
    for child in node.done:
        yield (None, None, *child[:2], node.low, *child[2:], None)
    yield from _ends(node)
    own = (node.low, node.depth, node.n, node.children, node.leaves + (not node.children), node.saved + (node.n - 1) * node.turn_bytes, node.turn_bytes)
    if parent.skeleton is None:
        parent.done.append(own)
    else:
        yield (None, parent.skeleton, *own[:2], None, *own[2:], None)
    parent.low, parent.n, parent.children = _least(parent.low, node.low), parent.n + node.n, parent.children + 1
    parent.leaves, parent.saved = parent.leaves + own[4], parent.saved + own[5]


def _ends(node: _Node) -> Iterator[tuple]:
    for i in range(0, len(node.ends), PART):
        yield (node.skeleton, None, node.low, node.depth, *[None] * 6, node.ends[i : i + PART])
    node.ends = []


def shard_rows(conversations: Iterator[tuple[int, int, bytes, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Nodes, ends and partial skeleton nodes of (shard, conv_id, path, turn sizes) in sorted order."""
    stack: list[_Node] = []
    before, last = b"", None
    for shard, conv_id, path, sizes in conversations:
        if shard != last:
            while stack:
                yield from _close(stack.pop(), stack[-1] if stack else None)
            stack, before, last = [_Node(0, 0, 0)], b"", shard
        shared = min(len(path), len(before))
        if path[:shared] != before[:shared]:
            shared = next(i for i in range(0, shared, KEY) if path[i : i + KEY] != before[i : i + KEY])
        while len(stack) - 1 > shared // KEY:
            yield from _close(stack.pop(), stack[-1])
        for i in range(shared, len(path), KEY):
            top = stack[-1].skeleton
            stack.append(_Node(None if top is None else skeleton.children.get((top, path[i : i + KEY])), len(stack), sizes[i // KEY]))
        end = stack[-1]
        end.n, end.low = end.n + 1, _least(end.low, conv_id)
        end.ends.append(conv_id)
        if end.skeleton is not None and len(end.ends) == PART:
            yield from _ends(end)
        before = path
    while stack:
        yield from _close(stack.pop(), stack[-1] if stack else None)


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """conv_id, path and sizes (bytes of each turn's text) of every conversation."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    # The role's length keeps role and text apart.
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(turns["turn"].alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turn.alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.select(ids["conv_id"].cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return grouped.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Paths and ids that cut the sorted conversations into shards of about equal numbers."""
    size = paths.agg(F.count("*").alias("n"), F.sum(F.length("path") + 8 * F.size("sizes") + 8).alias("bytes")).first()
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), (size.bytes or 0) // SHARD_BYTES + 1)
    share = min(1.0, shards * SAMPLES_PER_SHARD / max(size.n, 1))
    head = F.substring("path", 1, KEY * SPLITTER_TURNS)
    # Cut paths come before all conversations that they begin.
    own_id = F.when(F.length("path") <= KEY * SPLITTER_TURNS, F.col("conv_id")).otherwise(F.lit(-(2**63)))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < share * (1 << 30)).select(head.alias("path"), own_id.alias("conv_id"))
    tile = F.ntile(shards).over(Window.orderBy("path", "conv_id"))
    cuts = sample.select("path", "conv_id", tile.alias("tile")).groupBy("tile").agg(F.min(F.struct("path", "conv_id")).alias("cut"))
    return sorted({(bytes(r.cut.path), r.cut.conv_id) for r in cuts.where("tile > 1").collect()})


def _roll_up(skeleton: Skeleton):
    """Whole skeleton nodes from their summed parts: children are folded into their parents, the deepest first."""

    def roll(table: pa.Table) -> pa.Table:
        nodes = {r["skeleton"]: r for r in table.to_pylist()}
        for at in sorted(nodes, reverse=True):
            node, parent = nodes[at], nodes.get(skeleton.parents[at])
            node["n_leaves"] += not node["n_children"]
            node["saved_bytes"] += (node["n_convs"] - 1) * node["turn_bytes"]
            if parent:
                parent["conv_id"] = _least(parent["conv_id"], node["conv_id"])
                parent["n_children"] += 1
                for c in ("n_convs", "n_leaves", "saved_bytes"):
                    parent[c] += node[c]
        for at, node in nodes.items():
            node["parent_conv_id"] = nodes[skeleton.parents[at]]["conv_id"] if at else None
        names = [c.split()[0] for c in _ROLLED.split(", ")]
        return pa.table({c: pa.array([r[c] for r in nodes.values()], pa.int64()) for c in names})

    return roll


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text).

    ``ids``, a table with a conv_id column, adds conversations without turns.
    """
    spark = turns.sparkSession
    paths = stored(_paths(turns, ids), "conversation-paths")
    skeleton = Skeleton(_splitters(paths))
    shared = spark.sparkContext.broadcast(skeleton)

    @F.arrow_udf("bigint")
    def shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        cuts = shared.value.splitters
        return pa.array([bisect_right(cuts, x) for x in zip(path.to_pylist(), conv_id.to_pylist())], pa.int64())

    def walk(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for t in tables for r in zip(*(t[c].to_pylist() for c in ("shard", "conv_id", "path", "sizes"))))
        some: list[tuple] = []
        for row in shard_rows(rows, shared.value):
            some.append(row)
            if len(some) == PART:
                yield _batch(some)
                some = []
        yield _batch(some)

    sharded = paths.select(shard("path", "conv_id").alias("shard"), "*").repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    columns = ", ".join(f"{f.name} {'array<bigint>' if f.name == 'members' else 'bigint'}" for f in _OUT)
    found = stored(sharded.mapInArrow(walk, columns), "conversation-trie")

    nodes, ends = found.where("n_convs is not null"), found.where("n_convs is null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    partial = nodes.where("skeleton is not null").groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("turn_bytes").alias("turn_bytes"), *sums)
    whole = stored(partial.groupBy().applyInArrow(_roll_up(skeleton), _ROLLED), "conversation-skeleton")

    names = whole.select(F.col("skeleton").alias("of"), F.col("conv_id").alias("name"))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    # The skeleton is as small as its broadcast above.
    local = nodes.where("skeleton is null").join(F.broadcast(names), F.col("under") == F.col("of"), "left")
    local = local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "name"))
    ends = ends.join(F.broadcast(names), F.col("skeleton") == F.col("of"), "left")
    return Trie(
        local.select(*out).unionAll(whole.select(*out)),
        ends.select(F.coalesce("name", "conv_id").alias("conv_id"), "depth", "members"),
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_OUT)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, _OUT)], schema=_OUT)
