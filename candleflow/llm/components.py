"""Connected components of a graph given as an edge table.

Every node repeatedly passes the least node that it knows on to its greater
neighbours (large star) and then to its smaller ones (small star), until the
edges form one star per component. Both steps are a minimum per node, which
Spark combines before the shuffle, and a join back to the edges. The minima are
written first: adaptive execution splits the partition of a node with very many
neighbours only if both sides of the join are plain tables. No list of neighbours is ever built, and
only a fingerprint of the edges comes to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.storage import stored


def _star(edges: DataFrame, both_ways: bool, name: str) -> DataFrame:
    """Edges (a, b) with a > b, re-hung on the least neighbour of each node."""
    if both_ways:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    if both_ways:  # the greater side of an edge never has many smaller ones
        least = stored(least, f"{name}-least")
    hung = near.join(least, "a").where(F.col("b") > F.col("a") if both_ways else F.lit(True))
    links = hung.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not both_ways:
        links = links.unionAll(least.select("a", F.col("low").alias("b")))
    return links.where(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame, name: str) -> DataFrame:
    """(node, root) for every node of ``edges(a, b)`` but the roots; a root is the least node of its component.

    Loops and repeated edges do no harm; without edges the result is empty.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ordered.where(F.col("a") > F.col("b")).distinct(), name)
    before = _fingerprint(edges)
    while True:
        edges = stored(_star(_star(edges, True, name), False, name), name)
        after = _fingerprint(edges)
        # A star forest has one edge per node and no node that is both a child and a root.
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    mark = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "a", "b"))
    return tuple(edges.agg(F.count("*"), mark(0), mark(1)).first())
