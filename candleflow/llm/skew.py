"""Joins in which one key may hold a large share of all rows.

Spark splits the hot partition of a join only if both sides come straight from a
shuffle, not if one of them is an aggregate. Here the few keys that hold more than
a thousandth of the rows are found first, with a sketch that merges. Their rows stay
where they are and get the other side by broadcast; all others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HEAVY = 1000
_TRACKED = 16 * MOST_HEAVY  # the sketch misses no key above about 1 / 4000 of the rows


def heavy_keys(rows: DataFrame, key: str) -> list:
    """The values of ``key`` that more than one of ``MOST_HEAVY`` rows hold; so there are fewer than ``MOST_HEAVY``."""
    known = rows.where(F.col(key).isNotNull())
    found = known.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({key}, {MOST_HEAVY}, {_TRACKED})").alias("top")).first()
    return [x["item"] for x in found.top or [] if x["count"] * MOST_HEAVY > found.n]


def join_by_key(rows: DataFrame, found: DataFrame, on: list[str], key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``found``, which has a row or so per value of ``key``, one of the columns joined on."""
    heavy = heavy_keys(rows, key)
    if not heavy:
        return rows.join(found, on, how)
    hot = F.col(key).isin(heavy)
    return rows.where(hot).join(F.broadcast(found.where(hot)), on, how).unionByName(rows.where(~hot).join(found.where(~hot), on, how))
