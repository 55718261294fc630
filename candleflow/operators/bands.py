"""Moving averages and volatility bands over each symbol's stored bars.

The windows count bars, not minutes, so they can reach back over any gap. A long
series is cut into blocks of consecutive bars, and each block borrows the few bars
before it: a symbol with most of all bars is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candleflow.functions.times import floor_time

BLOCK_BARS = 10_000


def numbered(bars: DataFrame) -> DataFrame:
    """``bars`` with ``number``, each bar's place in its symbol's series, from 0.

    Bars are numbered within their day; the days before it, one row each, tell where a day begins.
    """
    bars = bars.withColumn("day", floor_time("window_start", "1 day"))
    sizes = bars.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("bars"))
    earlier = F.sum("bars").over(Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(F.col("symbol").alias("of"), F.col("day").alias("on"), F.coalesce(earlier, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("symbol", "day").orderBy("window_start")) - 1
    placed = bars.withColumn("place", place)
    found = placed.join(starts, F.col("symbol").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")))
    return found.withColumn("number", F.col("start") + F.col("place")).drop("day", "of", "on", "start", "place")


def price_bands(bars: DataFrame, n: int = 20, k: float = 2.0, block_bars: int = BLOCK_BARS) -> DataFrame:
    """window_start, symbol, avg_price, and over each bar and the n-1 before it: the mean (``middle``)
    and ``k`` standard deviations above and below; null for a series' first n-1 bars.

    ``bars`` holds one row per symbol and window_start; those without avg_price are left out.
    """
    block_bars = max(block_bars, n)
    bars = bars.where(F.col("avg_price").isNotNull() & F.col("window_start").isNotNull())
    found = numbered(bars.select("window_start", "symbol", "avg_price"))
    own = F.floor(F.col("number") / block_bars)
    lent = F.when(F.col("number") % block_bars > block_bars - n, F.array(own, own + 1)).otherwise(F.array(own))
    dealt = found.select("*", own.alias("own"), F.explode(lent).alias("block"))
    recent = Window.partitionBy("symbol", "block").orderBy("number").rowsBetween(1 - n, 0)
    full = F.col("number") >= n - 1
    measured = dealt.select(
        "*", F.when(full, F.avg("avg_price").over(recent)).alias("middle"), F.when(full, F.stddev_pop("avg_price").over(recent)).alias("deviation")
    )
    return measured.where(F.col("own") == F.col("block")).select(
        "window_start",
        "symbol",
        "avg_price",
        "middle",
        (F.col("middle") + k * F.col("deviation")).alias("upper"),
        (F.col("middle") - k * F.col("deviation")).alias("lower"),
    )
