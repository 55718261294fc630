"""Bar aggregation: ticks to per-symbol, epoch-aligned, half-open time bars.

The same measures serve batch bars (any width), streamed bars and late
corrections. Grouping is by exact symbol text, with null as its own group.
The aggregate is partial-then-final, so a hot symbol costs one partial row
per task and window, never one giant group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.config import BAR_COLUMNS, DEFAULTS
from candleflow.functions.times import duration_micros, floor_time, plus


def bar_measures() -> list[Column]:
    """Unweighted mean, high and low of the price, total volume and message count."""
    return [
        F.avg("close").alias("avg_price"),
        F.max("close").alias("max_price"),
        F.min("close").alias("min_price"),
        F.sum("volume").alias("sum_volume"),
        F.count(F.lit(1)).alias("count_trades"),
    ]


def aggregate_bars(ticks: DataFrame, width: str = DEFAULTS.bar_width) -> DataFrame:
    """Batch bars over ``ticks`` (event_ts, close, volume, symbol).

    Ticks without an event time belong to no window and are left out. Empty
    windows produce no row.
    """
    duration_micros(width)
    timed = ticks.where(F.col("event_ts").isNotNull()).select(
        floor_time("event_ts", width).alias("window_start"), "symbol", "close", "volume"
    )
    bars = timed.groupBy("window_start", "symbol").agg(*bar_measures())
    return bars.withColumn("window_end", plus("window_start", width)).select(*BAR_COLUMNS)


def windowed_bars(ticks: DataFrame, width: str = DEFAULTS.bar_width) -> DataFrame:
    """Bars keyed by Spark's ``window`` struct, as streaming aggregation needs.

    Use on a watermarked stream so each window's state can be evicted. Ticks
    that already carry their ``window`` keep it.
    """
    window = F.col("window") if "window" in ticks.columns else F.window("event_ts", width).alias("window")
    bars = ticks.groupBy(window, "symbol").agg(*bar_measures())
    return bars.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *BAR_COLUMNS[2:]
    )


def symbol_activity(ticks: DataFrame) -> DataFrame:
    """Per symbol: first and last event time, messages, priced ticks, total volume."""
    return ticks.groupBy("symbol").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("messages"),
        F.count("close").alias("priced"),
        F.sum("volume").alias("total_volume"),
    )
