"""Merging stored bars: coarser bars for old days, and one series per instrument.

All merges are sums, greatest and least values, which Spark combines before the
shuffle. So a symbol with most of all bars costs one partial row per task and
merged bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.config import BAR_MEASURES
from candleflow.functions.times import duration_micros, floor_time
from candleflow.operators.log import fold_symbol_udf

WIDTHS = ("minute", "hour", "day")


def merged_measures(weight: str) -> list[Column]:
    """The measures of several bars as one, their mean prices weighted by ``weight``.

    Nulls are skipped, with their weight. A mean price that stands alone stays as it is, to the last digit.
    """
    priced = F.sum(F.when(F.col("avg_price").isNotNull(), F.col(weight)))
    mean = F.try_divide(F.sum(F.col("avg_price") * F.col(weight)), priced)
    return [
        F.when(F.count("avg_price") > 1, mean).otherwise(F.max("avg_price")).alias("avg_price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("sum_volume").alias("sum_volume"),
        F.sum("count_trades").alias("count_trades"),
    ]


def as_history(bars: DataFrame) -> DataFrame:
    """One-minute bars with their ``width`` and the messages behind their mean price, as ``downsample`` takes them."""
    priced = F.when(F.col("avg_price").isNotNull(), F.col("count_trades")).otherwise(0)
    timed = bars.where(F.col("window_start").isNotNull())
    return timed.select(F.lit(WIDTHS[0]).alias("width"), "window_start", "symbol", *BAR_MEASURES, priced.alias("priced_trades"))


def downsample(history: DataFrame, minute_days: int = 3, hour_days: int = 7) -> DataFrame:
    """``history`` with one-minute bars for the newest days, hourly ones before them, and daily ones from ``hour_days`` on.

    Ages count UTC days back from the newest bar's. Bars never become finer again,
    so the result can be downsampled anew as days are added.
    """
    day = floor_time("window_start", "1 day")
    newest = history.agg(F.max(F.unix_micros(day))).scalar()
    age = (newest - F.unix_micros(day)) / duration_micros("1 day")
    names = F.array(*map(F.lit, WIDTHS))
    due = F.when(age < minute_days, 1).when(age < hour_days, 2).otherwise(3)
    level = F.greatest(F.array_position(names, F.col("width")).cast("int"), due)
    start = F.when(level == 1, F.col("window_start")).when(level == 2, floor_time("window_start", "1 hour")).otherwise(day)
    dealt = history.withColumns({"width": F.element_at(names, level), "window_start": start})
    return dealt.groupBy("width", "window_start", "symbol").agg(*merged_measures("priced_trades"), F.sum("priced_trades").alias("priced_trades"))


def respelled_symbols(bars: DataFrame) -> DataFrame:
    """(symbol, spelling) for symbols that another spelling of the same instrument replaces.

    Spellings of one instrument differ in letter case, surrounding white space or
    Unicode form only. The one with the most messages stays, of equals the lesser text.
    """
    totals = bars.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.sum("count_trades").alias("messages"))
    folded = totals.withColumn("folded", fold_symbol_udf()("symbol"))
    best = folded.groupBy("folded").agg(F.min(F.struct(-F.col("messages"), "symbol"))["symbol"].alias("spelling"))
    return folded.join(best, "folded").where(F.col("symbol") != F.col("spelling")).select("symbol", "spelling")


def unified_bars(bars: DataFrame, respelled: DataFrame) -> DataFrame:
    """``bars`` under one spelling per instrument; those that meet in one minute are merged, and ``bars`` counts them.

    Pass plain tables: Spark then splits the bars of a very common symbol in the join.
    """
    named = bars.join(respelled, "symbol", "left").withColumn("symbol", F.coalesce("spelling", "symbol"))
    return named.groupBy("symbol", "window_start").agg(
        F.max("doc_id").alias("doc_id"), F.max("window_end").alias("window_end"), *merged_measures("count_trades"), F.count(F.lit(1)).alias("bars")
    )
