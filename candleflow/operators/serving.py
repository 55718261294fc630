"""Dashboard queries over stored bars: time range, bucketed roll-ups, gap fill, top-k.

Bars come from the document store, one per key (greatest doc_id wins), with
``window_start`` read as UTC. Buckets are ``window_start`` floored to a
multiple of ``step`` since the epoch, so the first bucket may begin before the
range start. Ranges are half-open: ``start <= window_start < end``.

Gap filling never crosses series with a bucket table. Each series that has a
bar in range expands its own bucket list in bounded chunks, and that grid is
unioned with the bars and reduced in the same aggregation that computes the
roll-up, so the whole panel costs one shuffle on (bucket, symbol).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.times import as_timestamp, duration_micros, floor_time, iso_text, parse_iso_text
from candleflow.operators.store import current_documents, store_bars

# Buckets generated per chunk when expanding a series' bucket list.
GRID_CHUNK = 1024


def in_range(bars: DataFrame, start, end, column: str = "window_start") -> DataFrame:
    """Bars whose start lies in [start, end)."""
    c = F.col(column)
    return bars.where((c >= as_timestamp(start)) & (c < as_timestamp(end)))


def near_range(docs: DataFrame, start, end) -> DataFrame:
    """Documents whose window_start text can lie in [start, end).

    The text sorts like the time, so the comparison reaches the table's scan
    and skips files and row groups outside the range.
    """
    c = F.col("window_start")
    return docs.where((c >= iso_text(as_timestamp(start))) & (c <= iso_text(as_timestamp(end))))


def time_range_filter(docs: DataFrame, start, end) -> DataFrame:
    """Store documents whose window_start text, read as UTC, lies in [start, end).

    Documents are returned unchanged: duplicates and null symbols are kept.
    """
    t = parse_iso_text("window_start")
    return near_range(docs, start, end).where((t >= as_timestamp(start)) & (t < as_timestamp(end)))


def ranged_bars(docs: DataFrame, start, end, step: str) -> DataFrame:
    """Current store bars in range, with their bucket."""
    bars = in_range(store_bars(near_range(docs, start, end)), start, end)
    return bars.withColumn("bucket", floor_time("window_start", step))


def _grid(series: DataFrame, start, end, step: str) -> DataFrame:
    """Every bucket from the bucket of ``start`` to that of the last instant before ``end``,
    for each row of ``series``; expanded in chunks so no array exceeds GRID_CHUNK."""
    w = duration_micros(step)
    first = F.floor(F.unix_micros(as_timestamp(start)) / F.lit(w)).cast("bigint")
    last = F.floor((F.unix_micros(as_timestamp(end)) - 1) / F.lit(w)).cast("bigint")
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((last - first) / GRID_CHUNK).cast("bigint"))
    with_chunk = series.select("*", F.explode(chunks).alias("chunk"))
    lo = first + F.col("chunk") * GRID_CHUNK
    hi = F.least(lo + GRID_CHUNK - 1, last)
    grid = with_chunk.select("*", F.explode(F.sequence(lo, hi)).alias("n")).drop("chunk")
    return grid.withColumn("bucket", F.timestamp_micros(F.col("n") * F.lit(w))).drop("n")


def _rollup(bars: DataFrame, keys: list[str], aggs: list[Column], fill: bool, start, end, step: str) -> DataFrame:
    value_cols = [c for c in bars.columns if c not in keys]
    if not fill:
        return bars.groupBy(*keys).agg(*aggs)
    series_keys = [k for k in keys if k != "bucket"]
    if series_keys:
        series = bars.select(*series_keys).distinct()
    else:
        series = bars.select(F.lit(1).alias("_any")).limit(1)
    grid = _grid(series, start, end, step)
    grid = grid.select(*keys, *[F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in value_cols])
    return bars.select(*keys, *value_cols).unionByName(grid).groupBy(*keys).agg(*aggs)


def avg_price_by_symbol(docs: DataFrame, start, end, step: str, fill: bool = False) -> DataFrame:
    """Per bucket and symbol: unweighted mean of bar average prices."""
    bars = ranged_bars(docs, start, end, step).select("bucket", "symbol", "avg_price")
    return _rollup(bars, ["bucket", "symbol"], [F.avg("avg_price").alias("mean_price")], fill, start, end, step)


def volume_by_symbol(docs: DataFrame, start, end, step: str, fill: bool = False) -> DataFrame:
    """Per bucket and symbol: total bar volume, null when no bar had one."""
    bars = ranged_bars(docs, start, end, step).select("bucket", "symbol", "sum_volume")
    return _rollup(bars, ["bucket", "symbol"], [F.sum("sum_volume").alias("total_volume")], fill, start, end, step)


def price_range(docs: DataFrame, start, end, step: str, fill: bool = False) -> DataFrame:
    """Per bucket across all symbols: lowest bar low and highest bar high."""
    bars = ranged_bars(docs, start, end, step).select("bucket", "min_price", "max_price")
    aggs = [F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price")]
    return _rollup(bars, ["bucket"], aggs, fill, start, end, step)


def gap_fill_counts(docs: DataFrame, start, end, step: str) -> DataFrame:
    """Dense (bucket, symbol) grid for every series with a bar in range; bars per cell or null."""
    bars = ranged_bars(docs, start, end, step).select("bucket", "symbol", F.lit(1).alias("bar"))
    bars_count = F.count("bar")
    out = _rollup(bars, ["bucket", "symbol"], [bars_count.alias("bars")], True, start, end, step)
    return out.select("bucket", "symbol", F.when(F.col("bars") > 0, F.col("bars")).alias("bars"))


def latest_documents(docs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` documents with the greatest doc_id, newest first, ranked from 1.

    Sort-and-limit plans as a per-partition top-n and a final merge of n rows
    per partition, never a full sort.
    """
    top = docs.orderBy(F.col("doc_id").desc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("doc_id").desc())).cast("int"))
    return ranked.select("rank", *docs.columns)


def top_symbols_by_volume(docs: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day of window_start: the k symbols with the most stored volume."""
    bars = current_documents(docs).where(F.col("symbol").isNotNull())
    day = F.to_date(F.substring("window_start", 1, 10))
    daily = (
        bars.where(parse_iso_text("window_start").isNotNull())
        .groupBy(day.alias("day"), "symbol")
        .agg(F.sum("sum_volume").alias("total_volume"))
        .where(F.col("total_volume").isNotNull())
    )
    w = Window.partitionBy("day").orderBy(F.col("total_volume").desc(), F.col("symbol").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "symbol", "total_volume")


def store_extent(docs: DataFrame):
    """(first window_start, last window_start + 1 second) of the store as timestamp
    literals, for panels over the whole store; (None, None) when it is empty."""
    t = F.unix_micros(parse_iso_text("window_start"))
    row = docs.select(F.min(t).alias("lo"), F.max(t).alias("hi")).first()
    if row is None or row.lo is None:
        return None, None
    return F.timestamp_micros(F.lit(row.lo)), F.timestamp_micros(F.lit(row.hi + 1_000_000))
