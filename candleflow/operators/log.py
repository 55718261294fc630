"""Operators over the topic log: consumer positions, peeks, duplicates and rates."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.config import DEFAULTS
from candleflow.functions import payload as P
from candleflow.functions.plan import fence
from candleflow.operators.decode import unique_messages, with_payload

LOG_COLUMNS = ["partition", "offset", "key", "value", "timestamp"]


def clean_log(messages: DataFrame) -> DataFrame:
    """Each (partition, offset) once, with key, value and timestamp; resends are kept."""
    return unique_messages(messages.select(*LOG_COLUMNS))


def peek(messages: DataFrame, n: int = DEFAULTS.peek_messages) -> DataFrame:
    """The first ``n`` messages by broker time, partition and offset (all when n <= 0).

    Read-only: no consumer position is touched. The first ids are found on
    narrow columns with a top-n; only their payloads are fetched.
    """
    order = ["timestamp", "partition", "offset"]
    raw = messages.select("partition", "offset", "timestamp", "value")
    if n > 0:
        first = messages.select(*order).distinct().orderBy(*order).limit(n).select(F.struct(*order).alias("first"))
        raw = raw.join(first, F.struct(*order).eqNullSafe(F.col("first")), "left_semi")
    text = P.utf8_text("value")
    rows = unique_messages(raw).select(
        "partition", "offset", "timestamp", text.alias("payload"), P.json_kind(text).isNotNull().alias("json_ok")
    )
    return rows.orderBy(*order)


def log_range(messages: DataFrame) -> DataFrame:
    """Per partition: first retained offset and last offset + 1."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group_id, partition): the offset of the latest commit (ties: greater offset)."""
    return commits.groupBy("group_id", "partition").agg(
        F.max_by("offset", F.struct("committed_at", "offset")).alias("committed_offset")
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Committed position, retained log range and unread messages per group and partition.

    Both sides are reduced to one row per partition before the join, so the
    join is between two small tables whatever the size of the log.
    """
    c = latest_commits(commits).join(log_range(messages), "partition", "left")
    clamped = F.least(F.greatest(F.col("committed_offset"), F.col("log_start")), F.col("log_end"))
    out_of_range = (F.col("committed_offset") < F.col("log_start")) | (F.col("committed_offset") > F.col("log_end"))
    return c.select(
        "group_id",
        "partition",
        "committed_offset",
        "log_start",
        "log_end",
        (F.col("log_end") - clamped).alias("lag"),
        F.coalesce(out_of_range, F.lit(False)).alias("out_of_range"),
    )


def group_positions(messages: DataFrame, commits: DataFrame, group: str = DEFAULTS.consumer_group) -> DataFrame:
    """Start position of ``group`` per partition of the log, and whether it was out of range.

    A partition without commits starts at its first retained offset; a commit
    below it moves up to it; a commit past the end leaves nothing pending.
    """
    mine = latest_commits(commits.where(F.col("group_id") == group)).drop("group_id")
    pos = log_range(messages).join(mine, "partition", "left")
    position = F.greatest(F.coalesce(F.col("committed_offset"), F.col("log_start")), F.col("log_start"))
    out_of_range = (F.col("committed_offset") < F.col("log_start")) | (F.col("committed_offset") > F.col("log_end"))
    return pos.select(
        "partition",
        "committed_offset",
        "log_start",
        "log_end",
        position.alias("position"),
        F.coalesce(out_of_range, F.lit(False)).alias("out_of_range"),
    )


def pending_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's position: partition, offset, timestamp, value.

    ``positions`` has one row per topic partition, so it is broadcast and the
    log is filtered where it is read.
    """
    log = messages.select("partition", "offset", "timestamp", "value")
    pending = log.join(F.broadcast(positions.select("partition", "position")), "partition").where(F.col("offset") >= F.col("position"))
    # Copies of a message share its offset, so they are filtered alike; only
    # the pending messages are de-duplicated.
    return unique_messages(pending.select("partition", "offset", "timestamp", "value"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with equal key (null equals null) and value bytes.

    Two shuffles on purpose: the first, keyed by message id, is uniform; the
    second groups by (key, value) after a map-side partial count, so even a
    payload resent a billion times reaches its reducer as one partial row per
    task. Hash-partitioning once on (key, value) would put such a group in a
    single task.
    """
    return (
        clean_log(messages)
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("messages") >= 2)
    )


def message_rate(messages: DataFrame) -> DataFrame:
    """Per minute of broker time: messages, value bytes and distinct resolved symbols."""
    decoded = with_payload(
        messages.select(
            "partition", "offset", "key", "value", "timestamp"
        )
    ).select(
        "partition",
        "offset",
        F.date_trunc("minute", "timestamp").alias("minute"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"),
        P.resolve_symbol("payload", "k").alias("symbol"),
    )
    return (
        unique_messages(decoded)
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.countDistinct("symbol").alias("symbols"),
        )
    )


def event_time_sources(messages: DataFrame) -> DataFrame:
    """Per UTC day of broker time and resolution source: messages."""
    decoded = with_payload(messages.select("partition", "offset", "key", "value", "timestamp")).select(
        "partition",
        "offset",
        F.to_date("timestamp").alias("day"),
        P.event_time_source("payload").alias("source"),
    )
    return unique_messages(decoded).groupBy("day", "source").agg(F.count(F.lit(1)).alias("messages"))


def arrival_ticks(messages: DataFrame) -> DataFrame:
    """Canonical ticks (no fallback) with their broker timestamp."""
    decoded = with_payload(messages.select("partition", "offset", "key", "value", "timestamp")).select(
        "partition",
        "offset",
        "timestamp",
        P.resolve_event_time("payload", None).alias("event_ts"),
        P.resolve_price("payload").alias("close"),
        P.resolve_volume("payload").alias("volume"),
        P.resolve_symbol("payload", "k").alias("symbol"),
    )
    return unique_messages(fence(decoded, ["event_ts", "close", "volume", "symbol"]))


def arrival_delay_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact tick count and approximate p50/p90/p99 of broker time minus event time."""
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_ts")) / F.lit(1e6)
    ticks = arrival_ticks(messages).where(F.col("event_ts").isNotNull()).select("symbol", delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"), q.alias("q")).select(
        "symbol", "ticks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_symbols(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of event time: estimated distinct symbols (HyperLogLog++)."""
    return (
        ticks.where(F.col("event_ts").isNotNull() & F.col("symbol").isNotNull())
        .groupBy(F.date_trunc("hour", "event_ts").alias("hour"))
        .agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))
    )


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day and symbol: exact priced tick count, approximate median and p95 of price."""
    q = F.percentile_approx("close", [0.5, 0.95], accuracy)
    return (
        ticks.where(F.col("event_ts").isNotNull() & F.col("close").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "symbol")
        .agg(F.count(F.lit(1)).alias("ticks"), q.alias("q"))
        .select("day", "symbol", "ticks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def heavy_symbols(symbols: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all messages with a symbol, with counts.

    Counting per symbol is a partial aggregate, so each task ships one row per
    symbol it saw; the total is a scalar subquery over those counts, not a join.
    """
    named = symbols.where(F.col("symbol").isNotNull())
    counts = named.groupBy("symbol").agg(F.count(F.lit(1)).alias("messages"))
    # The total is summed from the per-symbol counts, so the subquery reuses
    # their shuffle instead of reading and decoding the input again.
    total = counts.select(F.sum("messages")).scalar()
    return counts.where(F.col("messages") >= total * F.lit(share))


def _fold_text(x):
    return None if x is None else unicodedata.normalize("NFKC", x).strip().lower()


def _fold_series(s: pd.Series) -> pd.Series:
    return s.map(_fold_text)


def fold_symbol_udf():
    """NFKC, surrounding white space removed, lower case: the folded form of a symbol."""
    return F.pandas_udf(_fold_series, "string")


def symbol_variants(symbols: DataFrame) -> DataFrame:
    """Folded symbols shared by two or more distinct symbols, with the variants and their messages.

    Symbols are counted first, so the Python folding runs once per distinct
    symbol, not once per message.
    """
    per_symbol = (
        symbols.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("messages"))
    )
    folded = per_symbol.withColumn("folded", fold_symbol_udf()("symbol"))
    return (
        folded.groupBy("folded")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list("symbol")).alias("variants"),
            F.sum("messages").alias("messages"),
        )
        .where(F.col("n") >= 2)
        .select("folded", "variants", "messages")
    )


def running_max_before(ticks: DataFrame, order_cols: list[str], value: str, chunks: int | None = None) -> DataFrame:
    """Add ``running_max``: the largest ``value`` among rows strictly earlier in ``order_cols``.

    The order is global, so a plain window would put every row in one task.
    Instead rows are range-partitioned into ordered chunks; each chunk gets a
    window over itself, and the maximum of all earlier chunks comes from a
    table with one row per chunk (its size is bounded by ``chunks``). The
    input and the chunk assignment are checkpointed, so both branches see the
    same chunks and the input is computed once.
    """
    spark = ticks.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialize the input once in the shared checkpoint folder: the range
    # partitioner samples its input before shuffling it, and sampling must not
    # decode the log a second time. The chunk of each row is materialized too:
    # two range shuffles sample independently and could draw different bounds.
    base = ticks.checkpoint()
    ranged = base.repartitionByRange(n, *order_cols).withColumn("chunk", F.spark_partition_id()).checkpoint()
    per_chunk = ranged.groupBy("chunk").agg(F.max(value).alias("chunk_max"))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select("chunk", F.max("chunk_max").over(earlier).alias("before_chunk"))
    inside = Window.partitionBy("chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("within_max", F.max(value).over(inside))
    # One row per chunk: bounded by ``chunks``.
    joined = within.join(F.broadcast(prefix), "chunk")
    running = F.greatest(F.col("within_max"), F.col("before_chunk"))
    return joined.withColumn("running_max", running).drop("within_max", "before_chunk", "chunk")


def ticks_with_lateness(
    messages: DataFrame, delay: str = DEFAULTS.watermark_delay, width: str = DEFAULTS.bar_width
) -> DataFrame:
    """Every timed tick with ``running_max`` and ``late``.

    Arrival order is broker time, then partition, then offset. A tick is late
    when its window ends at or before (largest earlier event time - delay).
    Ticks without an event time are ignored and move nothing. The result comes
    from checkpointed data, so jobs that need both the late and the kept ticks
    decode the log once.
    """
    from candleflow.functions.times import duration_micros

    d = duration_micros(delay)
    w = duration_micros(width)
    timed = arrival_ticks(messages).where(F.col("event_ts").isNotNull())
    with_max = running_max_before(timed, ["timestamp", "partition", "offset"], "event_ts")
    window_end_us = F.floor(F.unix_micros("event_ts") / F.lit(w)).cast("bigint") * F.lit(w) + F.lit(w)
    late = F.coalesce(window_end_us <= F.unix_micros("running_max") - F.lit(d), F.lit(False))
    return with_max.withColumn("late", late)


def late_ticks(messages: DataFrame, delay: str = DEFAULTS.watermark_delay, width: str = DEFAULTS.bar_width) -> DataFrame:
    """Ticks whose window had closed under the watermark of all earlier arrivals."""
    return late_rows(ticks_with_lateness(messages, delay, width))


def late_rows(lateness: DataFrame) -> DataFrame:
    return lateness.where("late").select(
        "partition",
        "offset",
        "symbol",
        "event_ts",
        "running_max",
        ((F.unix_micros("running_max") - F.unix_micros("event_ts")) / F.lit(1e6)).alias("lateness_seconds"),
    )
