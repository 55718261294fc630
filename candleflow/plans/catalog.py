"""Ready-to-run jobs over a data folder holding the exported tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame. Jobs with side effects (tables, the
document store, point files, checkpoints) write below a fresh folder under
``spark.checkpoint.dir`` and return what they wrote, read back. Dashboard
panels cover the whole store with hourly buckets.
"""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.config import BAR_COLUMNS, DEFAULTS, DOC_COLUMNS, run_folder, use_utc
from candleflow.functions.times import iso_text
from candleflow.operators import bands
from candleflow.operators import bars as B
from candleflow.operators import candles as C
from candleflow.operators import decode as D
from candleflow.operators import feed as FD
from candleflow.operators import log as LG
from candleflow.operators import merging as M
from candleflow.operators import serving as S
from candleflow.operators import spikes as SP
from candleflow.operators import store as ST
from candleflow.operators.forecast import train_and_score
from candleflow.operators.redelivery import redelivered_files as find_redelivered
from candleflow.plans import bar_jobs as J
from candleflow.plans.delivery import Sinks, bar_points, deliver, export_points
from candleflow.plans.ingest import ingest_feed
from candleflow.sources import tables as T
from candleflow.sources import topic_log
from candleflow.sources.bar_history import BarHistory
from candleflow.sources.document_store import DocumentStore
from candleflow.streaming import jobs as SJ
from candleflow.streaming.bars import RunReport
from candleflow.streaming.board import PriceBoard, stream_prices_to_board

PANEL_STEP = "1 hour"
BAR_SCHEMA = (
    "window_start timestamp, window_end timestamp, symbol string, avg_price double, max_price double, "
    "min_price double, sum_volume double, count_trades bigint"
)


def _ticks(spark: SparkSession, folder: str, fallback=None) -> DataFrame:
    return D.canonical_ticks(T.message_log(use_utc(spark), folder), fallback=fallback)


# Decoding -----------------------------------------------------------------


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_envelope(T.message_log(use_utc(spark), folder))


def resolve_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return D.event_time_resolution(T.message_log(use_utc(spark), folder), fallback=F.current_timestamp())


def resolve_price(spark: SparkSession, folder: str) -> DataFrame:
    return D.resolved_price(T.message_log(use_utc(spark), folder))


def resolve_volume(spark: SparkSession, folder: str) -> DataFrame:
    return D.resolved_volume(T.message_log(use_utc(spark), folder))


def resolve_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return D.resolved_symbol(T.message_log(use_utc(spark), folder))


def canonical_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical ticks (processing-time fallback), written partitioned by event date and read back."""
    out = run_folder(spark, "canonical_ticks")
    ticks = _ticks(spark, folder, fallback=F.current_timestamp())
    # Rebalancing gives a small date one writer and splits a large one by its bytes.
    dated = ticks.withColumn("event_date", F.to_date("event_ts")).hint("rebalance", "event_date")
    dated.write.partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).drop("event_date")


def decode_failures(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_failures(T.message_log(use_utc(spark), folder))


def alias_usage(spark: SparkSession, folder: str) -> DataFrame:
    return D.alias_usage(T.message_log(use_utc(spark), folder))


def event_time_sources(spark: SparkSession, folder: str) -> DataFrame:
    return LG.event_time_sources(T.message_log(use_utc(spark), folder))


# Bars ---------------------------------------------------------------------


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.aggregate_bars(_ticks(spark, folder), "1 minute")


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.aggregate_bars(_ticks(spark, folder), "1 hour")


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.aggregate_bars(_ticks(spark, folder), "1 day")


def hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    return C.candles(C.priced_ticks(T.message_log(use_utc(spark), folder)), "1 hour")


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of hourly returns for every pair of symbols; the returns are written
    once, since every symbol meets all others there."""
    path = f"{run_folder(spark, 'return_correlation')}/returns"
    C.price_returns(hourly_candles(spark, folder)).write.parquet(path)
    return C.return_correlation(spark.read.parquet(path))


def day_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol's last 24 hours, up to the newest message."""
    log = T.message_log(use_utc(spark), folder)
    newest = log.agg(F.max(F.unix_micros("timestamp"))).scalar()
    return C.ticker(C.priced_ticks(log), F.timestamp_micros(newest))


def symbol_activity(spark: SparkSession, folder: str) -> DataFrame:
    return B.symbol_activity(_ticks(spark, folder))


def backfill_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild bars from the whole log, quarantine untimed messages, upsert into a store seeded from bar_docs."""
    use_utc(spark)
    root = run_folder(spark, "backfill_minute_bars")
    store = DocumentStore(spark, f"{root}/store")
    store.seed(T.bar_docs(spark, folder))
    out = J.backfill_minute_bars(spark, T.message_log(spark, folder), f"{root}/out", store_root=f"{root}/store")
    return J.read_bars(spark, out.bars)


def csv_history_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.aggregate_bars(FD.history_ticks(T.feed_lines(use_utc(spark), folder)), "1 minute")


def late_bar_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected bars for windows with late ticks, also upserted into a store seeded from bar_docs."""
    use_utc(spark)
    root = run_folder(spark, "late_bar_corrections")
    bars = J.late_bar_corrections(T.message_log(spark, folder))
    bars.write.parquet(f"{root}/corrections")
    saved = spark.read.parquet(f"{root}/corrections")
    store = DocumentStore(spark, f"{root}/store")
    store.seed(T.bar_docs(spark, folder))
    store.upsert(J.as_writes(saved, run_id=0))
    return saved


def repair_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Bars corrected for implausible prices, also upserted into a store seeded from bar_docs.

    The ticks at fault are written to a quarantine table, with the median that they were held against.
    """
    use_utc(spark)
    root = run_folder(spark, "repair_price_spikes")
    ticks = T.written(_ticks(spark, folder), "spike-ticks")
    marked = SP.with_spikes(ticks, T.written(SP.daily_medians(ticks), "price-medians"))
    marked.where("spike").drop("spike").write.parquet(f"{root}/quarantine")
    SP.repaired_bars(marked).write.parquet(f"{root}/corrections")
    saved = spark.read.parquet(f"{root}/corrections")
    store = DocumentStore(spark, f"{root}/store")
    store.seed(T.bar_docs(spark, folder))
    store.upsert(J.as_writes(saved, run_id=0))
    return saved


def reconcile_store_with_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return J.reconcile(T.message_log(spark, folder), T.bar_docs(spark, folder))


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return J.reconcile_summary(T.message_log(spark, folder), T.bar_docs(spark, folder))


# Topic log ----------------------------------------------------------------


def topic_peek(spark: SparkSession, folder: str) -> DataFrame:
    return LG.peek(T.message_log(use_utc(spark), folder), DEFAULTS.peek_messages)


def dedup_message_log(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "dedup_message_log")
    LG.clean_log(T.message_log(use_utc(spark), folder)).write.parquet(out)
    return spark.read.parquet(out)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return LG.consumer_lag(T.message_log(spark, folder), T.offset_commits(spark, folder))


def consume_after_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Pending messages of the default group; partitions whose commit was out of range
    are written to a report table next to the result."""
    use_utc(spark)
    log = T.message_log(spark, folder)
    positions = LG.group_positions(log, T.offset_commits(spark, folder), DEFAULTS.consumer_group)
    root = run_folder(spark, "consume_after_commits")
    positions.where("out_of_range").write.parquet(f"{root}/out_of_range")
    return LG.pending_messages(log, positions)


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return LG.duplicate_messages(T.message_log(use_utc(spark), folder))


def message_rate(spark: SparkSession, folder: str) -> DataFrame:
    return LG.message_rate(T.message_log(use_utc(spark), folder))


def late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return LG.late_ticks(T.message_log(use_utc(spark), folder))


def watermark_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Timed ticks that survive the shared watermark, each message judged against all earlier arrivals."""
    ticks = LG.ticks_with_lateness(T.message_log(use_utc(spark), folder))
    return ticks.where(~F.col("late")).select("partition", "offset", "event_ts", "close", "volume", "symbol")


# Approximate and summary analytics ---------------------------------------


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return LG.arrival_delay_quantiles(T.message_log(use_utc(spark), folder))


def approx_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return LG.approx_distinct_symbols(_ticks(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return LG.approx_price_quantiles(_ticks(spark, folder))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return LG.heavy_symbols(D.resolved_symbol(T.message_log(use_utc(spark), folder)))


def symbol_variants(spark: SparkSession, folder: str) -> DataFrame:
    return LG.symbol_variants(D.resolved_symbol(T.message_log(use_utc(spark), folder)))


# Feed ---------------------------------------------------------------------


def csv_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    return FD.scan_lines(T.feed_lines(spark, folder))


def parse_mixed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return FD.parse_ticks(T.feed_lines(spark, folder))


def parse_wide_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return FD.parse_wide(T.feed_lines(spark, folder))


def parse_narrow_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return FD.parse_narrow(T.feed_lines(spark, folder))


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    return FD.rejected_lines(T.feed_lines(spark, folder))


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return FD.reject_report(T.feed_lines(spark, folder))


def csv_layout_mix(spark: SparkSession, folder: str) -> DataFrame:
    return FD.layout_mix(T.feed_lines(spark, folder))


def stamp_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    ticks = FD.stamp_ingest_time(FD.parse_ticks(T.feed_lines(use_utc(spark), folder)))
    return ticks.select("file_name", "line_no", "timestamp")


def encode_tick_json(spark: SparkSession, folder: str) -> DataFrame:
    return FD.encode_messages(T.feed_lines(use_utc(spark), folder)).select("file_name", "line_no", "key", "value")


def ingest_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "ingest_csv_feed")
    out = ingest_feed(spark, T.feed_lines(spark, folder), f"{root}/out", f"{root}/topic", run_id="0")
    return spark.read.parquet(out.messages)


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the encoded feed (clock fixed at the job start) to a fresh topic log."""
    use_utc(spark)
    root = run_folder(spark, "topic_sink")
    encoded = FD.encode_messages(T.feed_lines(spark, folder))
    return topic_log.publish(spark, encoded, f"{root}/topic", "0", order_by=["file_name", "line_no"]).select(
        "partition", "offset", "key", "value"
    )


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return find_redelivered(T.feed_lines(spark, folder))


def target_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    return train_and_score(T.feed_lines(spark, folder))


# Store and serving ---------------------------------------------------------


def time_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    docs = T.bar_docs(use_utc(spark), folder)
    start, end = S.store_extent(docs)
    return S.time_range_filter(docs, start, end) if start is not None else docs.limit(0)


def _panel(fn, spark: SparkSession, folder: str, **kw) -> DataFrame:
    docs = T.bar_docs(use_utc(spark), folder)
    start, end = S.store_extent(docs)
    if start is None:
        start = end = F.lit("1970-01-01 00:00:00").cast("timestamp")
    return fn(docs, start, end, PANEL_STEP, **kw)


def avg_price_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(S.avg_price_by_symbol, spark, folder)


def volume_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(S.volume_by_symbol, spark, folder)


def price_range(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(S.price_range, spark, folder)


def gap_fill_null(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(S.gap_fill_counts, spark, folder)


def dashboard_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(S.avg_price_by_symbol, spark, folder, fill=True)


def dashboard_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(S.volume_by_symbol, spark, folder, fill=True)


def dashboard_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(S.price_range, spark, folder, fill=True)


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_documents(T.bar_docs(spark, folder), DEFAULTS.latest_docs)


def top_symbols_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_symbols_by_volume(T.bar_docs(use_utc(spark), folder), DEFAULTS.top_k)


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    return bands.price_bands(ST.store_bars(T.bar_docs(use_utc(spark), folder)))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ST.bar_gaps(T.bar_docs(use_utc(spark), folder))


def bar_emit_latency(spark: SparkSession, folder: str) -> DataFrame:
    return ST.emit_latency(T.bar_docs(use_utc(spark), folder))


def store_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ST.duplicate_keys(T.bar_docs(spark, folder))


def bar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ST.bar_documents(T.bar_writes(use_utc(spark), folder))


def bar_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    return bar_points(T.bar_writes(use_utc(spark), folder))


def upsert_bar_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a store from bar_docs, merge all bar writes, and read the new version back."""
    use_utc(spark)
    root = run_folder(spark, "upsert_bar_writes")
    store = DocumentStore(spark, f"{root}/store")
    store.seed(T.bar_docs(spark, folder))
    store.upsert(T.bar_writes(spark, folder))
    return store.read()


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the writes of every streaming run into a store seeded from bar_docs, and compact it.

    A report table beside the store tells versions and documents per day, before and after.
    """
    use_utc(spark)
    root = run_folder(spark, "store_compaction")
    store = DocumentStore(spark, f"{root}/store")
    store.seed(T.bar_docs(spark, folder))
    writes = T.bar_writes(spark, folder)
    for run in sorted(r.run_id for r in writes.select("run_id").distinct().collect()):
        store.upsert(writes.where(F.col("run_id") == run))
    store.versions_by_day().write.parquet(f"{root}/report/stage=before")
    store.compact()
    store.versions_by_day().write.parquet(f"{root}/report/stage=after")
    store.remove_superseded()
    return store.read().select(F.to_date(F.substring("window_start", 1, 10)).alias("day"), *DOC_COLUMNS)


def unify_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """One series per instrument, written as a new version of a store seeded from bar_docs."""
    use_utc(spark)
    store = DocumentStore(spark, f"{run_folder(spark, 'unify_symbols')}/store")
    store.seed(T.bar_docs(spark, folder))
    bars = T.written(ST.store_bars(store.read()), "bars-by-spelling")
    unified = T.written(M.unified_bars(bars, T.written(M.respelled_symbols(bars), "respelled-symbols")), "unified-bars")
    store.replace(unified.withColumns({c: iso_text(c) for c in ("window_start", "window_end")}).select(*DOC_COLUMNS))
    return unified.drop("doc_id", "window_end")


def downsample_old_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Shrink the older days of a bar history to hourly and daily bars; the bars they replace go once these are complete."""
    use_utc(spark)
    history = BarHistory(spark, f"{run_folder(spark, 'downsample_old_bars')}/history")
    history.replace(M.as_history(ST.store_bars(T.bar_docs(spark, folder))))
    history.replace(M.downsample(history.read()))
    history.remove_superseded()
    return history.read()


def timeseries_sink(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "timeseries_sink")
    return export_points(spark, T.bar_docs(spark, folder), f"{root}/points", "metrics", f"{root}/audit", "export")


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows per delivery of bar_writes, appended to an audit table and read back."""
    use_utc(spark)
    root = run_folder(spark, "batch_audit")
    ST.batch_audit(T.bar_writes(spark, folder)).write.mode("append").parquet(f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")


def bar_write_latency(spark: SparkSession, folder: str) -> DataFrame:
    return ST.write_latency(T.bar_writes(use_utc(spark), folder))


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return ST.replayed_batches(T.bar_writes(spark, folder))


def fanout_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver all bar writes (every delivery, in written_at order) to a store seeded
    from bar_docs and to a point folder; one result row per delivery."""
    use_utc(spark)
    root = run_folder(spark, "fanout_sink")
    store = DocumentStore(spark, f"{root}/store")
    store.seed(T.bar_docs(spark, folder))
    sinks = Sinks(f"{root}/store", f"{root}/points", f"{root}/audit")
    return deliver(spark, T.bar_writes(spark, folder), "all", sinks)


# Streaming -----------------------------------------------------------------


def _stream_bars(spark: SparkSession, folder: str, width: str, report: RunReport | None = None) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "stream_bars")
    messages = T.stream_table(spark, folder, T.MESSAGE_LOG)
    SJ.stream_bars_to_table(messages, f"{root}/bars", f"{root}/checkpoint", width=width, report=report)
    return spark.read.schema(BAR_SCHEMA).parquet(f"{root}/bars").select(*BAR_COLUMNS)


def stream_bars_append(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_bars(spark, folder, "1 minute")


def stream_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_bars(spark, folder, "1 hour")


def stream_late_drop_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the streamed minute bars: input rows and ticks dropped as late."""
    report = RunReport()
    _stream_bars(spark, folder, "1 minute", report)
    return report.as_frame(spark)


def stream_minute_bars(spark: SparkSession, folder: str, starting: str = "earliest") -> DataFrame:
    """The whole streaming job from a starting position: bars to the store, points and audit."""
    use_utc(spark)
    root = run_folder(spark, "stream_minute_bars")
    store = DocumentStore(spark, f"{root}/store")
    store.seed(T.bar_docs(spark, folder))
    sinks = Sinks(f"{root}/store", f"{root}/points", f"{root}/audit")
    messages = T.stream_table(spark, folder, T.MESSAGE_LOG)
    messages = topic_log.from_position(messages, T.message_log(spark, folder), starting)
    SJ.stream_bars_to_stores(spark, messages, sinks, f"{root}/emitted", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/emitted/batch=*").select(*BAR_COLUMNS)


def stream_bars_from_offsets(spark: SparkSession, folder: str, starting: str | None = None) -> DataFrame:
    """One-minute bars of what the bar job's consumer group has not read yet, or from another starting position.

    Partitions whose committed position was out of range are written to a report table next to the bars.
    """
    use_utc(spark)
    root = run_folder(spark, "stream_bars_from_offsets")
    log = T.message_log(spark, folder)
    if starting is None:
        positions = LG.group_positions(log, T.offset_commits(spark, folder), DEFAULTS.consumer_group)
        positions.write.parquet(f"{root}/positions")
        # One row per topic partition.
        starting = json.dumps({"log": {r.partition: r.position for r in spark.read.parquet(f"{root}/positions").collect()}})
    messages = T.stream_table(spark, folder, T.MESSAGE_LOG)
    SJ.stream_bars_from(spark, messages, log, f"{root}/bars", f"{root}/checkpoint", starting)
    return spark.read.schema(BAR_SCHEMA).parquet(f"{root}/bars").select(*BAR_COLUMNS)


def stream_last_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The latest price of every symbol once the log is drained."""
    use_utc(spark)
    root = run_folder(spark, "stream_last_prices")
    board = PriceBoard(spark, f"{root}/board")
    stream_prices_to_board(T.stream_table(spark, folder, T.MESSAGE_LOG), board, f"{root}/checkpoint")
    return board.read().select("symbol", "price", "event_ts", "partition", "offset")


def stream_canonical_ticks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "stream_canonical_ticks")
    messages = T.stream_table(spark, folder, T.MESSAGE_LOG)
    SJ.stream_ticks_to_table(messages, f"{root}/ticks", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/ticks").drop("batch", "event_date")


def stream_csv_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "stream_csv_folder_ingest")
    lines = T.stream_table(spark, folder, T.FEED_LINES)
    clock = int(time.time())
    SJ.stream_feed_ingest(spark, lines, f"{root}/out", f"{root}/topic", f"{root}/checkpoint", clock=clock)
    return spark.read.parquet(f"{root}/out/messages/batch=*").select("file_name", "line_no", "layout", "value")


def stream_upsert_bar_writes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "stream_upsert_bar_writes")
    store = DocumentStore(spark, f"{root}/store")
    store.seed(T.bar_docs(spark, folder))
    writes = T.stream_table(spark, folder, T.BAR_WRITES)
    SJ.stream_store_upserts(spark, writes, f"{root}/store", f"{root}/audit", f"{root}/checkpoint")
    return store.read()


# Reference SQL ---------------------------------------------------------------

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """A DuckDB statement over the exported tables (views named as the tables)
    that states what a job returns; kept beside the jobs as ``sql/NAME.sql``."""
    with open(f"{_SQL_DIR}/{name}.sql", encoding="utf-8") as f:
        return f.read()
