"""Delivering bars to the stores: the fan-out used by streaming and batch runs.

A micro-batch of bars goes to the document store first and to the
time-series store second. The document upsert must succeed, or the batch fails
and Spark replays it into the same idempotent upsert; the point write is best
effort and only leaves an audit record when it fails. The batch is persisted
so both sinks read it once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.config import DEFAULTS
from candleflow.functions.lineproto import point_line
from candleflow.functions.times import parse_iso_text
from candleflow.operators.store import bar_documents, batch_audit
from candleflow.sources import external, points
from candleflow.sources.document_store import DocumentStore

AUDIT_SCHEMA = (
    "delivery_batch string, run_id int, batch_id bigint, written_at timestamp, processed bigint, "
    "sample_window_start timestamp, sample_symbol string, points bigint, point_error string"
)


@dataclass
class Sinks:
    """Where bars go. The two client factories are optional: with them, bars also
    go to a document database and a time-series database, straight from the executors."""

    store_root: str
    points_root: str
    audit_path: str
    database: str = "metrics"
    measurement: str = DEFAULTS.measurement
    document_client: Callable | None = None
    point_sender: Callable | None = None


def latest_writes(writes: DataFrame) -> DataFrame:
    """The last write of each bar, by written_at, then run and batch."""
    last = F.max_by(F.struct(*writes.columns), F.struct("written_at", "run_id", "batch_id"))
    return writes.groupBy("symbol", "window_start").agg(last.alias("w")).select("w.*")


def in_write_order(writes: DataFrame) -> DataFrame:
    """Distinct writes, all of one bar in one partition and the last one last,
    as a later point replaces an earlier one of the same series and time."""
    placed = writes.distinct().repartition("symbol", "window_start")
    return placed.sortWithinPartitions("written_at", "run_id", "batch_id")


def bar_points(bars: DataFrame, measurement: str = DEFAULTS.measurement) -> DataFrame:
    """Line-protocol points of bars with TIMESTAMP bounds."""
    return bars.select(point_line("symbol", "window_start", measurement=measurement).alias("line")).where(
        F.col("line").isNotNull()
    )


def document_points(docs: DataFrame, measurement: str = DEFAULTS.measurement) -> DataFrame:
    """Line-protocol points of store documents (window_start text read as UTC)."""
    return docs.select(
        point_line("symbol", parse_iso_text("window_start"), measurement=measurement).alias("line")
    ).where(F.col("line").isNotNull())


def deliver(
    spark: SparkSession, writes: DataFrame, batch_key: str, sinks: Sinks, empty: tuple[int, int] | None = None
) -> DataFrame:
    """Send one micro-batch of bar writes to both stores and record its audit rows.

    ``writes`` holds run_id, batch_id, written_at and the bar columns; it may
    contain several deliveries (replays), which the upsert orders by
    written_at. ``empty`` is the (run_id, batch_id) under which a batch without
    bars is audited; a batch delivered again replaces its audit rows. Returns, read back from the audit table, one row per delivery:
    run_id, batch_id, written_at, docs (bars upserted) and points (lines written).
    """
    batch = writes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if batch.count() == 0 and empty:
            row = (batch_key, *empty, datetime.now(), 0, None, None, 0, None)
            points.write_audit(sinks.audit_path, batch_key, spark.createDataFrame([row], AUDIT_SCHEMA))
            return _delivered(spark, sinks, batch_key)
        DocumentStore(spark, sinks.store_root).upsert(batch)
        if sinks.document_client:
            external.upsert_documents(bar_documents(latest_writes(batch)), sinks.document_client)
        try:
            folder = points.ensure_database(spark, sinks.points_root, sinks.database)
            lines = bar_points(in_write_order(batch), sinks.measurement)
            written, error = points.write_points(spark, lines, folder, batch_key)
            if sinks.point_sender:
                external.post_points(lines, sinks.point_sender, sinks.database)
        except Exception as exc:
            written, error = 0, repr(exc)[:500]
        lines = F.count(bar_points_column(sinks.measurement)) if error is None else F.lit(0)
        per_delivery = (
            batch.distinct()
            .where(F.col("window_start").isNotNull())
            .groupBy("run_id", "batch_id", "written_at")
            .agg(lines.cast("bigint").alias("points"))
        )
        audit = batch_audit(batch).join(per_delivery, ["run_id", "batch_id", "written_at"], "left").select(
            F.lit(batch_key).alias("delivery_batch"),
            "run_id",
            "batch_id",
            "written_at",
            "processed",
            "sample_window_start",
            "sample_symbol",
            F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
            F.lit(error).cast("string").alias("point_error"),
        )
        points.write_audit(sinks.audit_path, batch_key, audit)
    finally:
        batch.unpersist()
    return _delivered(spark, sinks, batch_key)


def _delivered(spark: SparkSession, sinks: Sinks, batch_key: str) -> DataFrame:
    mine = points.read_audit(spark, sinks.audit_path, AUDIT_SCHEMA).where(F.col("delivery_batch") == batch_key)
    return mine.select("run_id", "batch_id", "written_at", F.col("processed").alias("docs"), "points")


def bar_points_column(measurement: str = DEFAULTS.measurement):
    return point_line("symbol", "window_start", measurement=measurement)


def export_points(spark: SparkSession, docs: DataFrame, root: str, database: str, audit_path: str, batch_key: str) -> DataFrame:
    """Write store documents as point files (best effort) and read the folder back."""
    folder = points.ensure_database(spark, root, database)
    written, error = points.write_points(spark, document_points(docs), folder, batch_key)
    if error is not None:
        row = spark.createDataFrame([(batch_key, error)], "batch string, error string")
        points.write_audit(audit_path, batch_key, row)
    return points.read_points(spark, folder)
