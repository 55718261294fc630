"""The feed ingest job: CSV lines in, one JSON message per good tick out.

One pass over the lines classifies, parses and encodes them into a table in
the run folder; rejected lines go from there to a quarantine table with their
reason, accepted ones to the topic log with a null key, and the run reports
its accepted and rejected counts.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators.feed import classified_messages
from candleflow.sources import topic_log


@dataclass
class IngestOutput:
    messages: str
    quarantine: str
    report: str
    log_root: str
    run_id: str


def ingest_feed(
    spark: SparkSession,
    lines: DataFrame,
    out_root: str,
    log_root: str,
    run_id: str,
    clock=None,
    partitions: int | None = None,
) -> IngestOutput:
    """Validate, parse and publish feed lines.

    ``clock`` is the ingest time stamped on every message (default: the job's
    start time, one value per run). Outputs: ``messages`` (file_name, line_no,
    layout, value as JSON text), ``quarantine`` (rejected lines with reason),
    ``report`` (accepted and rejected counts) and the run's topic-log segment.
    """
    if clock is None:
        clock = int(time.time())
    # Classify, parse and encode every line once; the outputs all read this table.
    classified_path = f"{out_root}/classified"
    classified_messages(lines, clock).write.mode("overwrite").parquet(classified_path)
    classified = spark.read.parquet(classified_path)

    messages_path = f"{out_root}/messages"
    accepted = classified.where(F.col("kind").isin("wide", "narrow"))
    accepted.select("file_name", "line_no", F.col("kind").alias("layout"), "value").write.mode("overwrite").parquet(
        messages_path
    )
    quarantine = f"{out_root}/quarantine"
    classified.where(F.col("kind").isin("bad_arity", "bad_number")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    ).write.mode("overwrite").parquet(quarantine)

    report = f"{out_root}/report"
    (
        classified.select(F.when(F.col("kind").isin("wide", "narrow"), "accepted").otherwise("rejected").alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
        .write.mode("overwrite")
        .parquet(report)
    )
    published = spark.read.parquet(messages_path).select(
        "file_name", "line_no", F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value")
    )
    topic_log.publish(spark, published, log_root, run_id, order_by=["file_name", "line_no"], partitions=partitions)
    return IngestOutput(messages_path, quarantine, report, log_root, run_id)
