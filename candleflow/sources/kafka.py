"""The message broker as a Spark source and sink (Spark's built-in ``kafka`` format).

These need the ``spark-sql-kafka`` package on the cluster's classpath. Reads
return ``partition, offset, key, value, timestamp`` like the offline topic log,
so every decoding operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.config import DEFAULTS

LOG_COLUMNS = ["partition", "offset", "key", "value", "timestamp"]


def starting_offsets(value: str | None) -> str:
    """'latest' or 'earliest' in any letter case, or per-partition JSON passed unchanged."""
    if value is None:
        return "latest"
    lowered = value.strip().lower()
    return lowered if lowered in ("latest", "earliest") else value


def topic_stream(spark: SparkSession, servers: str, topic: str, starting: str | None = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; lost or expired offsets do not fail the query."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets(starting))
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*LOG_COLUMNS)


def topic_batch(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The retained topic from its earliest offsets, as a batch; commits nothing."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", "false")
        .load()
        .select(*LOG_COLUMNS)
    )


def publish(messages: DataFrame, servers: str, topic: str, retries: int = DEFAULTS.send_retries) -> None:
    """Send ``key, value`` rows to ``topic``; the producer retries a failed send."""
    (
        messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.retries", str(retries))
        .save()
    )
