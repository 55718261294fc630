"""Shared settings and the helpers that decide where jobs write.

Jobs that persist tables (bar tables, quarantines, the document store, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``. On a
cluster that is a shared file system, so a lost executor or a restarted driver
finds the same files again. A job never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Defaults:
    # Field names tried, in this order, for the tick price, volume and symbol.
    price_aliases: tuple = ("close", "Close", "close_price", "ClosePrice")
    volume_aliases: tuple = ("volume", "Volume", "vol", "Volume_(BTC)")
    # Symbol sources in order; "key" stands for the message key.
    symbol_sources: tuple = ("symbol", "key", "target", "asset_id", "Asset_ID")
    bar_width: str = "1 minute"
    watermark_delay: str = "2 minutes"
    measurement: str = "crypto_agg"
    consumer_group: str = "bar-aggregator"
    peek_messages: int = 10
    latest_docs: int = 5
    top_k: int = 5
    send_retries: int = 5
    # Input bytes that one micro-batch of a file stream takes.
    stream_batch_bytes: int = 64 << 30


DEFAULTS = Defaults()

BAR_MEASURES = ("avg_price", "max_price", "min_price", "sum_volume", "count_trades")
BAR_COLUMNS = ("window_start", "window_end", "symbol") + BAR_MEASURES
DOC_COLUMNS = ("doc_id", "symbol", "window_start", "window_end") + BAR_MEASURES


def use_utc(spark: SparkSession) -> SparkSession:
    """All bar times are UTC; pin the session time zone so text and dates agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that persist tables"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{shared_root(spark)}/candleflow/{job}/{uuid.uuid4().hex}"
