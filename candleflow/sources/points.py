"""Sinks for time-series points and audit rows.

Points are line-protocol text files in a folder per database; each batch
writes its own sub-folder in overwrite mode, and a point rewritten with the
same series and time replaces the old one in the time-series store, so a
replay is harmless. Point writes are best effort: a failure is recorded in the
audit table and the job goes on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.sources import fs

log = logging.getLogger(__name__)


def ensure_database(spark: SparkSession, root: str, db: str) -> str:
    folder = f"{root.rstrip('/')}/{db}"
    fs.mkdirs(spark, folder)
    return folder


def write_points(spark: SparkSession, lines: DataFrame, folder: str, batch: str) -> tuple[int, str | None]:
    """Write ``lines`` (one ``line`` column) as text; returns (points written, error)."""
    try:
        if lines.isEmpty():
            return 0, None
        target = f"{folder}/batch={batch}"
        lines.select("line").write.mode("overwrite").text(target)
        return spark.read.text(target).count(), None
    except Exception as exc:
        log.exception("point write for batch %s failed", batch)
        return 0, repr(exc)[:500]


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    if not fs.list_dirs(spark, folder):
        return spark.createDataFrame([], "line string")
    return spark.read.text(f"{folder}/batch=*").select(F.col("value").alias("line"))


def write_audit(path: str, batch: str, rows: DataFrame) -> None:
    """Record a batch's audit rows in a folder of its own, so that a replayed batch replaces them."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_audit(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
