"""Readers for the exported tables a job starts from.

Tables are Parquet, one folder or file per table below a data folder. Readers
return plain DataFrames, so Catalyst prunes columns and pushes filters into the
scan; nothing is cached or collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleflow.config import DEFAULTS, run_folder
from candleflow.sources import fs

MESSAGE_LOG = "tick_messages"
FEED_LINES = "tick_lines"
OFFSET_COMMITS = "offset_commits"
BAR_DOCS = "bar_docs"
BAR_WRITES = "bar_writes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a batch scan at least one partition per core.

    A table written as one file with one row group scans as a single task, and
    decoding is CPU-bound, so such an input is dealt round-robin to the cores.
    Inputs made of many files or row groups already scan in parallel and pass
    through unchanged, so this adds no shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(folder, name)))


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    """The topic log as exported: partition, offset, key, value, timestamp."""
    return read_table(spark, folder, MESSAGE_LOG)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines: file_name, line_no, line."""
    return read_table(spark, folder, FEED_LINES)


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OFFSET_COMMITS)


def bar_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The bar document store as exported."""
    return read_table(spark, folder, BAR_DOCS)


def bar_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Bars emitted by streaming runs, waiting to be merged into the store."""
    return read_table(spark, folder, BAR_WRITES)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    For tables that are read more than once, and for aggregates before a join:
    Spark splits a very common key only where both sides are plain tables.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None, max_bytes: int = DEFAULTS.stream_batch_bytes
) -> DataFrame:
    """A table read as a file stream; each new Parquet file is new input.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams the data folder filtered to that file name.
    The schema comes from the files already there, since a stream cannot infer.
    A micro-batch takes files up to ``max_bytes``, or ``max_files`` if given, so
    a backlog is worked off in steps of bounded state.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A folder of Parquet segments (such as an offline topic log) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
