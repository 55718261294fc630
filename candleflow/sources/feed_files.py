"""Raw CSV feed files as ``file_name, line_no, line, landed`` rows, in batch or as a stream.

Each file is read whole (feed files hold at most a few thousand lines), split
into physical lines and numbered from 0, so line 0 is the header slot the
parser skips. A trailing newline does not make an extra empty line; Windows
line ends keep their ``\\r``, which the parser strips. ``landed`` is the file's
modification time. A stream takes files in that order, each once, as its
checkpoint remembers, and none is too old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(files: DataFrame, root: str) -> DataFrame:
    prefix = root.rstrip("/") + "/"
    path = F.input_file_name()
    name = F.when(F.instr(path, prefix) > 0, F.substring_index(path, prefix, -1)).otherwise(path)
    content = F.regexp_replace("value", r"\n$", "")
    landed = F.col("_metadata.file_modification_time").alias("landed")
    return files.select(name.alias("file_name"), landed, F.posexplode(F.split(content, "\n", -1)).alias("line_no", "line")).select(
        "file_name", F.col("line_no").cast("bigint"), "line", "landed"
    )


def read_feed_folder(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(
        root, wholetext=True
    )
    return _lines(files, root)


def stream_feed_folder(spark: SparkSession, root: str, pattern: str = "*.csv", max_files: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", "36500d")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _lines(reader.text(root, wholetext=True), root)
