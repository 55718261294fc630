"""Feed files that arrive again under another name.

Every line becomes two hashes of its number and text. A file's fingerprint is their
exclusive or, which doesn't depend on the order of the rows and combines before the
shuffle. Only files with equal fingerprints are compared line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.operators.feed import parse_ticks

PRINT = ["lines", "print_a", "print_b"]


def fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: its number of lines and a fingerprint of all their numbers and texts."""
    hashed = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line"))
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), hashed(0).alias("print_a"), hashed(1).alias("print_b"))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files with exactly the lines of another: file_name, original, lines and ticks (its lines that the parser accepts).

    The original is the file with the shortest name, then the least one.
    """
    files = fingerprints(lines)
    first = F.min(F.struct(F.length("file_name").alias("size"), "file_name"))
    groups = files.groupBy(*PRINT).agg(first.alias("first"), F.count(F.lit(1)).alias("files")).where("files > 1")
    copies = files.join(groups, PRINT).select("file_name", F.col("first.file_name").alias("original"), "lines")
    copies = copies.where(F.col("file_name") != F.col("original"))

    own = lines.join(copies, "file_name")
    theirs = lines.select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("text"))
    same = own.join(theirs, ["original", "line_no"]).where(F.col("line") == F.col("text"))
    same = same.groupBy("file_name", "original", "lines").agg(F.count(F.lit(1)).alias("equal")).where(F.col("equal") == F.col("lines"))
    ticks = parse_ticks(own.select("file_name", "line_no", "line")).groupBy("file_name").agg(F.count(F.lit(1)).alias("ticks"))
    found = same.join(ticks, "file_name", "left")
    return found.select("file_name", "original", "lines", F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"))
