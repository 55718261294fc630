"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last returns the mixed corpus. ``run`` writes every
stage's result to the cluster's shared folder, so a lost executor costs at most
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.decontaminate import without_leaks
from candleflow.llm.line_dedup import without_repeated_lines
from candleflow.llm.mixing import mixed
from candleflow.llm.near_duplicates import one_of_each
from candleflow.llm.quality import keep_good
from candleflow.llm.queries import MIX_BUDGET, MIX_WEIGHTS
from candleflow.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line repeats, and documents of which no line is left."""
    found = without_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("row.text").rlike("[^ \\t-\\r]"))
    return found.select("row.*").withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document may occur more than once."""
    return mixed(docs, MIX_WEIGHTS, MIX_BUDGET)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
