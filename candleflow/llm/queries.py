"""Ready-to-run jobs over a data folder with documents, pages and benchmark tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.decontaminate import leaked_items
from candleflow.llm.language import detect, fit
from candleflow.llm.line_dedup import without_repeated_lines
from candleflow.llm.mixing import drawn
from candleflow.llm.near_duplicates import near_duplicates
from candleflow.llm.pii import KINDS, personal_data, span_text
from candleflow.llm.quality import quality_report
from candleflow.llm.scoring import lm_scores
from candleflow.llm.tokens import token_count
from candleflow.llm.warc import read_archives, write_archives

# Weights dealt in turn to the sources, and the mix's words as a share of the corpus.
MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET = 1.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with exchanged numbers, names and units."""
    return leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines dropped that an earlier line repeats, up to one word."""
    found = without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", "row.text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document and the number of documents linked to it."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    found = drawn(_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_BUDGET, keep=["doc_id"])
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("size")).otherwise(0)).alias("taken")
    return found.groupBy("row.doc_id", "size", "source_size", "target").agg(taken)


def language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    filters = fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), detect(docs["text"], filters, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer file defaults to one in the folder that TOKENIZER_DIR names."""
    docs = _table(spark, folder, "documents")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", token_count(spark, docs["text"], path).alias("n_tokens"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return lm_scores(_table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read them back through the capture index, and tell what each record holds."""
    return read_archives(write_archives(_table(spark, folder, "pages"))).drop("url")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(span_text(F.col("rules")), 256).alias("base_sha256"),
        span_text(F.concat("rules", "found")).alias("spans"),
    )
