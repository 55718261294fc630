"""The bar document store: flattening bars into documents and merging writes.

A document is a bar with ISO text window bounds, keyed by ``(symbol,
window_start)``; null symbols match each other and ``''`` is its own value.
The exported store has no unique index, so a key can hold several documents;
readers collapse them to the one with the greatest ``doc_id`` (ids sort in
insertion order). Writes replace whole documents and never add to them, so a
replayed micro-batch leaves the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.config import BAR_MEASURES, DOC_COLUMNS
from candleflow.functions.times import iso_text, parse_iso_text

KEY = ["symbol", "window_start"]

# Which write a stored document came from; null for documents of an export.
STAMP = ("written_at", "run_id", "batch_id")
STAMP_SCHEMA = "written_at timestamp, run_id int, batch_id bigint"


def bar_documents(bars: DataFrame) -> DataFrame:
    """Bars (TIMESTAMP window bounds) as documents with ISO text bounds; nulls stay null."""
    return bars.where(F.col("window_start").isNotNull()).select(
        "symbol",
        iso_text("window_start").alias("window_start"),
        iso_text("window_end").alias("window_end"),
        *BAR_MEASURES,
    )


def current_documents(docs: DataFrame) -> DataFrame:
    """One document per key: the one with the greatest doc_id."""
    payload = F.struct(*[F.col(c) for c in DOC_COLUMNS])
    return (
        docs.groupBy(*KEY)
        .agg(F.max_by(payload, F.col("doc_id")).alias("d"))
        .select(*[F.col(f"d.{c}").alias(c) for c in DOC_COLUMNS])
    )


def store_bars(docs: DataFrame) -> DataFrame:
    """Current documents as bars: window_start/window_end read as UTC instants."""
    return current_documents(docs).select(
        "doc_id",
        "symbol",
        parse_iso_text("window_start").alias("window_start"),
        parse_iso_text("window_end").alias("window_end"),
        *BAR_MEASURES,
    )


def new_doc_id(inserted_at, symbol, window_start):
    """A 24-hex id: 8 hex digits of insertion epoch seconds, then 16 of a key hash.

    Deterministic, so re-applying the same writes gives the same ids, and
    ordered by insertion time like the store's own ids.
    """
    secs = F.lpad(F.lower(F.hex(F.unix_seconds(inserted_at))), 8, "0")
    key_hash = F.lpad(F.lower(F.hex(F.xxhash64(F.coalesce(symbol, F.lit("\u0000null")), window_start))), 16, "0")
    return F.concat(secs, F.substring(key_hash, -16, 16))


def upsert(docs: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge bar writes into the store; one document per key of either side.

    ``writes`` are bars with TIMESTAMP bounds plus run_id, batch_id and
    written_at. The latest write of a key (written_at, then run and batch)
    replaces the whole document, nulls included; the key keeps its existing
    doc_id, or gets a new one. The result carries the stamp of each document's
    write, so an older write that arrives in a later merge doesn't win; a
    document without a stamp is older than every write. Store and writes go through one shuffle on the
    key: both sides are unioned and reduced with ``max_by``.
    """
    body = ["window_end", *BAR_MEASURES]
    stamp = [F.col(c) if c in docs.columns else F.lit(None).alias(c) for c in STAMP]
    written_at, run_id, batch_id = stamp
    store_side = docs.select(
        F.col("symbol"),
        F.col("window_start"),
        F.col("doc_id"),
        F.struct(
            written_at.cast("timestamp").alias("written_at"),
            run_id.cast("int").alias("run_id"),
            batch_id.cast("bigint").alias("batch_id"),
            F.lit(0).alias("src"),
            F.col("doc_id").alias("doc_id"),
        ).alias("rank"),
        F.struct(*[F.col(c) for c in body]).alias("body"),
    )
    docs_from_writes = writes.where(F.col("window_start").isNotNull())
    write_side = docs_from_writes.select(
        F.col("symbol"),
        iso_text("window_start").alias("window_start"),
        F.lit(None).cast("string").alias("doc_id"),
        F.struct(
            F.col("written_at"),
            F.col("run_id").cast("int").alias("run_id"),
            F.col("batch_id").cast("bigint").alias("batch_id"),
            F.lit(1).alias("src"),
            F.lit(None).cast("string").alias("doc_id"),
        ).alias("rank"),
        F.struct(
            iso_text("window_end").alias("window_end"),
            *[F.col(c) for c in BAR_MEASURES],
        ).alias("body"),
    )
    merged = (
        store_side.unionByName(write_side)
        .groupBy(*KEY)
        .agg(
            F.max("doc_id").alias("existing_id"),
            F.max_by(F.struct("body", "rank"), "rank").alias("winner"),
        )
    )
    first_write = F.col("winner.rank.written_at")
    doc_id = F.coalesce(F.col("existing_id"), new_doc_id(first_write, F.col("symbol"), F.col("window_start")))
    return merged.select(
        doc_id.alias("doc_id"),
        "symbol",
        "window_start",
        F.col("winner.body.window_end").alias("window_end"),
        *[F.col(f"winner.body.{c}").alias(c) for c in BAR_MEASURES],
        *[F.col(f"winner.rank.{c}").alias(c) for c in STAMP],
    )


def duplicate_keys(docs: DataFrame) -> DataFrame:
    """Keys holding two or more documents, their ids, and whether their contents differ."""
    body = F.struct("window_end", *BAR_MEASURES)
    return (
        docs.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
            F.min(body).alias("lo"),
            F.max(body).alias("hi"),
        )
        .where(F.col("docs") >= 2)
        .select(*KEY, "docs", "doc_ids", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("measures_differ"))
    )


def insertion_seconds(doc_id):
    """Insertion time of a document: its first 8 hex digits as epoch seconds."""
    return F.conv(F.substring(doc_id, 1, 8), 16, 10).cast("bigint")


def emit_latency(docs: DataFrame) -> DataFrame:
    """Per UTC day of window_end: how long after the window closed each document was inserted."""
    end = parse_iso_text("window_end")
    latency = insertion_seconds("doc_id") - F.unix_seconds(end)
    return (
        docs.where(end.isNotNull())
        .select(F.to_date(F.substring("window_end", 1, 10)).alias("day"), latency.alias("latency"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.min("latency").alias("min_latency"),
            F.max("latency").alias("max_latency"),
            F.avg("latency").alias("mean_latency"),
        )
    )


def bar_gaps(docs: DataFrame) -> DataFrame:
    """Per symbol: first and last bar start, bars, and whole minutes without a bar."""
    start = parse_iso_text("window_start")
    out = (
        docs.select("symbol", start.alias("start"))
        .where(F.col("start").isNotNull())
        .groupBy("symbol")
        .agg(
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            F.countDistinct("start").alias("bars"),
        )
    )
    minutes = F.floor((F.unix_micros("last_start") - F.unix_micros("first_start")) / F.lit(60_000_000)) + 1
    return out.select("symbol", "first_start", "last_start", "bars", (minutes - F.col("bars")).cast("bigint").alias("missing"))


def deliveries(writes: DataFrame) -> DataFrame:
    """Bar writes with identical rows once; a delivery is (run_id, batch_id, written_at)."""
    return writes.distinct()


def batch_audit(writes: DataFrame) -> DataFrame:
    """Per delivery: rows with a window_start and the smallest (window_start, symbol)."""
    sample = F.min(F.when(F.col("window_start").isNotNull(), F.struct("window_start", "symbol")))
    return (
        deliveries(writes)
        .groupBy("run_id", "batch_id", "written_at")
        .agg(F.count("window_start").alias("processed"), sample.alias("s"))
        .select(
            "run_id",
            "batch_id",
            "written_at",
            "processed",
            F.col("s.window_start").alias("sample_window_start"),
            F.col("s.symbol").alias("sample_symbol"),
        )
    )


def replayed_batches(writes: DataFrame) -> DataFrame:
    """Batches written more than once, and whether every delivery held the same bars.

    A bar that appears in every delivery of its batch has as many distinct
    deliveries as the batch; contents are equal exactly when that holds for
    every bar. This needs two grouped passes and no pairwise comparison.
    """
    bar_cols = [c for c in writes.columns if c not in ("run_id", "batch_id", "written_at")]
    per_bar = (
        deliveries(writes)
        .groupBy("run_id", "batch_id", *bar_cols)
        .agg(F.count(F.lit(1)).alias("in_deliveries"))
        .groupBy("run_id", "batch_id")
        .agg(F.min("in_deliveries").alias("min_in"), F.sum("in_deliveries").alias("distinct_rows"))
    )
    per_batch = writes.groupBy("run_id", "batch_id").agg(
        F.countDistinct("written_at").alias("deliveries"), F.count(F.lit(1)).alias("rows")
    )
    out = per_batch.join(per_bar, ["run_id", "batch_id"])
    return out.where((F.col("deliveries") > 1) | (F.col("rows") > F.col("distinct_rows"))).select(
        "run_id", "batch_id", "deliveries", "rows", (F.col("min_in") == F.col("deliveries")).alias("same_content")
    )


def write_latency(writes: DataFrame) -> DataFrame:
    """Per streaming run: how long after each bar's window closed it was written.

    Identical rows count once. With append mode under a watermark, the minimum
    is at least the watermark delay.
    """
    latency = (F.unix_micros("written_at") - F.unix_micros("window_end")) / F.lit(1e6)
    return (
        deliveries(writes)
        .where(F.col("window_end").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.min(latency).alias("min_seconds"),
            F.max(latency).alias("max_seconds"),
            F.avg(latency).alias("mean_seconds"),
        )
    )
