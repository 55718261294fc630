"""CSV feed operators: from raw feed lines to typed ticks and JSON messages.

Input is ``file_name, line_no, line`` (one row per physical line; line 0 of
each file is a header slot and is skipped unread). Each line picks its layout
by field count, so one scan serves files with wide lines, narrow lines or both,
with no union and no shuffle. Rejected lines are kept as a table with a reason
instead of being logged and lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions import feed as L
from candleflow.functions.plan import fence, with_computed_once

WIDE_COLUMNS = ("Asset_ID", "count", "open", "high", "low", "close", "volume", "vwap", "symbol")
NARROW_COLUMNS = ("open", "high", "low", "close", "volume", "symbol")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Data lines: line 0 dropped, blank lines dropped, surrounding white space removed."""
    stripped = F.regexp_replace("line", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return (
        lines.where(F.col("line_no") > 0)
        .select("file_name", "line_no", stripped.alias("line"))
        .where(F.col("line") != "")
    )


def line_classes(lines: DataFrame) -> DataFrame:
    """Every physical line with a class, in one projection.

    ``kind`` is 'header' (line 0, unread), 'blank' (empty after stripping),
    'wide' (10 fields), 'narrow' (7), 'bad_arity' (any other count) or
    'bad_number' (a non-empty numeric field that is not a number). ``line`` is
    the stripped text and ``parts`` its stripped fields; other columns stay.
    """
    stripped = F.regexp_replace("line", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    scanned = with_computed_once(lines.withColumn("line", stripped), "parts", L.fields("line"))
    n = F.size("parts")
    wide_pos = [L.WIDE_FIELDS.index(f) for f in L.WIDE_NUMBERS]
    narrow_pos = [L.NARROW_FIELDS.index(f) for f in L.NARROW_NUMBERS]
    kind = (
        F.when(F.col("line_no") == 0, "header")
        .when(F.col("line") == "", "blank")
        .when(n == 10, F.when(L.bad_numbers("parts", wide_pos), "bad_number").otherwise("wide"))
        .when(n == 7, F.when(L.bad_numbers("parts", narrow_pos), "bad_number").otherwise("narrow"))
        .otherwise("bad_arity")
    )
    return fence(scanned.withColumn("kind", kind), ["kind"])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after line 0, not blank) with their stripped fields and class."""
    return line_classes(lines).where(~F.col("kind").isin("header", "blank"))


def _field(layout_fields, name) -> Column:
    return F.get(F.col("parts"), layout_fields.index(name))


def _tick_columns() -> list[Column]:
    """Typed tick columns of a classified line, each field parsed once.

    The narrow layout is the wide one without asset id and count, so a price
    or volume field sits two places further right in a wide line.
    """
    wide = F.col("kind") == "wide"
    shift = F.when(wide, 2).otherwise(0)

    def wide_only(name):
        return F.when(wide, L.number_value(_field(L.WIDE_FIELDS, name))).alias(name)

    def both(name):
        at = F.lit(L.NARROW_FIELDS.index(name)) + shift
        return L.number_value(F.get(F.col("parts"), at)).alias(name)

    return [
        F.col("kind").alias("layout"),
        F.get(F.col("parts"), 0).alias("source_ts"),
        F.when(wide, _field(L.WIDE_FIELDS, "Asset_ID")).alias("Asset_ID"),
        wide_only("count"),
        both("open"),
        both("high"),
        both("low"),
        both("close"),
        both("volume"),
        wide_only("vwap"),
        F.when(wide, _field(L.WIDE_FIELDS, "Asset_ID")).otherwise(_field(L.NARROW_FIELDS, "symbol")).alias("symbol"),
    ]


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Accepted lines of both layouts as typed ticks.

    Columns: file_name, line_no, layout, source_ts (the unchecked time field),
    Asset_ID, count, open, high, low, close, volume, vwap, symbol. Empty
    numbers, nan and inf are null; narrow lines have null Asset_ID, count, vwap.
    """
    accepted = classify_lines(lines).where(F.col("kind").isin("wide", "narrow"))
    return accepted.select("file_name", "line_no", *_tick_columns())


def parse_wide(lines: DataFrame) -> DataFrame:
    return parse_ticks(lines).where(F.col("layout") == "wide").select("file_name", "line_no", *WIDE_COLUMNS)


def parse_narrow(lines: DataFrame) -> DataFrame:
    return parse_ticks(lines).where(F.col("layout") == "narrow").select("file_name", "line_no", *NARROW_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: file_name, line_no, line (stripped), reason."""
    return (
        classify_lines(lines)
        .where(F.col("kind").isin("bad_arity", "bad_number"))
        .select("file_name", "line_no", "line", F.col("kind").alias("reason"))
    )


def reject_report(lines: DataFrame) -> DataFrame:
    """Per reason: rejected lines, files, and the first (file_name, line_no)."""
    first = F.min(F.struct("file_name", "line_no"))
    return (
        rejected_lines(lines)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_name").alias("files"), first.alias("first"))
        .select("reason", "lines", "files", F.col("first.file_name").alias("example_file"),
                F.col("first.line_no").alias("example_line_no"))
    )


def layout_mix(lines: DataFrame) -> DataFrame:
    """Per file: all lines, blank lines after line 0, and accepted/rejected lines by class.

    One pass and one aggregation: every line is classified, line 0 and blank
    lines included.
    """
    kinds = ("blank", "wide", "narrow", "bad_arity", "bad_number")
    return line_classes(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in kinds]
    )


def ingest_clock(clock=None) -> Column:
    """Whole epoch seconds of ``clock``: a timestamp column, epoch seconds, or
    timestamp text (read in the session zone); default the query's start time."""
    if clock is None:
        clock = F.current_timestamp()
    elif isinstance(clock, (int, float)):
        clock = F.timestamp_seconds(F.lit(int(clock)))
    elif not isinstance(clock, Column):
        clock = F.lit(str(clock)).cast("timestamp")
    return F.unix_seconds(clock.cast("timestamp"))


def stamp_ingest_time(ticks: DataFrame, clock=None) -> DataFrame:
    """Replace the file's own time with the ingest time, in whole epoch seconds."""
    return ticks.withColumn("timestamp", ingest_clock(clock))


def tick_json(ticks: DataFrame) -> Column:
    """UTF-8 JSON text of a stamped tick, with the layout's key set and explicit nulls."""
    wide = F.struct(*[F.col(c) for c in WIDE_COLUMNS], F.col("timestamp"))
    narrow = F.struct(*[F.col(c) for c in NARROW_COLUMNS], F.col("timestamp"))
    opts = {"ignoreNullFields": "false"}
    return F.when(F.col("layout") == "wide", F.to_json(wide, opts)).otherwise(F.to_json(narrow, opts))


def encode_messages(lines: DataFrame, clock=None) -> DataFrame:
    """file_name, line_no, layout, key (null), value (JSON bytes) per accepted line."""
    stamped = stamp_ingest_time(parse_ticks(lines), clock)
    return stamped.select(
        "file_name",
        "line_no",
        "layout",
        F.lit(None).cast("binary").alias("key"),
        F.encode(tick_json(stamped), "UTF-8").alias("value"),
    )


def classified_messages(lines: DataFrame, clock=None) -> DataFrame:
    """One pass over the lines: file_name, line_no, line (stripped), kind, and
    the JSON message text for accepted lines (null for rejected ones). ``clock``
    may be a column of ``lines``."""
    classified = classify_lines(lines)
    accepted = F.col("kind").isin("wide", "narrow")
    stamped = classified.select("file_name", "line_no", "line", "kind", ingest_clock(clock).alias("timestamp"), *_tick_columns())
    return stamped.select(
        "file_name", "line_no", "line", "kind", F.when(accepted, tick_json(stamped)).alias("value")
    )


def history_ticks(lines: DataFrame) -> DataFrame:
    """Parsed ticks timed by their own time field instead of the ingest clock.

    The field is integer epoch seconds or 'yyyy-MM-dd HH:mm:ss' (UTC); any
    other text gives no time and the tick is left out.
    """
    from candleflow.functions.payload import MAX_EPOCH_SECOND, MIN_EPOCH_SECOND

    t = F.col("source_ts")
    secs = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    secs = F.when(secs.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), secs)
    text_time = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    event_ts = F.coalesce(F.timestamp_seconds(secs), text_time)
    return (
        parse_ticks(lines)
        .select("file_name", "line_no", event_ts.alias("event_ts"), "close", "volume", "symbol")
        .where(F.col("event_ts").isNotNull())
    )
