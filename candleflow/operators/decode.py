"""Message decoding operators: from topic messages to canonical ticks.

A message is identified by ``(partition, offset)``. Exports can hold the same
message twice (identical rows); a producer resend is a new offset and stays a
separate message. Deduplication runs on the narrow decoded projection, so the
shuffle carries a few dozen bytes per message instead of the raw payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.config import DEFAULTS
from candleflow.functions import payload as P
from candleflow.functions.plan import fence, with_computed_once

MESSAGE_ID = ["partition", "offset"]


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Rows sharing (partition, offset) are identical copies, so ``distinct`` over
    the projected columns is the same as keeping one per id, and it plans as a
    hash aggregate with a map-side combine (a keep-first aggregate over string
    columns would fall back to sorting).
    """
    return messages.distinct()


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (raw decoded map, first-key lookups) and ``k`` (key text)."""
    decoded = with_computed_once(messages, "payload", P.raw_payload(P.utf8_text("value")))
    return decoded.withColumn("k", P.utf8_text("key"))


def decode_envelope(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """partition, offset, data MAP<STRING,STRING>, k STRING; bad values give null data."""
    if dedup:
        messages = unique_messages(messages.select("partition", "offset", "key", "value"))
    decoded = with_computed_once(messages, "data", P.exact_payload(P.utf8_text("value")))
    return decoded.select("partition", "offset", "data", P.utf8_text("key").alias("k"))


def processing_time() -> Column:
    """The run's current time: one value for the whole query or micro-batch."""
    return F.current_timestamp()


def canonical_ticks(
    messages: DataFrame,
    fallback: Column | None = None,
    dedup: bool = True,
    price_aliases=DEFAULTS.price_aliases,
    volume_aliases=DEFAULTS.volume_aliases,
    symbol_sources=DEFAULTS.symbol_sources,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One canonical tick per message: partition, offset, event_ts, close, volume, symbol.

    ``fallback`` is the event time used when the payload has none that
    resolves; ``None`` leaves those ticks with a null event time. Nothing is
    filtered: undecodable messages become ticks with null measures. ``keep``
    names message columns, such as the broker timestamp, that stay beside these.
    """
    decoded = with_payload(messages).select(
        "partition",
        "offset",
        *keep,
        P.resolve_event_time("payload", fallback).alias("event_ts"),
        P.resolve_price("payload", price_aliases).alias("close"),
        P.resolve_volume("payload", volume_aliases).alias("volume"),
        P.resolve_symbol("payload", "k", symbol_sources).alias("symbol"),
    )
    ticks = fence(decoded, ["event_ts", "close", "volume", "symbol"])
    return unique_messages(ticks) if dedup else ticks


def event_time_resolution(messages: DataFrame, fallback: Column | None = None, dedup: bool = True) -> DataFrame:
    """partition, offset, event_ts, source ('epoch', 'iso' or 'fallback')."""
    out = with_payload(messages).select(
        "partition",
        "offset",
        P.resolve_event_time("payload", fallback).alias("event_ts"),
        P.event_time_source("payload").alias("source"),
    )
    return unique_messages(out) if dedup else out


def resolved_price(messages: DataFrame, aliases=DEFAULTS.price_aliases) -> DataFrame:
    return unique_messages(
        with_payload(messages).select("partition", "offset", P.resolve_price("payload", aliases).alias("close"))
    )


def resolved_volume(messages: DataFrame, aliases=DEFAULTS.volume_aliases) -> DataFrame:
    return unique_messages(
        with_payload(messages).select("partition", "offset", P.resolve_volume("payload", aliases).alias("volume"))
    )


def resolved_symbol(messages: DataFrame, sources=DEFAULTS.symbol_sources) -> DataFrame:
    return unique_messages(
        with_payload(messages).select("partition", "offset", P.resolve_symbol("payload", "k", sources).alias("symbol"))
    )


def decode_failures(messages: DataFrame) -> DataFrame:
    """Messages without a payload object, with reason 'empty', 'not_json' or 'not_object'."""
    text = P.utf8_text("value")
    kind = P.json_kind(text)
    reason = (
        F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "empty")
        .when(kind.isNull(), "not_json")
        .when(kind == "other", "not_object")
    )
    out = fence(messages.select("partition", "offset", reason.alias("reason")), ["reason"])
    return unique_messages(out.where(F.col("reason").isNotNull()))


def alias_usage(messages: DataFrame) -> DataFrame:
    """Per field ('close', 'volume', 'symbol') and supplying alias, the message count."""
    per_message = with_payload(messages).select(
        "partition",
        "offset",
        P.first_number_alias("payload", DEFAULTS.price_aliases).alias("close_alias"),
        P.first_number_alias("payload", DEFAULTS.volume_aliases).alias("volume_alias"),
        P.symbol_alias("payload", "k", DEFAULTS.symbol_sources).alias("symbol_alias"),
    )
    long = unique_messages(per_message).select(
        F.explode(
            F.array(
                F.struct(F.lit("close").alias("field"), F.col("close_alias").alias("alias")),
                F.struct(F.lit("volume").alias("field"), F.col("volume_alias").alias("alias")),
                F.struct(F.lit("symbol").alias("field"), F.col("symbol_alias").alias("alias")),
            )
        ).alias("u")
    ).select("u.field", "u.alias")
    return long.groupBy("field", "alias").agg(F.count(F.lit(1)).alias("messages"))
