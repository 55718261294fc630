"""Time helpers: durations, epoch-aligned buckets and the store's ISO text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds per unit for duration text such as "1 minute" or "15 minutes".
_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}

# The document store's window text: UTC, no fraction, no zone.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def duration_micros(text: str) -> int:
    """Length of a fixed duration such as '1 minute', '2 hours' or '1 day'."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", text)
    if not m or m.group(2).lower() not in _UNIT_MICROS:
        raise ValueError(f"not a fixed duration: {text!r}")
    micros = int(m.group(1)) * _UNIT_MICROS[m.group(2).lower()]
    if micros <= 0:
        raise ValueError(f"duration must be positive: {text!r}")
    return micros


def floor_time(ts, width: str) -> Column:
    """Start of the epoch-aligned bucket of ``width`` holding ``ts``."""
    w = duration_micros(width)
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(w)).cast("bigint") * F.lit(w))


def plus(ts, width: str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(duration_micros(width)))


def iso_text(ts) -> Column:
    """Timestamp as the store's window text, in UTC whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")), ISO_SECONDS)


def parse_iso_text(text) -> Column:
    """The store's window text read as a UTC instant."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(ISO_SECONDS + "X"))


def as_timestamp(value) -> Column:
    """A Python datetime, date or ISO text as a timestamp literal (UTC)."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp")
