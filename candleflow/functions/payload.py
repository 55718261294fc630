"""Column expressions that decode tick messages.

A message is ``key BINARY, value BINARY``. The value is meant to be one UTF-8
JSON object, but writers differ: numbers arrive as numbers or as text, field
names vary, bare ``NaN``/``Infinity`` tokens appear, and some values are not
JSON at all. Everything here is a built-in Spark expression, so decoding stays
inside whole-stage code generation and works on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleflow.config import DEFAULTS

PAYLOAD_TYPE = "map<string,string>"

# JSON tokens for non-finite numbers that the parser accepts unquoted.
NON_FINITE_TOKENS = ("NaN", "Infinity", "-Infinity", "+Infinity")

# A noncharacter, which Unicode keeps for such internal use, so messages don't hold it.
MARK = "\ufdd0"

# What lies before a number in JSON text, and the number.
NUMBER_IN_JSON = (
    r'\G((?:[^"0-9-]++|-(?![0-9])|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n,\]}])"
)

# A decimal or exponent number, optionally signed, with surrounding white space.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
EXPONENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def raw_payload(text) -> Column:
    """Parse text as one JSON object into a string map, or null.

    Values keep their JSON text (strings unquoted, nested values compact).
    Repeated keys stay in the map; lookups with ``payload[key]`` return the
    first occurrence. The parser ignores text after a complete value, so the
    text is parsed as the first of two elements of an array, the second being a
    mark: whatever follows the object then breaks the array, ends it before the
    mark or adds to it.
    """
    text = _col(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{MARK}":0}}]')), f"array<{PAYLOAD_TYPE}>")
    # Bound to a variable, so that the text is parsed once.
    whole = lambda found: (F.size(found) == 2) & found[1][MARK].isNotNull()
    only = F.get(F.transform(F.array(listed), lambda found: F.when(whole(found), found[0])), F.lit(0))
    return F.when(text.rlike(r"\}[ \t\r\n]*$"), only)


def numbers_as_text(text) -> Column:
    """JSON text with each number in quotes, behind a mark.

    The parser turns numbers into doubles and writes those again, so ``1.50``
    would become ``1.5``. Every match begins where the last one ended, and steps
    over strings whole, so digits within strings stay as they are.
    """
    return F.regexp_replace(_col(text), NUMBER_IN_JSON, f'$1"{MARK}$2"')


def exact_payload(text) -> Column:
    """``clean_payload`` of a text, with all numbers as written."""
    quoted = raw_payload(numbers_as_text(text))
    # Numbers within nested values are still in quotes there.
    unmarked = lambda v: F.regexp_replace(F.regexp_replace(v, f'"{MARK}([^"]*)"', "$1"), f"^{MARK}", "")
    return clean_payload(F.transform_values(quoted, lambda k, v: unmarked(v)))


def clean_payload(raw) -> Column:
    """The decoded map as delivered: one entry per key, first occurrence wins,
    and bare non-finite number tokens shown as written (``NaN``, not ``"NaN"``)."""
    raw = _col(raw)
    quoted = [f'"{t}"' for t in NON_FINITE_TOKENS]
    unquoted = F.transform_values(
        raw,
        lambda k, v: F.when(v.isin(quoted), v.substr(F.lit(2), F.length(v) - 2)).otherwise(v),
    )
    keys = F.map_keys(unquoted)
    first_only = F.map_from_entries(
        F.filter(F.map_entries(unquoted), lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), unquoted).otherwise(first_only)


def finite_number(text) -> Column:
    """Text holding a finite decimal or exponent number, as a double; else null."""
    text = _col(text)
    value = F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))
    # NaN sorts above infinity in Spark, so this also rejects NaN.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def first_number(payload, aliases: Sequence[str]) -> Column:
    """Value of the first alias whose text is a finite number."""
    payload = _col(payload)
    return F.coalesce(*[finite_number(payload[a]) for a in aliases])


def first_number_alias(payload, aliases: Sequence[str]) -> Column:
    """Name of the alias that ``first_number`` takes its value from, or 'none'."""
    payload = _col(payload)
    branch = None
    for a in aliases:
        cond = finite_number(payload[a]).isNotNull()
        branch = F.when(cond, F.lit(a)) if branch is None else branch.when(cond, F.lit(a))
    return branch.otherwise(F.lit("none"))


def resolve_price(payload, aliases: Sequence[str] = DEFAULTS.price_aliases) -> Column:
    return first_number(payload, aliases)


def resolve_volume(payload, aliases: Sequence[str] = DEFAULTS.volume_aliases) -> Column:
    return first_number(payload, aliases)


def _symbol_candidates(payload, key_text, sources: Sequence[str]):
    payload = _col(payload)
    for s in sources:
        yield s, (_col(key_text) if s == "key" else payload[s])


def resolve_symbol(payload, key_text, sources: Sequence[str] = DEFAULTS.symbol_sources) -> Column:
    """First non-null of the symbol sources; the empty string is a value."""
    return F.coalesce(*[c for _, c in _symbol_candidates(payload, key_text, sources)])


def symbol_alias(payload, key_text, sources: Sequence[str] = DEFAULTS.symbol_sources) -> Column:
    """Which source ``resolve_symbol`` takes its value from, or 'none'."""
    branch = None
    for name, c in _symbol_candidates(payload, key_text, sources):
        branch = F.when(c.isNotNull(), F.lit(name)) if branch is None else branch.when(c.isNotNull(), F.lit(name))
    return branch.otherwise(F.lit("none"))


def epoch_seconds_of(text) -> Column:
    """Integer part of numeric text as epoch seconds, if within years 1 to 9999."""
    t = F.trim(_col(text))
    int_part = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    plain = F.when(int_part.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(int_part.try_cast("bigint"))
    exponent = t.try_cast("decimal(38,9)").try_cast("bigint")
    secs = F.when(t.rlike(PLAIN_DECIMAL), plain).when(t.rlike(EXPONENT_NUMBER), exponent)
    return F.when(secs.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), secs)


def iso_timestamp(text) -> Column:
    """ISO-8601 date-time text; ``T`` or a space between date and time, an
    offset or ``Z`` honoured, no zone read in the session zone (UTC).

    The text must begin with a full date: a bare clock time is no event time,
    though Spark would read it as a time of today."""
    text = _col(text)
    return F.when(text.rlike(r"^\s*[+-]?[0-9]{4,6}-[0-9]{1,2}-[0-9]{1,2}"), F.try_to_timestamp(text))


def event_time_parts(payload, field: str = "timestamp"):
    """(epoch-based time, ISO-based time) of the payload's time field."""
    raw = _col(payload)[field]
    return F.timestamp_seconds(epoch_seconds_of(raw)), iso_timestamp(raw)


def resolve_event_time(payload, fallback: Column | None) -> Column:
    """Event time from epoch seconds, else ISO text, else ``fallback``."""
    epoch, iso = event_time_parts(payload)
    parts = [epoch, iso] + ([fallback] if fallback is not None else [])
    return F.coalesce(*parts)


def event_time_source(payload) -> Column:
    """'epoch', 'iso' or 'fallback': how ``resolve_event_time`` found the time."""
    epoch, iso = event_time_parts(payload)
    return F.when(epoch.isNotNull(), "epoch").when(iso.isNotNull(), "iso").otherwise("fallback")


# A whole JSON scalar: number, string, or literal (bare NaN/Infinity included).
JSON_SCALAR = (
    r'^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'
    r'|"(?:[^"\\]++|\\.)*+"|true|false|null|[+-]?(NaN|Infinity))$'
)


def json_kind(text) -> Column:
    """'object', 'other' (valid JSON that is not an object) or null (not JSON).

    Bare NaN and Infinity tokens count as numbers, as in the message decoder.
    Spark's JSON readers stop after the first complete value, so scalars must
    match a whole-text pattern, and arrays must end with their closing bracket.
    """
    text = _col(text)
    trimmed = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    array = trimmed.startswith("[") & trimmed.endswith("]") & F.from_json(trimmed, "array<string>").isNotNull()
    scalar = trimmed.rlike(JSON_SCALAR) & (
        F.try_parse_json(trimmed).isNotNull() | trimmed.rlike(r"^[+-]?(NaN|Infinity)$")
    )
    return F.when(raw_payload(text).isNotNull(), "object").when(array | scalar, "other")
