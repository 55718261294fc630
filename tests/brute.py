"""Plain-Python versions of the decode and bar rules, used as test oracles.

They work row by row on small inputs and share no code with the library, so a
test that compares both catches mistakes in either.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

UTC = dt.timezone.utc
PRICE = ["close", "Close", "close_price", "ClosePrice"]
VOLUME = ["volume", "Volume", "vol", "Volume_(BTC)"]
SYMBOL = ["symbol", "@key", "target", "asset_id", "Asset_ID"]
NUM_TEXT = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


def _first_pairs(pairs):
    out = {}
    for k, v in pairs:
        if k not in out:
            out[k] = v
    return out


def decode_object(value: bytes | None):
    """The payload as a dict of Python JSON values (first key wins), or None."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, object_pairs_hook=_first_pairs)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def json_kind(value: bytes | None):
    if value is None or len(value) == 0:
        return "empty"
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return "not_json"
    return "object" if isinstance(obj, dict) else "not_object"


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str) and NUM_TEXT.fullmatch(v):
        f = float(v)
    else:
        return None
    return f if math.isfinite(f) else None


def first_number(obj, aliases):
    if obj is None:
        return None
    for a in aliases:
        if a in obj:
            n = _number(obj[a])
            if n is not None:
                return n
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def symbol(obj, key: bytes | None):
    for s in SYMBOL:
        if s == "@key":
            if key is not None:
                return key.decode("utf-8", errors="replace")
            continue
        if obj is not None and obj.get(s) is not None:
            return _text(obj[s])
    return None


def event_time(obj):
    """(UTC datetime or None, source)."""
    if obj is None or obj.get("timestamp") is None:
        return None, "fallback"
    v = obj["timestamp"]
    secs = None
    if isinstance(v, bool):
        secs = None
    elif isinstance(v, (int, float)):
        if isinstance(v, float) and not math.isfinite(v):
            secs = None
        else:
            secs = int(v)
    elif isinstance(v, str) and NUM_TEXT.fullmatch(v):
        try:
            secs = int(Decimal(v.strip()))
        except InvalidOperation:
            secs = None
    if secs is not None and -62135596800 <= secs <= 253402300799:
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=secs), "epoch"
    if isinstance(v, str) and not NUM_TEXT.fullmatch(v):
        try:
            t = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
        except ValueError:
            return None, "fallback"
        if t.tzinfo is None:
            t = t.replace(tzinfo=UTC)
        return t.astimezone(UTC), "iso"
    return None, "fallback"


def canonical(rows):
    """rows: iterable of (partition, offset, key, value). One tick per message id."""
    seen = {}
    for p, o, k, v in rows:
        if (p, o) in seen:
            continue
        obj = decode_object(v)
        ts, _ = event_time(obj)
        seen[(p, o)] = (ts, first_number(obj, PRICE), first_number(obj, VOLUME), symbol(obj, k))
    return seen


def minute_bars(ticks, width_s=60):
    """ticks: dict id -> (ts, close, volume, symbol). Returns {(start, symbol): measures}."""
    groups = {}
    for ts, close, vol, sym in ticks.values():
        if ts is None:
            continue
        epoch = int(ts.timestamp() // width_s * width_s)
        groups.setdefault((epoch, sym), []).append((close, vol))
    out = {}
    for key, items in groups.items():
        closes = [c for c, _ in items if c is not None]
        vols = [v for _, v in items if v is not None]
        out[key] = (
            sum(closes) / len(closes) if closes else None,
            max(closes) if closes else None,
            min(closes) if closes else None,
            sum(vols) if vols else None,
            len(items),
        )
    return out
