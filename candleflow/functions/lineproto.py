"""Time-series line protocol for bars, as Spark expressions.

A point looks like ``crypto_agg,symbol=TAG avg_price=15.0,...,count_trades=2i NS``:
the symbol is the only tag, the measures are fields (null or non-finite ones
are left out), and the time is the bar's window start in epoch nanoseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleflow.config import DEFAULTS

FLOAT_FIELDS = ("avg_price", "max_price", "min_price", "sum_volume")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_value(symbol) -> Column:
    """Escape spaces, commas and '=' with a backslash; null or '' become None."""
    s = _col(symbol)
    escaped = F.regexp_replace(s, r"([ ,=])", r"\\$1")
    return F.when(s.isNull() | (s == ""), F.lit("None")).otherwise(escaped)


def float_text(x) -> Column:
    """Plain decimal text that reads back to the same double.

    Spark prints doubles outside [1e-3, 1e7) as shortest digits and an exponent;
    the decimal point is moved within those digits, so none is lost.
    """
    x = _col(x)
    text = x.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    places = exponent + 1 - F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), places), F.lit(".0"))
    split = F.concat(F.substring(digits, F.lit(1), exponent + 1), F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))
    moved = F.when(exponent < 0, small).when(places >= 0, whole).otherwise(split)
    signed = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), moved)
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.when(finite, F.when(text.contains("E"), signed).otherwise(text))


def field_set(avg_price, max_price, min_price, sum_volume, count_trades) -> Column:
    parts = [
        F.concat(F.lit(f"{name}="), float_text(c))
        for name, c in zip(FLOAT_FIELDS, (avg_price, max_price, min_price, sum_volume))
    ]
    parts.append(F.concat(F.lit("count_trades="), _col(count_trades).cast("string"), F.lit("i")))
    return F.concat_ws(",", *parts)


def point_line(
    symbol,
    window_start,
    avg_price="avg_price",
    max_price="max_price",
    min_price="min_price",
    sum_volume="sum_volume",
    count_trades="count_trades",
    measurement: str = DEFAULTS.measurement,
) -> Column:
    """One line-protocol point for a bar; null when the bar has no start."""
    ns = (F.unix_micros(_col(window_start)) * F.lit(1000)).cast("string")
    fields = field_set(avg_price, max_price, min_price, sum_volume, count_trades)
    line = F.concat(F.lit(f"{measurement},symbol="), tag_value(symbol), F.lit(" "), fields, F.lit(" "), ns)
    return F.when(_col(window_start).isNotNull() & (fields != ""), line)
