"""Column helpers shared by the text operators.

A *word* is a run of characters other than the space and the control
characters tab to carriage return; a *line* is what lies between newlines.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[ \t-\r]"
WORD = r"[^ \t-\r]++"
LETTER = r"\p{L}"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a variable.

    An expression used inside a higher-order function would otherwise be
    evaluated again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE + "+"), "")


def word_count(text: Column) -> Column:
    """The number of words as a bigint, without building the words."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def lines(text: Column) -> Column:
    """The newline-separated lines of a text, blank ones included."""
    return F.split(F.coalesce(text, F.lit("")), "\n")
