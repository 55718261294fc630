"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule names a measure of the text and the range it must lie in. All
measures (length, symbols, stop words, letter case, repeated lines and
repeated word windows) are built-in Spark expressions over one text column, so
a corpus is judged in a single narrow pass without a shuffle or user functions.

Defined results: a null or blank text has no words, fails the least length and
is not kept; equal rows get equal verdicts; ratios over nothing are 0. The
verdict is a column expression, so other columns of the table, whatever their
names, pass through untouched.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.text import WHITE, bind, lines, words

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "the of and to in is was that for on with as be at by or this from are a an it not have "
    "der die das und zu den von mit ist im ein eine des auf nicht sich dem "
    "le la les de et des en un une du est que pour dans qui au par sur "
    "el los las y del se por con no es lo para su al"
).split()


class Rule(NamedTuple):
    """A text passes when least <= measure <= most; None leaves that side open."""

    measure: str
    least: float | None
    most: float | None


# Limits that always apply: very short texts and texts that mostly repeat themselves.
BASE_RULES = (
    Rule("n_words", 20, None),
    Rule("repeat_word_percent", None, 30),
)

# Limits on the make-up of a text. Ratios are shares between 0 and 1.
RULES = (
    Rule("mean_word_length", 2, 16),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("upper_case_ratio", None, 0.3),
    Rule("repeated_line_ratio", None, 0.5),
)


def _repeated_words(w: Column) -> Column:
    """Words covered by windows of eight words that occur twice or more in the text."""
    hashes = F.transform(w, lambda x: F.xxhash64(x))

    def windows(h: Column) -> Column:
        rest = [lambda i, k=k: F.get(h, i + k) for k in range(1, REPEAT_WINDOW)]
        return F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (REPEAT_WINDOW - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[f(i) for f in rest]),
        )

    def repeated_starts(s: Column) -> Column:
        twin = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        kept = F.transform(s, lambda x, j: F.when(twin(x, j - 1) | twin(x, j + 1), x["i"]))
        return F.array_sort(F.array_compact(kept))

    def covered(starts: Column) -> Column:
        step = lambda p, j: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(REPEAT_WINDOW)))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda a, x: a + x)

    def count(v: Column) -> Column:
        ordered = F.sort_array(F.transform(v, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        found = bind(ordered, lambda s: bind(repeated_starts(s), covered))
        # Most texts repeat no window; a distinct count tells them apart cheaply.
        return F.when(F.size(F.array_distinct(v)) == F.size(v), F.lit(0)).otherwise(found)

    return bind(hashes, lambda h: bind(windows(h), count))


def measures(text: Column) -> Column:
    """A struct with the counts of one text; see the module's constants for the rules on them."""
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(lines(text), lambda x: x.rlike("[^ \\t-\\r]"))

    def build(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            (F.length(text) - F.regexp_count(text, F.lit(WHITE))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(with_word, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        )

    return bind(words(text), build)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _measure(m: Column, name: str) -> Column:
    known = {
        "n_words": lambda: m["n_words"],
        # A whole-number comparison: 100 * repeated > limit * words.
        "repeat_word_percent": lambda: _ratio(100 * m["n_repeat_words"], m["n_words"]),
        "mean_word_length": lambda: _ratio(m["word_chars"], m["n_words"]),
        "symbols_per_word": lambda: _ratio(m["n_symbols"], m["n_words"]),
        "stop_word_ratio": lambda: _ratio(m["n_stop_words"], m["n_words"]),
        "upper_case_ratio": lambda: _ratio(m["n_upper"], m["word_chars"]),
        "repeated_line_ratio": lambda: _ratio(m["lines"]["dup"], m["lines"]["n"]),
    }
    return known[name]()


def fails(m: Column, rules: tuple[Rule, ...]) -> Column:
    """True when a measured text breaks any of the rules."""
    broken = F.lit(False)
    for r in rules:
        value = _measure(m, r.measure)
        if r.least is not None:
            broken = broken | (value < r.least)
        if r.most is not None:
            broken = broken | (value > r.most)
    return broken


def verdict(text: Column, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> Column:
    """Struct of measures, ``base_failed`` and ``kept`` for one text column."""

    def judge(m: Column) -> Column:
        failed = fails(m, base)
        return F.struct(m.alias("measures"), failed.alias("base_failed"), (~failed & ~fails(m, rules)).alias("kept"))

    return bind(measures(text), judge)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents whose text passes all rules, with all their columns."""
    return docs.where(verdict(docs["text"], rules)["kept"])


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: its id, the measures of its text, and the verdict."""
    v = docs.select(docs["doc_id"], verdict(docs["text"], rules).alias("v"))
    m = F.col("v.measures")
    return v.select(
        "doc_id",
        m["n_words"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["dup"].cast("long").alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        F.col("v.base_failed").alias("base_failed"),
        F.col("v.kept").alias("kept"),
        _measure(m, "stop_word_ratio").alias("stop_word_ratio"),
        _measure(m, "upper_case_ratio").alias("upper_case_ratio"),
        _measure(m, "mean_word_length").alias("mean_word_length"),
        _measure(m, "symbols_per_word").alias("symbols_per_word"),
    )
