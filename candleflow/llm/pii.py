"""Personal data: exact rules for common identifiers, and bootstrapped contexts for unseen ones.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers.
These seed a search for identifiers of unknown form. What stands beside a value is a
lexical pattern: a label before it, such as ``member id:`` or ``contact=``, or in
prose the two words before or after it. Patterns and their values form a graph. In
each round a pattern scores the mean of its values, and a value that no rule knows
scores as the best of its other patterns: what a pattern says of its values is no
evidence for itself. Patterns that mostly go with personal data, with enough
different seeds, then mark every identifier-like value beside them.

Words of prose mostly stand beside other words. So all their occurrences in the
corpus are counted, and those without an identifier-like value count as values that
score nothing; else ``in the`` would mark most numbers as personal data.

Everything is built-in functions. The graph holds one row per distinct label
and value, and all scores are sums and maxima that Spark combines before the
shuffle, so a label that a third of all documents use is no hot group.

Defined results: a null text is empty and has no spans; positions count code
points, ends are exclusive; repeated rows each get their own result; matches of
one kind don't overlap; found spans never overlap those of the rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.storage import stored
from candleflow.llm.text import bind, words

KINDS = ("email", "ip", "card", "phone")
FOUND = "found"
BEFORE, AFTER = "<", ">"  # marks of labels that are words before or after a value
ROUNDS = 3
LEAST_SCORE = 0.5
LEAST_SEEDS = 3

# Possessive quantifiers and starts at the beginning of a run keep long texts linear.
_NAME = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LABEL = r"(?<![\p{L}_-])((?:[\p{L}_-]{1,30}+ ){0,1}[\p{L}_-]{2,30}+) ?[:=#] ?[\"']?"
VALUE = r"[A-Za-z0-9+(][A-Za-z0-9@._%+()/-]{4,62}[A-Za-z0-9]"
# Seven digits and more in groups, such as phone and card numbers.
_GROUPS = r"(?=(?:[ ()+-]{0,3}[0-9]){7})[+(]?[0-9][0-9()-]*+(?: [0-9(][0-9()-]*+)++"
# A value with a digit or @ in prose, with up to two words before it (1) and two words after it (2).
IN_PROSE = (
    rf"(?<!\S)((?:\S{{1,40}}+\s++){{2}})?+[\"'(]?(?:{_GROUPS}|(?=\S{{0,63}}[0-9@]){VALUE})"
    r"(?=[.,;:!?)\"']*+(\s++\S{1,40}+\s++\S{1,40}+(?!\S))?+(?!\S))"
)

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _matches(text: Column, pattern: str) -> Column:
    """Value, start and end of the matches of a pattern, leftmost first and not overlapping."""

    def place(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        one = F.struct(item["value"].alias("value"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(state["out"], one).alias("out"))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = bind(values, lambda v: F.zip_with(v, F.slice(gaps, F.lit(1), F.size(v)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<value:string,start:int,end:int>>").alias("out"))
    return F.aggregate(pairs, start, place)["out"]


def _is_ip(value: Column) -> Column:
    short = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(short(p)) < 3) | ((F.length(short(p)) == 3) & (short(p) <= "255")))


def _is_card(value: Column) -> Column:
    """13 to 19 digits whose check digit is right: from the right, every second digit counts double."""

    def luhn(d: Column) -> Column:
        digit = lambda i: F.substr(d, i, F.lit(1)).cast("int")
        worth = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
        total = F.aggregate(F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda a, i: a + worth(i))
        return F.when(F.length(d).between(13, 19), total % 10 == 0).otherwise(False)

    return bind(F.reverse(F.regexp_replace(value, "[ -]", "")), luhn)


def _is_phone(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)


RULES: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    # kind: a cheap sign that the text may hold one, the pattern, and the check of a match
    "email": ("@", EMAIL, lambda v: F.lit(True)),
    "ip": (r"[0-9]\.[0-9]", IP, _is_ip),
    "card": (r"[0-9][ -]?[0-9]", CARD, _is_card),
    "phone": (r"\+[0-9]", PHONE, _is_phone),
}


def rule_spans(text: Column) -> Column:
    """The spans that the exact rules find, by kind and then by start."""
    none = F.array().cast(_SPANS)

    def of(kind: str) -> Column:
        sign, pattern, valid = RULES[kind]
        found = F.filter(_matches(text, pattern), lambda m: valid(m["value"]))
        spans = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(text.rlike(sign), spans).otherwise(none)

    return F.concat(*map(of, KINDS))


def _labelled(text: Column, spans: Column) -> Column:
    """Values behind a label, with the label and whether a rule knows them."""

    def one(m: Column) -> Column:
        value = F.regexp_extract(m["value"], rf"{LABEL}({VALUE})$", 2)
        start = m["end"] - F.length(value)
        # A rule's match may reach further than the value, such as a phone number with spaces.
        known = F.exists(spans, lambda s: (s["start"] < m["end"]) & (s["end"] > start))
        label = F.lower(F.regexp_extract(m["value"], LABEL, 1))
        return F.struct(label.alias("label"), value.alias("value"), start.alias("start"), m["end"].alias("end"), known.alias("known"))

    found = F.transform(_matches(text, LABEL + VALUE), one)
    none = F.array().cast("array<struct<label:string,value:string,start:int,end:int,known:boolean>>")
    return F.when(text.rlike("[:=#] ?[\"']?[A-Za-z0-9+(]"), found).otherwise(none)


def _in_prose(text: Column, spans: Column) -> Column:
    """Values in prose, once with the words before them as label and once with those after them."""

    def both(m: Column, left: Column, right: Column) -> Column:
        value = F.regexp_replace(F.substr(m["value"], F.length(left) + 1), "^[\"'(]", "")
        start = m["end"] - F.length(value)
        known = F.exists(spans, lambda s: (s["start"] < m["end"]) & (s["end"] > start))
        label = lambda mark, beside: F.when(beside != "", F.concat_ws(" ", F.lit(mark), words(F.lower(beside))))
        row = lambda name: F.struct(name.alias("label"), value.alias("value"), start.alias("start"), m["end"].alias("end"), known.alias("known"))
        return F.array(row(label(BEFORE, left)), row(label(AFTER, right)))

    beside = [F.regexp_extract_all(text, F.lit(IN_PROSE), F.lit(group)) for group in (1, 2)]
    placed = F.zip_with(*beside, lambda left, right: F.struct(left.alias("left"), right.alias("right")))
    found = F.flatten(F.zip_with(_matches(text, IN_PROSE), placed, lambda m, p: both(m, p["left"], p["right"])))
    none = F.array().cast("array<struct<label:string,value:string,start:int,end:int,known:boolean>>")
    return F.when(text.rlike("[0-9@]"), F.filter(found, lambda x: x["label"].isNotNull())).otherwise(none)


def contexts(labelled: DataFrame, texts: DataFrame) -> DataFrame:
    """(label, others) of the words beside at least ``LEAST_SEEDS`` different seeds: how often they stand beside anything else."""
    seeds = F.count_distinct(F.when(F.col("known"), F.col("value")))
    found = labelled.where(F.col("label").rlike(f"^[{BEFORE}{AFTER}] ")).groupBy("label").agg(seeds.alias("seeds"), F.count(F.lit(1)).alias("n"))
    word = lambda i: F.split("label", " ")[i]
    found = stored(found.where(F.col("seeds") >= LEAST_SEEDS).select("label", "n", F.xxhash64(word(1), word(2)).alias("pair")), "prose-contexts")
    pairs = bind(words(F.lower("text")), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1))))
    counts = texts.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("all"))
    return found.join(counts, "pair").select("label", F.greatest(F.col("all") - F.col("n"), F.lit(0)).alias("others"))


def trusted_labels(labelled: DataFrame, beside: DataFrame | None = None) -> DataFrame:
    """Labels that mostly go with personal data, from (label, value, known) rows.

    ``beside`` tells how often words of prose stand beside something else (label, others); those that it lacks are left out.
    """
    edges = labelled.groupBy("label", "value").agg(F.max("known").alias("known"))
    if beside is None:
        edges = edges.withColumn("others", F.lit(0))
    else:
        prose = F.col("label").rlike(f"^[{BEFORE}{AFTER}] ")
        edges = edges.join(beside, "label", "left").where(~prose | F.col("others").isNotNull()).withColumn("others", F.coalesce("others", F.lit(0)))
    edges = stored(edges, "label-graph")
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for _ in range(ROUNDS):
        mean = F.sum("score") / (F.count(F.lit(1)) + F.max("others"))
        # Written, so that adaptive execution can split the edges of a very common label.
        labels = stored(scored.groupBy("label").agg(mean.alias("mean"), F.sum(F.col("known").cast("int")).alias("seeds")), "label-scores")
        rated = edges.join(labels.select("label", "mean"), "label")
        best = rated.groupBy("value").agg(F.max(F.struct("mean", "label")).alias("best"))
        runner_up = F.max(F.when(F.col("label") != F.col("best.label"), F.col("mean"))).alias("second")
        values = rated.join(best, "value").groupBy("value", "best").agg(runner_up)
        other = F.when(F.col("label") == F.col("best.label"), F.coalesce("second", F.lit(0.0))).otherwise(F.col("best.mean"))
        scored = edges.join(values, "value").withColumn("score", F.when(F.col("known"), 1.0).otherwise(other))
    return labels.where((F.col("mean") >= LEAST_SCORE) & (F.col("seeds") >= LEAST_SEEDS)).select("label")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``rules`` and ``found``, arrays of spans (kind, start, end)."""
    text = F.coalesce(docs["text"], F.lit(""))
    both = bind(rule_spans(text), lambda s: F.struct(s.alias("rules"), F.concat(_labelled(text, s), _in_prose(text, s)).alias("labelled")))
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.monotonically_increasing_id().alias("row"), both.alias("b"))
    rows = stored(rows.select("row", "doc_id", "b.*"), "personal-data")
    labelled = rows.select("row", F.explode("labelled").alias("x")).select("row", "x.*")
    trusted = stored(trusted_labels(labelled, contexts(labelled, docs.select(text.alias("text")))), "trusted-labels")
    unseen = labelled.where(~F.col("known") & F.col("value").rlike("[0-9@]")).join(trusted, "label")
    span = F.struct(F.lit(FOUND).alias("kind"), "start", "end")
    found = unseen.groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("found"))  # the values of one text
    return rows.join(found, "row", "left").select("doc_id", "rules", F.coalesce("found", F.array().cast(_SPANS)).alias("found"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
