"""Line deduplication across a corpus by deletion neighbourhoods.

A line is dropped when an earlier line, in order of document id and line
number, has the same words, or, for lines of four words or more, differs by
one word inserted, deleted or exchanged. In shorter lines one word is most of
what the line says, so they must be equal.

Lines within one edit of each other become equal once a word is deleted from
one or both. So each line emits its variants with one word deleted as hashed
keys, equal keys are joined, the edit distance of the matched lines is checked
on their words, and the earliest line stays. Before that, a cheaper round of
the same idea finds the lines worth it: one edit leaves the first or the last
half of a line as it was, so only lines that share half of their words with
another line emit variants, and only for deletions in the other half.

Everything is DataFrame functions. Matches go through the earliest line of each
key, a minimum that Spark combines before the shuffle, never through a list or a
pair table. Keys that a large share of all lines hold are joined by broadcast, so
they don't meet in one task.

Defined results: null and empty texts have no lines and stay as they are; blank
lines are never compared and stay; rows equal in id and text are one document
and get the same result; ids may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.llm.skew import join_by_key
from candleflow.llm.storage import stored
from candleflow.llm.text import lines, words

LEAST_WORDS = 4


def _half_keys(w: Column, n: Column) -> Column:
    """Hashes of the first and last half of the words, for partners as long and one word longer or shorter."""
    # The shortest lines have no shorter partners.
    whole, less = F.floor(n / 2).cast("int"), F.floor(F.greatest(n - 1, F.lit(LEAST_WORDS)) / 2).cast("int")
    first = lambda size: F.xxhash64(F.lit("first"), size, F.slice(w, F.lit(1), size))
    last = lambda size: F.xxhash64(F.lit("last"), size, F.slice(w, -size, size))
    sides = lambda key: F.array_distinct(F.array(key(whole), key(less)))
    return F.struct(sides(first).alias("first"), sides(last).alias("last"))


def within_one_edit(x: Column, y: Column) -> Column:
    """True when two arrays of words differ by at most one inserted, deleted or exchanged word."""
    differ = F.array_position(F.zip_with(x, y, lambda a, b: ~a.eqNullSafe(b)), True).cast("int")
    rest = lambda w, skipped: F.slice(w, differ + skipped, F.size(w) + 1)
    return F.when(differ == 0, True).otherwise(
        F.when(F.size(x) == F.size(y), rest(x, 1) == rest(y, 1))
        .when(F.size(x) == F.size(y) + 1, rest(x, 1) == rest(y, 0))
        .when(F.size(y) == F.size(x) + 1, rest(x, 0) == rest(y, 1))
        .otherwise(False)
    )


def _variants(candidates: DataFrame) -> DataFrame:
    """One row per line and deleted word: the hash and length of what is left, and the place of the deletion.

    A variant's hash is the exclusive or of its words' hashes with their places,
    so running values give all variants of a line in one pass. The undeleted
    line is there too, at place -1, to meet lines that are one word longer.
    """
    line = Window.partitionBy("a", "b")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        candidates.repartition("a", "b")
        .select("a", "b", "at", "left", "right", F.size("w").alias("n"), F.posexplode("w").alias("i", "word"))
        .withColumn("own", F.xxhash64("word", "i"))
        .withColumn("moved", F.xxhash64("word", F.col("i") - 1))
    )
    none = F.lit(0).cast("long")
    ahead = F.coalesce(F.bit_xor("own").over(before), none)
    behind = F.bit_xor("moved").over(line).bitwiseXOR(F.coalesce(F.bit_xor("moved").over(before), none)).bitwiseXOR(F.col("moved"))
    half = F.floor((F.col("n") - 1) / 2)
    # A shared first half means that the edit is in the rest, and the other way round.
    wanted = (F.col("left") & (F.col("i") >= half)) | (F.col("right") & (F.col("i") <= F.col("n") - half))
    cut = placed.select("a", "b", "at", "n", "i", wanted.alias("wanted"), ahead.bitwiseXOR(behind).alias("key"), ahead.bitwiseXOR(F.col("own")).alias("whole"))
    both = F.filter(
        F.array(
            F.struct((F.col("n") - 1).alias("size"), F.col("key").alias("key"), F.col("i").alias("place"), F.col("wanted").alias("emit")),
            F.struct(F.col("n").alias("size"), F.col("whole").alias("key"), F.lit(-1).alias("place"), (F.col("i") == F.col("n") - 1).alias("emit")),
        ),
        lambda v: v["emit"],
    )
    return cut.select("a", "b", "at", F.explode(both).alias("v")).select("a", "b", "at", "v.size", "v.key", "v.place")


def _near(candidates: DataFrame) -> DataFrame:
    """Lines (a, b) that are within one edit of an earlier line."""
    v = stored(_variants(candidates), "line-variants")
    head = F.struct("at", "a", "b")
    # Exchanged words meet at the same place; an inserted word meets the undeleted line.
    heads = v.groupBy("size", "key", "place").agg(F.min(head).alias("head"), F.max(head).alias("last")).where(F.col("head") < F.col("last"))
    same = join_by_key(v.where("place >= 0"), heads.drop("last"), ["size", "key", "place"], "key").select("a", "b", "at", "head")
    undeleted = v.where("place = -1").select("size", "key", head.alias("head"))
    longer = v.where("place >= 0").join(undeleted, ["size", "key"])
    longer = longer.select(F.explode(F.array(F.struct("a", "b", "at", "head"), F.struct("head.a", "head.b", "head.at", head.alias("head")))).alias("p")).select("p.*")
    pairs = same.unionAll(longer).where(F.col("head.at") < F.col("at")).select("a", "b", F.col("head.a").alias("ha"), F.col("head.b").alias("hb")).distinct()
    own = candidates.select("a", "b", "w")
    earlier = candidates.select(F.col("a").alias("ha"), F.col("b").alias("hb"), F.col("w").alias("hw"))
    return pairs.join(own, ["a", "b"]).join(earlier, ["ha", "hb"]).where(within_one_edit(F.col("w"), F.col("hw"))).select("a", "b").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with lines to drop: doc_id, text_key (a hash of the text) and their numbers, from 0."""
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = docs.select(docs["doc_id"].alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    split = keyed.select("doc_id", "text_key", F.posexplode(lines(F.col("text"))).alias("no", "line"))
    # A filter on the words themselves would split every line twice.
    split = split.where(F.col("line").rlike("[^ \\t-\\r]")).select("doc_id", "text_key", "no", words(F.col("line")).alias("w"))
    long = F.size("w") >= LEAST_WORDS
    seen = split.select(
        "doc_id", "text_key", "no",
        F.xxhash64("w").alias("a"), F.xxhash64(F.lit(1), "w").alias("b"),
        F.when(long, _half_keys(F.col("w"), F.size("w"))).alias("half"),
    )
    seen = stored(seen, "line-keys")

    side = lambda name: seen.select(F.explode(f"half.{name}").alias("half"), "a", F.lit(name == "first").alias("left"))
    halves = side("first").unionAll(side("last"))
    shared = halves.groupBy("half").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high").select("half")
    sharing = join_by_key(halves, shared, ["half"], "half", "left_semi").groupBy("a").agg(F.max("left").alias("left"), F.max(~F.col("left")).alias("right"))

    at = F.struct("doc_id", "text_key", "no")
    firsts = seen.groupBy("a", "b").agg(F.min(at).alias("at"), F.max(at).alias("last"))
    chosen = firsts.drop("last").join(sharing, "a")
    texts = keyed.select(F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "text")
    held = chosen.join(texts, (F.col("at.text_key") == F.col("key")) & F.col("at.doc_id").eqNullSafe(F.col("of")))
    candidates = held.select("a", "b", "at", "left", "right", words(F.get(lines(F.col("text")), F.col("at.no"))).alias("w"))
    candidates = stored(candidates.dropDuplicates(["a", "b"]), "line-candidates")

    near = _near(candidates).withColumn("near", F.lit(True))
    known = firsts.join(near, ["a", "b"], "left").where((F.col("at") < F.col("last")) | F.col("near"))
    drop = join_by_key(seen.select("a", "b", at.alias("own")), known, ["a", "b"], "a").where(F.col("near").isNotNull() | (F.col("own") > F.col("at")))
    return drop.groupBy("own.doc_id", "own.text_key").agg(F.collect_set("own.no").alias("dropped"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents and columns, with ``text`` freed of repeated lines, in a struct ``row``, beside the line counts."""
    text = F.coalesce(docs["text"], F.lit(""))
    gone = repeated_lines(docs).select(F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "dropped")
    keyed = docs.select(docs["doc_id"].alias("id"), F.xxhash64(text).alias("text_key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    found = keyed.join(gone, (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("of")), "left")
    old = lines(F.col("row.text"))
    stays = F.array_except(F.sequence(F.lit(0), F.size(old) - 1), F.col("dropped"))
    # The lines are bound to a variable, so that each text is split once.
    new = F.get(F.transform(F.array(old), lambda x: F.array_join(F.transform(stays, lambda i: F.get(x, i)), "\n")), F.lit(0))
    new = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(new)
    return found.select(
        F.col("row").withField("text", new).alias("row"),
        F.size(old).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
