"""Mixing a corpus from its sources to target weights.

Each source gives as many words as its target asks for: whole passes over its
documents, then a part of them. Documents lie in blocks by a hash, so a
source's blocks are already in random order, and a source that holds a third of
the corpus simply has more blocks. A multivariate-hypergeometric splitting tree
deals the block draws of all sources to the output shards: at each node the
exact quotas are divided between the two halves as a random permutation of all
draws would divide them. Every shard then takes its own, disjoint range of each
source's draws and shuffles them locally.

Only DataFrame functions are used. The tables of sources, blocks and draws hold
one row per source or per million words; they are the only ones that are put in
one global order.

Defined results: null texts have size 0; a null source is a source of its own;
sources without words have target 0; an empty table gives an empty mix; equal
inputs give equal mixes whatever their partitioning, since all chance comes
from hashes of the seed. Rows equal in id and size may swap places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.llm.storage import stored
from candleflow.llm.text import bind, word_count

BLOCK_WORDS = 1_000_000
SHARD_DRAWS = 16
MOST_PASSES = 2.0


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight) with the weights dealt in turn to the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double").alias("weight"))


def targets(sources: DataFrame, budget: float, most: float = MOST_PASSES) -> DataFrame:
    """Share ``budget`` times all words by weight, no source giving more than ``most`` times its size.

    What a capped source leaves is shared again among the others. Sources reach
    their cap in the order of cap over weight, so running sums find the level at
    which the rest stay below theirs.
    """
    everything = Window.partitionBy()
    up = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_first("source")).rowsBetween(Window.unboundedPreceding, -1)
    capped = sources.withColumn("cap", most * F.col("source_size")).select(
        "*",
        F.sum("source_size").over(everything).alias("all_words"),
        F.sum("weight").over(everything).alias("all_weights"),
        F.coalesce(F.sum("cap").over(up), F.lit(0.0)).alias("caps_before"),
        F.coalesce(F.sum("weight").over(up), F.lit(0.0)).alias("weights_before"),
    )
    level = (budget * F.col("all_words") - F.col("caps_before")) / (F.col("all_weights") - F.col("weights_before"))
    leveled = capped.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    # The first source below its cap sets the level for all after it; equal ratios count in the order of their sources.
    place = F.struct(F.col("cap") / F.col("weight"), "source")
    leveled = leveled.withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), place)).over(everything))
    return leveled.select("source", "weight", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def _halved(quotas: Column, low: Column, width: int, seed: int) -> Column:
    """How many of each source's draws go to the lower half of a node, as an array."""

    def draw(state: Column, item: Column) -> Column:
        chance = lambda t: F.pmod(F.xxhash64(F.lit(seed), low, F.lit(width), item["i"], t), F.lit(1 << 52)) / F.lit(float(1 << 52))
        one = lambda s, t: bind(
            (chance(t) * s["total"] < s["lower"]).cast("long"),
            lambda hit: F.struct((s["total"] - 1).alias("total"), (s["lower"] - hit).alias("lower"), (s["taken"] + hit).alias("taken")),
        )
        start = F.struct(state["total"].alias("total"), state["lower"].alias("lower"), F.lit(0).cast("long").alias("taken"))
        items = F.when(item["q"] > 0, F.sequence(F.lit(1).cast("long"), item["q"])).otherwise(F.array().cast("array<bigint>"))
        return bind(
            F.aggregate(items, start, one),
            lambda s: F.struct(s["total"].alias("total"), s["lower"].alias("lower"), F.array_append(state["out"], s["taken"]).alias("out")),
        )

    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    start = bind(total, lambda n: F.struct(n.alias("total"), F.floor(n / 2).cast("long").alias("lower"), F.array().cast("array<bigint>").alias("out")))
    return F.aggregate(F.transform(quotas, lambda q, i: F.struct(q.alias("q"), i.alias("i"))), start, draw)["out"]


def _shards(sources: DataFrame, count: int, seed: int) -> DataFrame:
    """(source_no, draw, shard) for every block draw; ``count`` shards, a power of two."""
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("source_no", "draws"))), lambda x: x["draws"])
    nodes = sources.agg(in_order.alias("quotas")).select(F.lit(0).cast("long").alias("low"), "quotas")
    width = count
    while width > 1:
        width //= 2
        split = nodes.select("low", "quotas", F.explode(F.array(_halved(F.col("quotas"), F.col("low"), width, seed))).alias("lower"))
        halves = F.array(
            F.struct(F.col("low").alias("low"), F.col("lower").alias("quotas")),
            F.struct((F.col("low") + width).alias("low"), F.zip_with("quotas", "lower", lambda q, x: q - x).alias("quotas")),
        )
        nodes = split.select(F.explode(halves).alias("half")).select("half.*")
    quotas = nodes.select(F.col("low").alias("shard"), F.posexplode("quotas").alias("source_no", "quota"))
    before = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("quota")
    ranges = quotas.withColumn("first", before).where("quota > 0")
    return ranges.select("source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1)).alias("draw"))


def drawn(docs: DataFrame, weights: tuple[float, ...], budget: float, keep: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Every document once per draw, or once with a null shard when the mix leaves it out.

    Columns: ``row`` (the columns named in ``keep``, all by default), size,
    source_size, target, pass, shard and order (the place within the shard).
    """
    row = F.struct(*[docs[c] for c in keep or docs.columns]).alias("row")
    order = lambda size: F.xxhash64(F.lit(seed), docs["doc_id"], size)
    rows = docs.select(row, docs["source"].alias("source"), word_count(docs["text"]).alias("size"), order(word_count(docs["text"])).alias("order"))
    if keep and "text" not in keep:
        rows = stored(rows, "mix-sizes")
    sizes = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    named = cycled_weights(sizes, weights).withColumnRenamed("source", "name")
    goals = targets(sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name"), budget)
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = goals.select(
        "*", number.alias("source_no"), F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1)).alias("blocks"), F.floor(ratio).alias("passes")
    )
    goals = stored(goals.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")

    known = goals.select(F.col("source").alias("name"), "source_size", "target", "source_no", "blocks", "passes")
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("block", F.pmod("order", "blocks"))
    # Long documents can leave blocks empty, so the blocks that hold some are numbered anew, those without words last.
    blocks = Window.partitionBy("source_no").orderBy(F.col("words") == 0, "block")
    before = F.sum("words").over(blocks) - F.col("words")
    held = rows.groupBy("source_no", "block").agg(F.sum("size").alias("words"))
    held = held.join(goals.select("source_no", "rest"), "source_no")
    wanted = F.greatest(F.least(F.col("rest") - before, F.col("words")), F.lit(0.0)).alias("wanted")
    held = held.select(
        "source_no", "block", "words", wanted, (F.row_number().over(blocks) - 1).alias("number"), F.count("*").over(Window.partitionBy("source_no")).alias("held")
    )
    held = stored(held, "mix-blocks")

    draws = held.groupBy("source_no").agg(F.sum((F.col("wanted") > 0).cast("long")).alias("parts"), F.count("*").alias("held"))
    draws = goals.join(draws, "source_no").select("source_no", (F.col("passes") * F.col("held") + F.col("parts")).alias("draws"))
    total = draws.agg(F.sum("draws")).first()[0] or 0
    shards = _shards(draws, 1 << max(0, (total // SHARD_DRAWS).bit_length()), seed)

    # Within the last block drawn, documents are taken in order up to the one that comes nearest to the target.
    inside = Window.partitionBy("source_no", "block").orderBy("order", "size")
    middle = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    rows = rows.join(held, ["source_no", "block"]).withColumn("middle", middle)
    part = (F.col("wanted") > 0) & (F.col("middle") <= F.col("wanted"))
    copies = F.col("passes") + part.cast("long")
    passes = F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1))
    rows = rows.select("row", "size", "source_size", "target", "source_no", "held", "number", "order", F.explode_outer(passes).alias("pass"))
    rows = rows.withColumn("draw", F.col("pass") * F.col("held") + F.col("number"))
    return rows.join(shards, ["source_no", "draw"], "left").select(
        "row", "size", "source_size", "target", "pass", "shard", F.xxhash64(F.lit(seed + 1), "order", "pass").alias("order")
    )


def mixed(docs: DataFrame, weights: tuple[float, ...], budget: float, seed: int = 0) -> DataFrame:
    """The mixed corpus: drawn documents with all their columns, shard by shard, shuffled within each shard."""
    found = drawn(docs, weights, budget, seed=seed).where(F.col("shard").isNotNull())
    return found.repartition("shard").sortWithinPartitions("shard", "order").select("row.*")
