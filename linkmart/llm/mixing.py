"""Mix sources to target weights: exact quotas, split over output shards by a random tree.

The texts of a source, in the order of a keyed hash, form a line of words that may be walked
``MAX_PASSES`` times. The plan takes words from its start up to the source's target. The text that
lies across the target is then mixed in whole or not at all, whichever is nearer; texts with over a
hundredth of their source's words lead the line, so that it is a short one wherever there are any.

The line falls into blocks of whole texts. A binary tree deals each source's blocks out to
the output shards: at every node the left half draws its share of all blocks without
replacement, that is, by a multivariate hypergeometric draw, until every shard has its quota
of every source. A shard then takes the next blocks of each source's permuted line, so no two
shards share a block, and orders its texts by another keyed hash.

Defined results: NULL texts have no words and are not taken; rows without a source form the
last source; rows without an id and repeated rows are mixed like any others. Reruns with a seed agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmart.llm.text import free_name, let, or_empty, read_table, words
from linkmart.session import shared_dir

#: Weights dealt to the sources in order, repeating; share of all words that the mix takes;
#: how often a source may be used.
WEIGHTS, MIX_SHARE, MAX_PASSES = (3, 1, 2), 1.5, 2
#: Words in a block and in a shard; parts of a source whose running totals are kept apart.
BLOCK_WORDS, SHARD_WORDS, STRATA = 10_000, 2_000_000, 1024


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target``: weighted shares, none above ``MAX_PASSES`` times its size.

    Sources are filled in the order in which a common level per weight reaches their limit; the
    level at which the rest is shared out is the first that its own source can take. There is
    one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in WEIGHTS]), place % len(WEIGHTS))
    limits = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(MAX_PASSES))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    budget = MIX_SHARE * F.sum("source_size").over(whole)
    filled = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", (budget - filled) / waiting)
    level = F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(whole)
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _log_factorial(n: Column) -> Column:
    z = n + 1.0
    return (z - 0.5) * F.log(z) - z + 1 / (12 * z) - 1 / (360 * z * z * z) + 0.5 * math.log(2 * math.pi)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def _drawn(chance: Column, total: Column, marked: Column, draws: Column) -> Column:
    """How many of ``draws`` items out of ``total`` are among the ``marked``, for a uniform ``chance``.

    The weights of all counts within eight standard deviations of the mean are summed up to it.
    """
    # Two whole numbers of blocks may have a product too large for an int.
    mean = draws.cast("double") * marked / F.greatest(total, F.lit(1))
    spread = 8 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 8
    low = F.greatest(F.lit(0), draws - (total - marked), F.floor(mean - spread)).cast("int")
    high = F.least(marked, draws, F.ceil(mean + spread)).cast("int")
    weight = lambda k: F.exp(
        _log_choose(marked, k) + _log_choose(total - marked, draws - k) - _log_choose(total, draws)
    )

    def pick(weights: Column) -> Column:
        goal = chance * F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
        start = F.struct(goal.alias("left"), low.alias("k"))
        step = lambda s, w: F.struct(
            (s["left"] - w).alias("left"), (s["k"] + F.when(s["left"] > w, 1).otherwise(0)).alias("k")
        )
        return F.least(F.aggregate(weights, start, step)["k"], high)

    return let(F.transform(F.sequence(low, high), weight), pick)


def _left_half(share: Column, seed: int):
    """How many of each source's blocks the left half of a node draws, given the node's total."""

    def step(state: Column, quota: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), "low", "high", quota["source"]), F.lit(1 << 30)) / (1 << 30)
        after = lambda k: F.struct(
            (state["total"] - quota["n"]).alias("total"),
            (state["draws"] - k).alias("draws"),
            F.array_append(state["left"], k).alias("left"),
        )
        return let(_drawn(chance, state["total"], quota["n"], state["draws"]), after)

    def split(total: Column) -> Column:
        start = F.struct(
            total.alias("total"),
            F.round(total * share).cast("int").alias("draws"),
            F.array().cast("array<int>").alias("left"),
        )
        return F.aggregate("quotas", start, step)["left"]

    return split


def shard_quotas(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard, source, first, last``: the blocks of each source's line that each shard takes."""
    blocks = F.ceil(F.col("target") / BLOCK_WORDS).cast("int")
    node = targets.select("source", blocks.alias("n")).agg(
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("quotas")
    )
    node = node.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    count = lambda quotas: F.aggregate(quotas, F.lit(0), lambda a, q: a + q["n"])
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        share = (middle - F.col("low")) / (F.col("high") - F.col("low"))

        halves = node.withColumn("middle", middle).withColumn("left", let(count(F.col("quotas")), _left_half(share, seed)))
        part = lambda low, high, n: F.struct(
            low.alias("low"),
            high.alias("high"),
            F.transform("quotas", lambda q, i: F.struct(q["source"].alias("source"), n(q, i).alias("n"))).alias("quotas"),
        )
        left = part(F.col("low"), F.col("middle"), lambda q, i: F.get("left", i))
        right = part(F.col("middle"), F.col("high"), lambda q, i: q["n"] - F.get("left", i))
        one = part(F.col("low"), F.col("high"), lambda q, i: q["n"])
        children = F.when(F.col("high") - F.col("low") > 1, F.array(left, right)).otherwise(F.array(one))
        node = halves.select(F.explode(children).alias("node")).select("node.*")
    leaves = node.select(F.col("low").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.source", "q.n")
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    return leaves.select("shard", "source", (upto - F.col("n")).alias("first"), (upto - 1).alias("last")).where("first <= last")


def _key(seed: int, id_col: str, text_col: str) -> Column:
    """What a row's place in its source's line depends on."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.crc32(or_empty(text_col)))


def plan_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Per row of ``docs``: its size, its source's size and target, and what the mix takes.

    ``taken`` counts words over all passes, up to the target; ``takes`` lists each pass that uses the
    text, with its number, the words planned, the output shard and the place within it.
    """
    shared_dir(docs.sparkSession)
    key = _key(seed, id_col, text_col)
    sizes = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.size(words(or_empty(text_col))).cast("long").alias("size"),
        key.alias("key"),
    ).checkpoint()
    targets = source_targets(sizes).checkpoint()
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    sizes = sizes.alias("d").join(targets.alias("t"), same("d", "t")).select("d.*", "source_size", "target")
    stratum = F.when(100 * F.col("size") > F.col("source_size"), -1).otherwise(F.pmod("key", F.lit(STRATA)))
    sizes = sizes.withColumn("stratum", stratum)
    total = targets.agg(F.sum("target")).first()[0] or 0
    quotas = shard_quotas(targets, max(1, math.ceil(total / SHARD_WORDS)), seed).checkpoint()
    dealt = quotas.select("source", "shard", F.explode(F.sequence("first", "last")).alias("block"))

    before = Window.partitionBy("source").orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)
    strata = sizes.groupBy("source", "stratum").agg(F.sum("size").alias("words"))
    strata = strata.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    within = Window.partitionBy("source", "stratum").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    line = sizes.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    line = (
        line.join(strata.alias("s"), same("d", "s") & (F.col("d.stratum") == F.col("s.stratum")))
        .select("d.id", "d.key", "d.source", "size", "source_size", "target", (F.col("before") + F.col("within")).alias("start"))
    )
    for k in range(MAX_PASSES):
        start = F.col("start") + k * F.col("source_size")
        used = F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - start))
        line = line.withColumn(f"used{k}", used).withColumn(
            f"block{k}", F.when(used > 0, F.floor(start / BLOCK_WORDS).cast("int"))
        )
    takes = []
    for k in range(MAX_PASSES):
        found = dealt.select(F.col("source").alias("of"), F.col("block").alias(f"b{k}"), F.col("shard").alias(f"shard{k}"))
        line = line.join(found, F.col("source").eqNullSafe(F.col("of")) & (F.col(f"block{k}") == F.col(f"b{k}")), "left").drop("of", f"b{k}")
        place = F.xxhash64(F.lit(seed), F.lit(k), "key")
        takes.append(
            F.when(
                F.col(f"used{k}") > 0,
                F.struct(F.lit(k).alias("pass"), F.col(f"used{k}").alias("words"), F.col(f"shard{k}").alias("shard"), place.alias("place")),
            )
        )
    taken = sum((F.col(f"used{k}") for k in range(MAX_PASSES)), F.lit(0))
    return line.select(
        F.col("id").alias(id_col), "key", "size", "source_size", "target", taken.cast("long").alias("taken"),
        F.array_compact(F.array(*takes)).alias("takes"),
    )


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
    pass_col: str | None = None,
) -> DataFrame:
    """The rows that the mix takes, repeats included, one file part per shard and in its order.

    Texts are whole: of the one across its source's target at least half must be planned. ``pass_col``
    names a column to add: the pass over its source that takes the row, from 0.
    """
    of, of_key, take = (free_name(docs, name) for name in ("of", "of_key", "take"))
    plan = plan_mix(docs, id_col, text_col, source_col, seed).dropDuplicates([id_col, "key"])
    whole = F.filter("takes", lambda t: 2 * t["words"] >= F.col("size"))
    plan = plan.select(F.col(id_col).alias(of), F.col("key").alias(of_key), F.explode(whole).alias(take))
    rows = docs.join(plan, F.col(id_col).eqNullSafe(F.col(of)) & (_key(seed, id_col, text_col) == F.col(of_key)))
    dealt = rows.repartition(f"{take}.shard").sortWithinPartitions(f"{take}.shard", f"{take}.place")
    return dealt.select(*docs.columns, *([F.col(take)["pass"].alias(pass_col)] if pass_col else []))


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    return plan_mix(read_table(spark, root, "documents")).drop("key")
