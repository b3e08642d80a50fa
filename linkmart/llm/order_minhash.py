"""Order MinHash fingerprints, whose likeness follows edit distance.

A text is a row of words. Each run of ``GRAM`` words is numbered by its occurrence, so a
repeated run counts as often as it stands there, and hashed into one of ``PARTS`` bins. The
minimal run of each bin is selected; an empty bin takes that of another bin, drawn anew for each
pair of bins, so that short texts have independent selections too. The runs of two neighbouring
bins, taken in text order, are hashed into one part of the fingerprint. Two texts agree in a part
if they select the same runs in the same order, so moving text changes the fingerprint as well as
editing it. The share of equal parts is the likeness.

Defined results: NULL counts as empty; texts without words are all alike and like no other;
texts of fewer than ``GRAM`` words are one run; equal texts have equal fingerprints. Where an
id is on several rows, each row is fingerprinted, and the neighbour's text is the smallest.
Rows without an id are left out of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmart.llm.text import let, or_empty, read_table, words
from linkmart.session import shared_dir

GRAM, PARTS = 3, 64
#: A run is one long: 33 bits of hash above 30 bits of position, enough for the words of any string.
HASH_BITS, PLACE_BITS = 33, 30
PLACE = (1 << PLACE_BITS) - 1
#: Bits of a run below those that name its bin.
BIN_SHIFT = HASH_BITS + PLACE_BITS - (PARTS - 1).bit_length()


def _pack(digest: Column, place: Column) -> Column:
    return F.shiftleft(digest.bitwiseAND(F.lit((1 << HASH_BITS) - 1)), PLACE_BITS).bitwiseOR(place)


def _numbered(runs: Column) -> Column:
    """Sorted runs, in which every repeat of a run has its own hash, by its number."""
    digest = lambda run: F.shiftright(run, PLACE_BITS)
    new = lambda run, i: F.when((i == 0) | (digest(run) != digest(F.get(runs, i - 1))), i)

    def renumber(firsts: Column) -> Column:
        def group(first: Column, i: Column) -> Column:
            last = F.coalesce(F.get(firsts, i + 1), F.size(runs)) - 1
            return F.transform(
                F.sequence(first, last),
                lambda j: F.when(j == first, F.get(runs, j)).otherwise(
                    _pack(F.xxhash64(digest(F.get(runs, j)), j - first), F.get(runs, j).bitwiseAND(F.lit(PLACE)))
                ),
            )

        return F.when(F.size(firsts) == F.size(runs), runs).otherwise(
            F.sort_array(F.flatten(F.transform(firsts, group)))
        )

    return let(F.array_compact(F.transform(runs, new)), renumber)


def _minima(runs: Column) -> Column:
    """Per bin, its minimal run of the sorted ``runs``; empty bins take that of another bin."""
    bin_of = lambda run: F.shiftright(run, BIN_SHIFT).cast("int")
    first = lambda run, i: (i == 0) | (bin_of(run) != bin_of(F.get(runs, i - 1)))

    def fill(held: Column) -> Column:
        drawn = lambda i: F.array_min(
            F.transform(held, lambda run: F.struct(F.xxhash64(i, bin_of(run)).alias("draw"), run.alias("run")))
        )["run"]
        by_bin = F.map_from_arrays(F.transform(held, bin_of), held)
        every = F.sequence(F.lit(0), F.lit(PARTS - 1))
        return let(by_bin, lambda known: F.transform(every, lambda i: F.coalesce(F.try_element_at(known, i), drawn(i))))

    return let(F.filter(runs, first), fill)


def _select(runs: Column) -> Column:
    """Per bin, the hash of its run and the next bin's in text order."""
    digest = lambda run: F.shiftright(run, PLACE_BITS)
    place = lambda run: run.bitwiseAND(F.lit(PLACE))

    def parts(minima: Column) -> Column:
        def part(a: Column, i: Column) -> Column:
            b = F.get(minima, (i + 1) % PARTS)
            in_order = place(a) <= place(b)
            first, second = F.when(in_order, a).otherwise(b), F.when(in_order, b).otherwise(a)
            return F.pmod(F.xxhash64(digest(first), digest(second)), F.lit(1 << 16)).cast("int")

        return F.transform(minima, part)

    return F.when(F.size(runs) > 0, let(_minima(runs), parts)).otherwise(F.array_repeat(F.lit(0), PARTS))


def signature(text: Column | str) -> Column:
    """The parts of a text's fingerprint, as an array of integers."""

    def runs(tokens: Column) -> Column:
        one = lambda i: _pack(
            F.xxhash64(*[F.get(tokens, i + j) for j in range(GRAM)]), i.cast("long")
        )
        count = F.greatest(F.size(tokens) - GRAM, F.lit(0))
        return F.when(F.size(tokens) > 0, F.transform(F.sequence(F.lit(0), count), one)).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(let(F.sort_array(let(words(text), runs)), _numbered), _select)


def fingerprint(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda x: F.lpad(F.hex(x), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / PARTS


def following_ids(docs: DataFrame, id_col: str) -> DataFrame:
    """Each distinct id with the next smaller one; the smallest is followed by the largest.

    Ids are sorted into one range per partition; the last of a range is followed by the first
    of the range below, found among one row per range.
    """
    shared_dir(docs.sparkSession)
    ids = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
    ids = ids.repartitionByRange("id").withColumn("range", F.spark_partition_id()).checkpoint()
    top = ids.groupBy("range").agg(F.max("id").alias("top"))
    order = Window.orderBy(F.desc("range"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = top.select("range", F.coalesce(F.lead("top").over(order), F.max("top").over(whole)).alias("below"))
    within = F.lead("id").over(Window.partitionBy("range").orderBy(F.desc("id")))
    return (
        ids.withColumn("within", within)
        .join(below, "range")
        .select("id", F.coalesce("within", "below").alias("next_id"))
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edit, whose second half is the next text's start.

    ``near_edited`` and ``near_next`` are the likeness to the edited text and to the next one.
    """
    rows = docs.select(F.col(id_col).alias("id"), or_empty(text_col).alias("text")).where(F.col("id").isNotNull())
    rows = rows.withColumn("parts", signature(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    lengths = rows.groupBy("id").agg(F.max(half).alias("half"))
    wanted = following_ids(docs, id_col).join(lengths, "id").withColumnRenamed("id", "for_id")
    heads = (
        rows.join(wanted, rows["id"] == wanted["next_id"])
        .select("for_id", F.expr("substring(text, 1, half)").alias("head"), F.col("parts").alias("next_parts"))
        .groupBy("for_id")
        .agg(F.min(F.struct("head", "next_parts")).alias("next"))
    )
    edited = F.concat(
        F.substr("text", F.lit(1), F.length("text") - half), F.substr("next.head", F.lit(1), half)
    )
    both = (
        rows.join(heads, rows["id"] == heads["for_id"])
        .select("id", F.length("text").cast("long").alias("n_chars"), "parts", edited.alias("edited"), "next.next_parts")
    )
    both = both.withColumn("edited_parts", signature(F.col("edited")))
    return both.select(
        F.col("id").alias(id_col),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("parts")).alias("fingerprint"),
        fingerprint(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("parts"), F.col("next_parts")).alias("near_next"),
    )


def run_order_minhash(spark: SparkSession, root: str) -> DataFrame:
    return compare_with_edits(read_table(spark, root, "documents"))
