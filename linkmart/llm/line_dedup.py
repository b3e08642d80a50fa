"""Remove lines that stand on many sites, by HyperLogLog sketches of each line's sites.

Every line's sites are sketched; sketches merge in the aggregation, so a line on a billion
pages costs one small sketch per task. Estimates far from the threshold decide at once. Lines
near it are counted exactly. A line that reaches ``MIN_SITES`` distinct sites is boilerplate
and stays only where it stands first (smallest id, then position), so no text is lost from
the corpus.

Defined results: NULL texts stay NULL; lines without a word always stay; rows without a site
belong to one unnamed site; repeated rows count as one site's. Rows may share an id, each loses its own
lines only; rows without an id lose none. A column ``n_lines_removed`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.text import BLANKS, free_name, let, read_table
from linkmart.session import shared_dir

#: Distinct sites that make a line boilerplate.
MIN_SITES = 12
#: Boilerplate lines that are sent to every task, 24 bytes each; more are joined by shuffling.
FEW_LINES = 500_000
#: Size of a sketch (2 to this power registers, 2.3% standard error), and the distance from
#: the threshold, as a share of it, within which lines are counted exactly.
SKETCH_POWER, NEAR = 11, 0.15


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line, sites, id, position``: lines on many sites and where each stands first.

    ``lines`` has ``line`` (its hash), ``site``, ``id`` and ``position``.
    """
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_POWER)).alias("sketch"))
    estimated = sketched.select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    candidates = estimated.where(F.col("sites") >= (1 - NEAR) * min_sites).checkpoint()
    near = candidates.where(F.col("sites") <= (1 + NEAR) * min_sites).select("line")
    exact = lines.join(near, "line", "left_semi").select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("exact"))
    spread = candidates.join(exact, "line", "left").select("line", F.coalesce("exact", "sites").alias("sites"))
    chosen = spread.where(F.col("sites") >= min_sites)
    first = lines.join(chosen, "line", "left_semi").groupBy("line", "id").agg(F.min("position").alias("position"))
    first = first.groupBy("line").agg(F.min("id").alias("id"), F.min_by("position", "id").alias("position"))
    return chosen.join(first, "line")


def drop_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """``docs`` with the text's boilerplate lines removed, and ``n_lines_removed``."""
    shared_dir(docs.sparkSession)
    lines = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.coalesce(F.col(site_col), F.lit("")).alias("site"), F.posexplode(_lines(F.col(text_col))).alias("position", "text"))
        .where(F.length(F.regexp_replace("text", BLANKS, "")) > 0)
        .select("id", "key", "site", "position", F.xxhash64("text").alias("line"))
        .checkpoint()
    )
    found = boilerplate_lines(lines, min_sites).select("line", F.col("id").alias("first_id"), F.col("position").alias("first_position"))
    found = found.checkpoint()
    if found.count() <= FEW_LINES:
        found = F.broadcast(found)
    marks, owner, owner_key = (free_name(docs, name) for name in ("removed_lines", "removed_from", "removed_key"))
    removed = (
        lines.join(found, "line")
        .where((F.col("id") != F.col("first_id")) | (F.col("position") != F.col("first_position")))
        .groupBy(F.col("id").alias(owner), F.col("key").alias(owner_key))
        .agg(F.collect_set("position").alias(marks))
    )

    def kept(all_lines: Column) -> Column:
        """Lines without a mark of their position, which sorts right before them."""
        gone = F.transform(marks, lambda p: F.struct(p.alias("at"), F.lit(0).alias("is_line"), F.lit("").alias("line")))
        rows = F.transform(all_lines, lambda x, i: F.struct(i.alias("at"), F.lit(1).alias("is_line"), x.alias("line")))
        return F.sort_array(F.concat(gone, rows))

    marked = lambda rows: F.array_compact(
        F.transform(
            rows,
            lambda x, i: F.when(
                (x["is_line"] == 1) & ((i == 0) | (F.coalesce(F.get(rows, i - 1)["is_line"], F.lit(1)) == 1)), x["line"]
            ),
        )
    )
    same = (F.col(id_col) == F.col(owner)) & (F.xxhash64(text_col) == F.col(owner_key))
    joined = docs.drop("n_lines_removed").join(removed, same, "left")
    cleaned = F.array_join(let(kept(_lines(F.col(text_col))), marked), "\n")
    return joined.select(
        *[
            F.when(F.col(owner).isNull(), F.col(c)).otherwise(cleaned).alias(c) if c == text_col else F.col(c)
            for c in docs.columns
            if c != "n_lines_removed"
        ],
        F.coalesce(F.size(marks), F.lit(0)).alias("n_lines_removed"),
    )


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    return drop_boilerplate(docs).select("doc_id", "source", "text", "n_lines_removed")
