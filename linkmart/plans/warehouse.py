"""Album warehouse: validate the raw album extract into a staging table, then derive
four analytical outputs (release context, manager share of a year, manager and
publisher shares, track counts) from one staged snapshot.

Staging rules: empty strings are NULL; ``pair`` and ``format`` lose trailing blanks
(they are fixed-width codes); a row is valid when all seven columns are present and
within their declared lengths (pair 15, performer 50, format 1, title 50, publisher 25
characters; manager 0..999999999). Identical valid rows count once; a pair with two or
more different valid rows breaks the key and none of its rows is staged. ``release_year``
is derived on read from ``rel_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.functions.dates import months_gap
from linkmart.functions.numeric import percent_of
from linkmart.functions.text import empty_as_null, strip_trailing_blanks
from linkmart.operators.analytics import (
    attach_group_count,
    cumulative_count_asof,
    peer_counts,
    previous_in_order,
    two_sided_share,
)
from linkmart.session import job_dir, run_dir
from linkmart.sources.tables import insert_new_rows, publish_table, publish_tables, read_published, read_table

ALBUM_COLUMNS = ["pair", "performer", "format", "title", "rel_date", "publisher", "manager"]
# Declared maximum lengths, in characters, of the album staging table's text columns.
ALBUM_TEXT_LIMITS = {"pair": 15, "performer": 50, "format": 1, "title": 50, "publisher": 25}
# Declared range of the manager id (a nine-digit mobile number).
MANAGER_MIN, MANAGER_MAX = 0, 999_999_999


def clean_albums(albums: DataFrame) -> DataFrame:
    """Apply the read-time changes: empty text as NULL, trailing blanks off codes."""
    return albums.select(
        empty_as_null(strip_trailing_blanks("pair")).alias("pair"),
        empty_as_null("performer").alias("performer"),
        empty_as_null(strip_trailing_blanks("format")).alias("format"),
        empty_as_null("title").alias("title"),
        F.col("rel_date"),
        empty_as_null("publisher").alias("publisher"),
        F.col("manager"),
    )


def _row_rules(df: DataFrame) -> F.Column:
    """Array of the row-level rules a cleaned albums row breaks, in declaration order."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in ALBUM_COLUMNS]
    for c, limit in ALBUM_TEXT_LIMITS.items():
        checks.append(F.when(F.length(c) > limit, F.lit(f"length:{c}")))
    checks.append(
        F.when(
            (F.col("manager") < MANAGER_MIN) | (F.col("manager") > MANAGER_MAX), F.lit("length:manager")
        )
    )
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def stage_albums(albums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (staged, rejects). ``staged`` has one row per staged pair plus
    ``release_year``; ``rejects`` has every rejected input row with the first ``rule`` it
    broke and all of them in ``rules``.

    Key check in one aggregation: per pair, the smallest and largest valid row; the pair
    is clean exactly when they are equal. Partial aggregation keeps a hot pair cheap.
    """
    cleaned = clean_albums(albums)
    cleaned = cleaned.withColumn("rules", _row_rules(cleaned))
    valid = cleaned.filter(F.size("rules") == 0).drop("rules")
    others = [c for c in ALBUM_COLUMNS if c != "pair"]
    per_pair = valid.groupBy("pair").agg(
        F.min(F.struct(*others)).alias("lo"), F.max(F.struct(*others)).alias("hi")
    )
    staged = (
        per_pair.filter(F.col("lo") == F.col("hi"))
        .select("pair", *[F.col(f"lo.{c}").alias(c) for c in others])
        .withColumn("release_year", F.year("rel_date"))
    )
    broken_pairs = per_pair.filter(F.col("lo") != F.col("hi")).select("pair")
    invalid = cleaned.filter(F.size("rules") > 0)
    key_broken = (
        cleaned.filter(F.size("rules") == 0)
        .join(broken_pairs, "pair", "left_semi")
        .withColumn("rules", F.array(F.lit("primary_key")))
    )
    rejects = invalid.unionByName(key_broken).withColumn("rule", F.col("rules")[0])
    return staged, rejects.select(*ALBUM_COLUMNS, "rule", "rules")


def album_rule_violations(albums: DataFrame) -> DataFrame:
    """One row per (pair, rule) that some cleaned albums row of that pair breaks.

    ``primary_key`` is broken when a pair has two or more different rows after cleaning
    (identical repeats are no violation); NULL pairs hold no key.
    """
    cleaned = clean_albums(albums)
    row_level = cleaned.select("pair", F.explode(_row_rules(cleaned)).alias("rule"))
    others = [c for c in ALBUM_COLUMNS if c != "pair"]
    key_level = (
        cleaned.filter(F.col("pair").isNotNull())
        .groupBy("pair")
        .agg(F.min(F.struct(*others)).alias("lo"), F.max(F.struct(*others)).alias("hi"))
        .filter(~F.col("lo").eqNullSafe(F.col("hi")))
        .select("pair", F.lit("primary_key").alias("rule"))
    )
    return row_level.unionByName(key_level).distinct()


def album_context(stg: DataFrame) -> DataFrame:
    """Per staged album: the performer's previous release date (ordered by rel_date,
    then pair), months since it (rounded), and same-year album counts with the same
    publisher and with the same manager, including and excluding the album itself."""
    out = previous_in_order(stg, "performer", "rel_date", "pair", "prev_rel_date")
    out = out.withColumn("months_since_prev_album", months_gap("rel_date", "prev_rel_date"))
    # The joins above keep stg's rows one for one, so the counts are taken from stg.
    out = peer_counts(
        out,
        ["publisher", "release_year"],
        "albums_same_year_same_publisher_incl",
        "albums_same_year_same_publisher_excl",
        counted=stg,
    )
    out = peer_counts(
        out,
        ["manager", "release_year"],
        "albums_same_year_same_manager_incl",
        "albums_same_year_same_manager_excl",
        counted=stg,
    )
    return out.select(
        "pair", "performer", "title", "rel_date", "release_year", "publisher", "manager",
        "prev_rel_date", "months_since_prev_album",
        "albums_same_year_same_publisher_incl", "albums_same_year_same_publisher_excl",
        "albums_same_year_same_manager_incl", "albums_same_year_same_manager_excl",
    )


def manager_year_share(stg: DataFrame) -> DataFrame:
    """Per staged album: albums of its release year, those of its manager, and the
    manager's exact percentage of the year. The calendar bounds the counts per year, so they
    are broadcast instead of shuffling the albums by year."""
    years = stg.groupBy("release_year").agg(F.count(F.lit(1)).alias("total_albums_year"))
    out = stg.join(F.broadcast(years), "release_year")
    out = attach_group_count(out, ["manager", "release_year"], "manager_albums_that_year", counted=stg)
    out = out.withColumn(
        "pct_year_albums_by_this_manager", percent_of("manager_albums_that_year", "total_albums_year")
    )
    return out.select(
        "pair", "title", "rel_date", "release_year", "manager",
        "total_albums_year", "manager_albums_that_year", "pct_year_albums_by_this_manager",
    )


def manager_publisher_shares(stg: DataFrame) -> DataFrame:
    """Per (manager, publisher): shared albums and their exact percentage of each
    side's total."""
    out = two_sided_share(stg, "manager", "publisher")
    out = out.withColumnRenamed("cnt", "albums_cnt").withColumnRenamed("total_a", "total_mgr")
    out = out.withColumnRenamed("total_b", "total_pub")
    return out.select(
        "manager", "publisher", "albums_cnt", "total_mgr", "total_pub",
        percent_of("albums_cnt", "total_mgr").alias("pct_of_manager_published_by_this_publisher"),
        percent_of("albums_cnt", "total_pub").alias("pct_of_publisher_managed_by_this_manager"),
    )


def album_tracks_info(stg: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per staged album: its track count, and the performer's recordings (tracks of any
    of its staged albums) dated on or before the album's release."""
    owned = tracks.select(
        strip_trailing_blanks("pair").alias("pair"), "rec_date"
    ).join(stg.select("pair", "performer"), "pair", "inner")
    per_album = owned.groupBy("pair").agg(F.count(F.lit(1)).alias("tracks_in_album"))
    out = stg.select("pair", "performer", "title", "rel_date").join(per_album, "pair", "left")
    out = out.withColumn("tracks_in_album", F.coalesce("tracks_in_album", F.lit(0).cast("long")))
    out = cumulative_count_asof(
        out, owned, ["performer"], "rel_date", "rec_date", "performer_recordings_upto_album_date"
    )
    return out.select("pair", "title", "rel_date", "tracks_in_album", "performer_recordings_upto_album_date")


def warehouse_build(spark: SparkSession, albums: DataFrame, tracks: DataFrame, out_root: str) -> DataFrame:
    """Stage albums, publish the staging and rejects tables, then publish the four
    analytical outputs computed from the published staging snapshot. Tables that do
    not depend on each other are written by concurrent Spark jobs.

    Every table is written as a new committed version (see ``publish_table``): a rerun
    replaces each table whole, and a run stopped midway leaves the previous versions
    readable. Returns (table_name, row_count) for the tables written by this run.
    """
    staged, rejects = stage_albums(albums)
    publish_tables({"albums_stg": staged, "albums_rejects": rejects}, out_root)
    stg = read_published(spark, out_root, "albums_stg")
    outputs = {
        "album_context": album_context(stg),
        "manager_year_share": manager_year_share(stg),
        "manager_publisher_shares": manager_publisher_shares(stg),
        "album_tracks_info": album_tracks_info(stg, tracks),
    }
    publish_tables(outputs, out_root)
    names = ["albums_stg", "albums_rejects", *outputs]
    counts = [(n, read_published(spark, out_root, n).count()) for n in names]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def staged_from(spark: SparkSession, root: str) -> DataFrame:
    """The staging table of the albums in ``root``, published once to a fresh folder
    under the shared work folder and read back. The views join the staging table
    back to its own group counts several times; reading a stored snapshot keeps each
    of those branches a scan instead of a new validation of the raw albums."""
    out = run_dir(spark, "albums_stg")
    publish_table(stage_albums(read_table(spark, root, "albums"))[0], out, "albums_stg")
    return read_published(spark, out, "albums_stg")


def stage_albums_build(albums: DataFrame, out_root: str) -> DataFrame:
    """Publish the staged albums, the rejects and ``albums_counts`` (``staged``, ``rejected``),
    replacing those of earlier runs; returns the staged table."""
    spark = albums.sparkSession
    staged, rejects = stage_albums(albums)
    publish_tables({"albums_stg": staged, "albums_rejects": rejects}, out_root)
    stored = read_published(spark, out_root, "albums_stg")
    counts = [(stored.count(), read_published(spark, out_root, "albums_rejects").count())]
    publish_table(spark.createDataFrame(counts, "staged long, rejected long"), out_root, "albums_counts")
    return stored


def create_yearly_totals(spark: SparkSession, view: str, table: str) -> None:
    """Create the catalog view ``view``: per release year the albums of the staging table ``table`` and
    their distinct managers. It reads the table anew each time, so it follows every load."""
    spark.sql(
        f"""CREATE VIEW {view} AS
        SELECT year(rel_date) AS release_year, count(*) AS albums, count(DISTINCT manager) AS managers
        FROM {table} GROUP BY year(rel_date)"""
    )


def refresh_albums(extract: DataFrame, table: str) -> None:
    """Load a later album extract into the existing staging table: albums whose code the table lacks are
    appended by their listed columns, those already there stay as they are."""
    insert_new_rows(extract, table, ["pair"], ALBUM_COLUMNS)


def run_stage_albums(spark: SparkSession, root: str) -> DataFrame:
    return stage_albums_build(read_table(spark, root, "albums"), job_dir(spark, "stage_albums"))


def run_album_context(spark: SparkSession, root: str) -> DataFrame:
    return album_context(staged_from(spark, root))


def run_manager_year_share(spark: SparkSession, root: str) -> DataFrame:
    return manager_year_share(staged_from(spark, root))


def run_manager_publisher_shares(spark: SparkSession, root: str) -> DataFrame:
    return manager_publisher_shares(staged_from(spark, root))


def run_album_tracks_info(spark: SparkSession, root: str) -> DataFrame:
    return album_tracks_info(staged_from(spark, root), read_table(spark, root, "tracks"))


def run_album_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return album_rule_violations(read_table(spark, root, "albums"))


def run_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_build(
        spark, read_table(spark, root, "albums"), read_table(spark, root, "tracks"), job_dir(spark, "warehouse")
    )


# Reference SQL (DuckDB) for the staging table, used by the tests to check the Spark plans.
STAGED_ALBUMS_SQL = """
WITH c AS (
  SELECT nullif(rtrim(pair), '') AS pair, nullif(performer, '') AS performer,
         nullif(rtrim(format), '') AS format, nullif(title, '') AS title, rel_date,
         nullif(publisher, '') AS publisher, manager
  FROM albums),
v AS (
  SELECT DISTINCT * FROM c
  WHERE pair IS NOT NULL AND performer IS NOT NULL AND format IS NOT NULL AND title IS NOT NULL
    AND rel_date IS NOT NULL AND publisher IS NOT NULL AND manager IS NOT NULL
    AND length(pair) <= 15 AND length(performer) <= 50 AND length(format) = 1
    AND length(title) <= 50 AND length(publisher) <= 25 AND manager BETWEEN 0 AND 999999999)
SELECT v.*, CAST(year(rel_date) AS INTEGER) AS release_year
FROM v WHERE pair IN (SELECT pair FROM v GROUP BY pair HAVING count(*) = 1)
"""

ALBUM_RULE_VIOLATIONS_SQL = """
WITH c AS (
  SELECT nullif(rtrim(pair), '') AS pair, nullif(performer, '') AS performer,
         nullif(rtrim(format), '') AS format, nullif(title, '') AS title, rel_date,
         nullif(publisher, '') AS publisher, manager
  FROM albums),
r AS (
  SELECT pair, 'not_null:pair' AS rule FROM c WHERE pair IS NULL
  UNION ALL SELECT pair, 'not_null:performer' FROM c WHERE performer IS NULL
  UNION ALL SELECT pair, 'not_null:format' FROM c WHERE format IS NULL
  UNION ALL SELECT pair, 'not_null:title' FROM c WHERE title IS NULL
  UNION ALL SELECT pair, 'not_null:rel_date' FROM c WHERE rel_date IS NULL
  UNION ALL SELECT pair, 'not_null:publisher' FROM c WHERE publisher IS NULL
  UNION ALL SELECT pair, 'not_null:manager' FROM c WHERE manager IS NULL
  UNION ALL SELECT pair, 'length:pair' FROM c WHERE length(pair) > 15
  UNION ALL SELECT pair, 'length:performer' FROM c WHERE length(performer) > 50
  UNION ALL SELECT pair, 'length:format' FROM c WHERE length(format) > 1
  UNION ALL SELECT pair, 'length:title' FROM c WHERE length(title) > 50
  UNION ALL SELECT pair, 'length:publisher' FROM c WHERE length(publisher) > 25
  UNION ALL SELECT pair, 'length:manager' FROM c WHERE manager < 0 OR manager > 999999999
  UNION ALL SELECT pair, 'primary_key' FROM (SELECT DISTINCT * FROM c WHERE pair IS NOT NULL) d
    GROUP BY pair HAVING count(*) > 1)
SELECT DISTINCT pair, rule FROM r
"""
