"""Who came to whose concerts: one clean attendance table from raw ticket scans, and the performers
whose audiences are most alike, for planning shared bills and tours."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmart.session import job_dir, run_dir
from linkmart.sources.tables import publish_table, publish_together, read_published, read_tables

AUDIENCE_INPUTS = ["attendances", "fans", "concerts"]
# How many similar performers are listed for each.
ALIKE = 5
# A fan's performers are compared in parts of about this many, each in a task of its own.
PART = 500
# Pairs of performers that one task counts.
TASK_PAIRS = 2_000_000


def check_scans(scans: DataFrame, fans: DataFrame, concerts: DataFrame) -> DataFrame:
    """Each scan once, as it was first received, with what it lacks in ``missing``: 'fan', 'concert',
    'both', or NULL for an accepted scan. Case and outer blanks of the client don't matter."""
    columns = ["client", "performer", "event_date", "scanned_at"]
    first = scans.groupBy("scan_id").agg(F.min(F.struct("received_at", *columns)).alias("first")).select("scan_id", "first.*")
    first = first.withColumn("client", F.lower(F.trim("client")))
    known = fans.select(F.col("e_mail").alias("client")).distinct().withColumn("is_fan", F.lit(True))
    held = concerts.select("performer", "event_date").distinct().withColumn("is_held", F.lit(True))
    no_fan, no_concert = F.col("is_fan").isNull(), F.col("is_held").isNull()
    missing = F.when(no_fan & no_concert, "both").when(no_fan, "fan").when(no_concert, "concert")
    checked = first.join(known, "client", "left").join(held, ["performer", "event_date"], "left")
    return checked.select("scan_id", *columns, "received_at", missing.alias("missing"))


def build_attendance(scans: DataFrame, fans: DataFrame, concerts: DataFrame, out_root: str) -> DataFrame:
    """Publish the attendance table, the rejected scans and the number of scans per outcome together, in
    place of those of the run before. Returns the attendance table: one row per fan and concert."""
    publish_table(check_scans(scans, fans, concerts), out_root, "checked_scans")
    checked = read_published(scans.sparkSession, out_root, "checked_scans")
    tables = {
        "attendance": checked.where("missing IS NULL")
        .groupBy("client", "performer", "event_date")
        .agg(F.min("scanned_at").alias("first_scan"), F.count(F.lit(1)).alias("n_scans")),
        "rejects": checked.where("missing IS NOT NULL"),
        "counts": checked.groupBy(F.coalesce("missing", F.lit("accepted")).alias("outcome")).agg(F.count(F.lit(1)).alias("n_scans")),
    }
    return publish_together(tables, out_root, "audience")["attendance"]


def _numbered(sizes: DataFrame) -> DataFrame:
    """Performers with a ``number`` from 0, by audience size and then name."""
    placed = sizes.orderBy("size", "performer").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    # The place holds the number of the sorted part in its upper bits and the row within it in the others.
    placed = placed.withColumn("sorted_part", F.shiftright("place", 33))
    before = Window.orderBy("sorted_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("sorted_part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("sorted_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(parts), "sorted_part").select("performer", "size", number.cast("int").alias("number"))


def audience_overlap(attendance: DataFrame, k: int = ALIKE, part: int = PART) -> DataFrame:
    """Per performer the ``k`` others with the most similar audience, best first, ties by name. Similarity is
    the clients in both audiences over those in at least one; performers without a common client aren't paired.

    Common clients are counted over the pairs of performers that each client saw. Each performer gets
    the lists of its clients, as numbers, and counts the others in them; a client of very many performers is
    dealt over several tasks. Numbers follow audience size and name, so of the others with equally many
    common clients the first ``k`` are the most similar, and only those are ranked.
    """
    spark = attendance.sparkSession
    out = run_dir(spark, "audience_overlap")
    attendance.select("client", "performer").distinct().write.parquet(f"{out}/seen")
    seen = spark.read.parquet(f"{out}/seen")
    performers = _numbered(seen.groupBy("performer").agg(F.count(F.lit(1)).alias("size"))).checkpoint()
    lists = seen.join(performers, "performer").groupBy("client").agg(F.collect_list("number").alias("seen"))
    lists = lists.where(F.size("seen") > 1).checkpoint()
    pairs = lists.agg(F.sum(F.size("seen").cast("double") * F.size("seen"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / TASK_PAIRS))

    dealt = lists.select("client", "seen", F.explode(F.sequence(F.lit(1), F.size("seen"), F.lit(part))).alias("begin"))
    dealt = dealt.repartition(tasks, "client", "begin").select("seen", F.slice("seen", "begin", part).alias("others"))
    met = dealt.select(F.explode("seen").alias("one"), "others").repartition(tasks, "one")
    met = met.select("one", F.explode("others").alias("two")).where("one <> two")
    shared = met.groupBy("one", "two").agg(F.count(F.lit(1)).alias("shared"))
    nearest = F.row_number().over(Window.partitionBy("one", "shared").orderBy("two"))
    best = shared.withColumn("nearest", nearest).where(F.col("nearest") <= k).drop("nearest")
    for number, name in (("one", "performer"), ("two", "other")):
        named = performers.select(F.col("number").alias(number), F.col("performer").alias(name), F.col("size").alias(f"size_{number}"))
        best = best.join(named, number)
    similarity = F.col("shared") / (F.col("size_one") + F.col("size_two") - F.col("shared"))
    place = F.row_number().over(Window.partitionBy("performer").orderBy(F.desc("similarity"), "other"))
    ranked = best.withColumn("similarity", similarity).withColumn("place", place)
    return ranked.where(F.col("place") <= k).select("performer", "place", "other", "shared", "similarity")


def run_attendance_build(spark: SparkSession, root: str) -> DataFrame:
    return build_attendance(*read_tables(spark, root, AUDIENCE_INPUTS).values(), job_dir(spark, "audience"))


def run_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    return audience_overlap(check_scans(*read_tables(spark, root, AUDIENCE_INPUTS).values()).where("missing IS NULL"))


# Reference SQL (DuckDB) for both jobs.
ATTENDANCE_SQL = """
WITH scans AS (SELECT DISTINCT ON (scan_id) * REPLACE (lower(trim(client, ' ')) AS client) FROM attendances ORDER BY scan_id, received_at)
SELECT client, performer, event_date, min(scanned_at) AS first_scan, count(*) AS n_scans FROM scans
WHERE client IN (SELECT e_mail FROM fans) AND (performer, event_date) IN (SELECT (performer, event_date) FROM concerts)
GROUP BY ALL
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH seen AS (SELECT DISTINCT client, performer FROM ({ATTENDANCE_SQL})),
sizes AS (SELECT performer, count(*) AS size FROM seen GROUP BY performer),
pairs AS (SELECT a.performer, b.performer AS other, count(*) AS shared
          FROM seen a JOIN seen b ON a.client = b.client AND a.performer <> b.performer GROUP BY ALL),
alike AS (SELECT p.*, shared / (s.size + o.size - shared) AS similarity
          FROM pairs p JOIN sizes s ON s.performer = p.performer JOIN sizes o ON o.performer = p.other)
SELECT performer, CAST(row_number() OVER (PARTITION BY performer ORDER BY similarity DESC, other) AS INTEGER) AS place,
  other, shared, similarity
FROM alike QUALIFY place <= {ALIKE}
"""
