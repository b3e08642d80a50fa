"""Unify the spellings of studio names in the recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.functions.names import fingerprint
from linkmart.session import job_dir
from linkmart.sources.tables import publish_table, read_published, read_table


def studio_spellings(tracks: DataFrame) -> DataFrame:
    """Per studio text: its ``fingerprint``, its ``n_tracks`` and the ``canonical`` spelling,
    the commonest with that fingerprint (the first in binary order of several). A text without
    letters and digits is its own."""
    texts = tracks.filter(F.col("studio").isNotNull()).groupBy("studio").agg(F.count(F.lit(1)).alias("n_tracks"))
    texts = texts.withColumn("fingerprint", fingerprint("studio"))
    best = F.min(F.struct(-F.col("n_tracks"), F.col("studio").alias("name")))["name"]
    chosen = texts.filter("fingerprint <> ''").groupBy("fingerprint").agg(best.alias("canonical"))
    return texts.join(chosen, "fingerprint", "left").select(
        "studio", "fingerprint", F.coalesce("canonical", "studio").alias("canonical"), "n_tracks"
    )


def unify_studio_names(tracks: DataFrame, out_root: str) -> DataFrame:
    """Publish ``studio_spellings`` and the ``tracks`` rewritten with them; returns the spellings."""
    spark = tracks.sparkSession
    publish_table(studio_spellings(tracks), out_root, "studio_spellings")
    spellings = read_published(spark, out_root, "studio_spellings")
    rewritten = tracks.join(spellings.select("studio", "canonical"), "studio", "left").withColumn("studio", F.col("canonical"))
    publish_table(rewritten.select(*tracks.columns), out_root, "tracks")
    return spellings


def run_unify_studio_names(spark: SparkSession, root: str) -> DataFrame:
    return unify_studio_names(read_table(spark, root, "tracks"), job_dir(spark, "studio_names"))
