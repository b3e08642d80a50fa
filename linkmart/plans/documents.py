"""Document collection queries: bulk import, a range layout on the nested country,
lookups that read one bucket, counts per country and a layout report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmart.sources.documents import (
    import_report,
    layout_report,
    read_key_equals,
    read_layout,
    store_parsed,
    write_even_layout,
    write_range_layout,
)

# Schema of the documents, bucket bounds of the layout and the country looked up.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("Address", T.StructType([T.StructField("Country", T.StringType())])),
    ]
)
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("customer", T.LongType()),
        T.StructField("ordered", T.TimestampNTZType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("note", T.StringType()),
        T.StructField("Address", T.StructType([T.StructField("Country", T.StringType())])),
    ]
)
COUNTRY_KEY = "Address.Country"
LAYOUT_BOUNDS = ["F", "N"]
SPREAD_BUCKETS = 16
LOOKUP_COUNTRY = "Spain"


def lay_out_documents(docs: DataFrame, path: str, bounds: list[str] = LAYOUT_BOUNDS) -> None:
    write_range_layout(docs, COUNTRY_KEY, bounds, path, tiebreak=["_id"])


def documents_in_country(spark: SparkSession, layout: str, country: str = LOOKUP_COUNTRY) -> DataFrame:
    """Whole documents whose ``Address.Country`` equals ``country``, read from its bucket."""
    return read_key_equals(spark, layout, country).select("_id", "Address")


def documents_per_country(docs: DataFrame) -> DataFrame:
    """Documents per country value (NULL a group), largest first."""
    return (
        docs.groupBy(F.col(COUNTRY_KEY).alias("_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc())
    )


def range_layout_report(spark: SparkSession, layout: str) -> DataFrame:
    docs, key, _ = read_layout(spark, layout)
    return layout_report(docs, key)


def import_documents_report(spark: SparkSession, path: str, legacy: bool = False) -> DataFrame:
    return import_report(spark, path, DOCUMENT_SCHEMA, legacy)


def build_order_documents(spark: SparkSession, path: str, out: str, bounds: list[str] = LAYOUT_BOUNDS) -> DataFrame:
    """Load the order documents at ``path`` (legacy syntax) into a layout by country under the
    new folder ``out``; malformed lines go unchanged to ``out/quarantine`` and the counts
    (``loaded``, ``rejected``) to ``out/counts``. Returns the documents with their ``country``."""
    docs, rejects = store_parsed(spark, path, ORDER_SCHEMA, f"{out}/parsed", legacy=True)
    lay_out_documents(docs, f"{out}/layout", bounds)
    rejects.write.text(f"{out}/quarantine")
    stored, _, _ = read_layout(spark, f"{out}/layout")
    counts = [(stored.count(), spark.read.text(f"{out}/quarantine").count())]
    spark.createDataFrame(counts, "loaded long, rejected long").write.parquet(f"{out}/counts")
    return stored.select("_id", "customer", "ordered", "total", "note", F.col(COUNTRY_KEY).alias("country"))


def spread_order_documents(spark: SparkSession, path: str, out: str, buckets: int = SPREAD_BUCKETS) -> DataFrame:
    """Store the well-formed order documents at ``path`` in country ranges of near-equal size under the
    new folder ``out``; countries too large for one range are split by document id. Returns the
    documents' ``_id``, ``country`` and ``bucket``."""
    docs, _ = store_parsed(spark, path, ORDER_SCHEMA, f"{out}/parsed", legacy=True)
    write_even_layout(docs, [COUNTRY_KEY, "_id"], buckets, f"{out}/layout")
    stored, _, _ = read_layout(spark, f"{out}/layout")
    return stored.select("_id", F.col(COUNTRY_KEY).alias("country"), "bucket")
