"""JSON document import and range-bucketed document layouts.

Import reads JSON lines under an explicit schema; unparseable documents are kept
apart with their raw text. Legacy syntax may also have single quotes, bare keys and
typed values, either as calls (``NumberLong("5")``) or as objects (``{"$numberLong": "5"}``).

A range layout places documents in buckets by ranges of a (possibly nested) key:
bucket ``i`` holds keys from ``bounds[i-1]`` (inclusive) up to ``bounds[i]``
(exclusive), in binary string order, and bucket 0 also holds documents without a
key. Files are partitioned by bucket and sorted by key within it, so a filter on one
key value reads one bucket's files only.
"""

from __future__ import annotations

import bisect
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmart.functions.numeric import percent_of
from linkmart.session import HadoopFS

CORRUPT = "_corrupt_record"
# Type wrappers of the legacy syntax: as calls, and as objects with one key.
LEGACY_CALLS = ["ObjectId", "ISODate", "NumberLong", "NumberInt", "NumberDecimal", "Timestamp"]
LEGACY_KEYS = ["$oid", "$date", "$numberLong", "$numberInt", "$numberDouble", "$numberDecimal"]
LEGACY_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true"}
# Ranges counted per bucket of an even layout.
PIECES = 8
# A text in double or single quotes, with escapes.
QUOTED = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])


def _untyped(kind: T.DataType) -> T.DataType:
    """``kind`` with every value that is not a struct read as it stands."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped(f.dataType)) for f in kind.fields])
    return T.VariantType()


def _typed(value: Column, kind: T.DataType) -> tuple[Column, Column]:
    """``value`` as ``kind``, out of its wrapper if it has one, and whether it does not fit."""
    if isinstance(kind, T.StructType):
        parts = [(f.name, *_typed(value[f.name], f.dataType)) for f in kind.fields]
        whole = F.struct(*[part.alias(name) for name, part, _ in parts])
        return F.when(value.isNotNull(), whole), reduce(lambda a, b: a | b, [bad for *_, bad in parts])
    paths = [f"$['{key}']" for key in LEGACY_KEYS] + ["$"]
    typed = F.coalesce(*[F.try_variant_get(value, path, kind.simpleString()) for path in paths])
    return typed, F.coalesce(value.isNotNull() & ~F.is_variant_null(value) & typed.isNull(), F.lit(False))


def parse_documents(lines: DataFrame, schema: T.StructType, legacy: bool = False) -> DataFrame:
    """Parse a ``value`` text column of JSON documents under ``schema``; unparseable
    lines keep their text in ``_corrupt_record`` (all other fields NULL).

    Legacy calls are read as the value they hold, but not within quoted text; wrappers inside
    arrays stay as they are."""
    lines = lines.filter(F.trim("value") != "")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    if not legacy:
        return lines.select(F.from_json("value", _with_corrupt(schema), options).alias("__d")).select("__d.*")
    call = rf"({QUOTED})|\b(?:{'|'.join(LEGACY_CALLS)})\(\s*({QUOTED}|[^()\"']*?)\s*\)"
    text = F.regexp_replace("value", call, "$1$2")
    raw = F.from_json(text, _with_corrupt(_untyped(schema)), options | LEGACY_JSON_OPTIONS)
    fields = [(f.name, *_typed(F.col("__d")[f.name], f.dataType)) for f in schema.fields]
    bad = reduce(lambda a, b: a | b, [unfit for *_, unfit in fields], F.col("__d")[CORRUPT].isNotNull())
    return lines.select("value", raw.alias("__d")).withColumn("__bad", bad).select(
        *[F.when(~F.col("__bad"), value).alias(name) for name, value, _ in fields],
        F.when(F.col("__bad"), F.col("value")).alias(CORRUPT),
    )


def import_documents(
    spark: SparkSession, path: str, schema: T.StructType, legacy: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return (documents, rejects) for the JSON-lines files at ``path``; ``rejects``
    holds the raw text of lines that do not parse under ``schema``."""
    parsed = parse_documents(spark.read.text(path), schema, legacy)
    docs = parsed.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejects = parsed.filter(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return docs, rejects


def store_parsed(
    spark: SparkSession, path: str, schema: T.StructType, out: str, legacy: bool = False
) -> tuple[DataFrame, DataFrame]:
    """As :func:`import_documents`, but parse the files once into the new folder ``out`` and read
    documents and rejects from there, for jobs that use them several times."""
    rejected = F.col(CORRUPT).isNotNull()
    parse_documents(spark.read.text(path), schema, legacy).withColumn("rejected", rejected).write.parquet(out)
    parsed = spark.read.parquet(out)
    return parsed.filter("not rejected").select(*schema.names), parsed.filter("rejected").select(CORRUPT)


def import_report(spark: SparkSession, path: str, schema: T.StructType, legacy: bool = False) -> DataFrame:
    """One row: the syntax read, documents loaded and lines rejected, in one pass."""
    parsed = parse_documents(spark.read.text(path), schema, legacy)
    bad = F.col(CORRUPT).isNotNull()
    return parsed.agg(
        F.lit("legacy" if legacy else "standard").alias("syntax"),
        F.count(F.when(~bad, F.lit(1))).alias("loaded"),
        F.count(F.when(bad, F.lit(1))).alias("rejected"),
    )


def bucket_of(key: Column, bounds: list[str]) -> Column:
    """Bucket number of ``key`` for sorted ``bounds``; NULL keys fall in bucket 0."""
    b = F.lit(0)
    for i, bound in enumerate(bounds, start=1):
        b = F.when(key >= F.lit(bound), F.lit(i)).otherwise(b)
    return F.when(key.isNull(), F.lit(0)).otherwise(b).cast("int")


def _write_layout(laid: DataFrame, order: list[str], bounds: list, path: str) -> None:
    """Write rows with their ``bucket``, sorted by it and the ``order`` columns, and the layout's description."""
    laid = laid.select(*[c for c in laid.columns if c != "bucket"], "bucket")
    sorted_rows = laid.repartitionByRange("bucket", *order).sortWithinPartitions("bucket", *order)
    sorted_rows.write.mode("errorifexists").partitionBy("bucket").parquet(f"{path}/data")
    meta = {"key": order[0], "bounds": bounds, "schema": laid.schema.jsonValue()}
    HadoopFS(laid.sparkSession, path).write_text(f"{path}/_layout.json", json.dumps(meta))


def even_bounds(df: DataFrame, order: list[str], buckets: int) -> list[list]:
    """Values of the ``order`` columns at which all buckets but the first begin, so that each of
    ``buckets`` ranges holds nearly the same number of rows.

    Only the order columns are shuffled, into ``PIECES`` ranges per bucket that are then counted. A
    frequent value of the first column is split by the next ones. Only rows equal in all of them
    stay together; but for those, no bucket holds over twice its share.
    """
    keys = df.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)])
    pieces = (
        keys.repartitionByRange(PIECES * buckets, *keys.columns)
        .groupBy(F.spark_partition_id())
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*keys.columns)).alias("first"))
        .orderBy("first")
        .collect()
    )
    total, seen, share, bounds = sum(p["n"] for p in pieces), 0, 0, []
    for piece in pieces:
        if seen * buckets // total > share:
            share = seen * buckets // total
            bounds.append(list(piece["first"]))
        seen += piece["n"]
    return bounds


def write_even_layout(df: DataFrame, order: list[str], buckets: int, path: str) -> None:
    """Write ``df`` in ``buckets`` ranges of near-equal size, in the order of the ``order`` columns (text,
    NULL first), with the layout's description and its report beside it."""
    bounds = even_bounds(df, order, buckets)
    place = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)])
    starts = [F.struct(*[F.lit(v).cast("string").alias(f"k{i}") for i, v in enumerate(b)]) for b in bounds]
    bucket = F.size(F.filter(F.array(*starts), lambda start: start <= place)) if starts else F.lit(0)
    _write_layout(df.withColumn("bucket", bucket.cast("int")), order, [b[0] for b in bounds], path)
    layout_report(read_layout(df.sparkSession, path)[0], order[0]).write.parquet(f"{path}/report")


def write_range_layout(df: DataFrame, key: str, bounds: list[str], path: str, tiebreak: list[str] | None = None) -> None:
    """Write ``df`` partitioned by range bucket of ``key`` (a dotted path allowed),
    sorted by key within each bucket, with the layout description beside it.

    Rows are range-partitioned on (bucket, key, ``tiebreak``), so a hot key value is
    split over several tasks by its tie-breaking columns instead of landing in one.
    """
    bounds = sorted(bounds)
    _write_layout(df.withColumn("bucket", bucket_of(F.col(key), bounds)), [key, *(tiebreak or [])], bounds, path)


def read_layout(spark: SparkSession, path: str) -> tuple[DataFrame, str, list[str]]:
    """The laid-out documents (with their ``bucket`` column), key and bounds."""
    meta = json.loads(HadoopFS(spark, path).read_text(f"{path}/_layout.json"))
    # Without documents there are no files to take the columns from.
    schema = T.StructType.fromJson(meta["schema"])
    return spark.read.schema(schema).parquet(f"{path}/data"), meta["key"], meta["bounds"]


def read_key_equals(spark: SparkSession, path: str, value: str) -> DataFrame:
    """Documents whose key equals ``value``, reading only the buckets that may hold it."""
    docs, key, bounds = read_layout(spark, path)
    # Buckets that begin without a key come first. A bucket may begin amid the documents of one key.
    starts = [b or "" for b in bounds]
    last = bisect.bisect_right(starts, value)
    first = min(bisect.bisect_left(starts, value), last)
    held = F.col("bucket") == last if first == last else F.col("bucket").between(first, last)
    return docs.filter(held & (F.col(key) == value)).drop("bucket")


def layout_report(docs: DataFrame, key: str) -> DataFrame:
    """Per non-empty bucket: documents, exact share of all documents, and the
    smallest and largest non-NULL key."""
    per = docs.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("docs"), F.min(key).alias("min_key"), F.max(key).alias("max_key")
    )
    # One row per bucket, so a window over all of them stays tiny.
    per = per.withColumn("__all", F.sum("docs").over(Window.partitionBy()))
    return per.select("bucket", "docs", percent_of("docs", "__all").alias("share_pct"), "min_key", "max_key")
