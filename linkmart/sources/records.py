"""Record exchange: CSV between stages, JSON API responses, and the final export.

CSV written here round-trips: a header row, RFC 4180 quoting (quotes doubled,
fields with separators, quotes or line breaks quoted), NULL as an unquoted empty
field and the empty string as a quoted one, white space kept, and an explicit
schema on the way back in. The CSV writer normalises a CR LF pair inside a quoted
field to LF; every other character comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmart.sources.tables import LAUREATE_SCHEMA

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# A quoted empty field reads as this marker, so it can be told from an unquoted
# empty field (NULL) and turned back into the empty string.
EMPTY_MARKER = "\u0000empty\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header to a new folder ``path``."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema: unquoted empty
    fields are NULL, quoted empty fields the empty string."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def csv_exchange(df: DataFrame, path: str) -> DataFrame:
    """Hand ``df`` to the next stage through CSV at ``path``; returns the rows read back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def arrays_as_text(df: DataFrame, sep: str = "; ") -> DataFrame:
    """Join every array column's items with ``sep`` (for text formats)."""
    return df.select(
        *[
            F.array_join(F.col(f.name), sep).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def export_dataset(df: DataFrame, parquet_path: str, csv_path: str, sep: str = "; ") -> None:
    """Write the final table as Parquet and as CSV with a header (arrays joined with
    ``sep``, NULL as an empty field). The CSV is written from the Parquet copy, so
    the plan behind ``df`` runs once."""
    df.write.mode("errorifexists").parquet(parquet_path)
    written = df.sparkSession.read.parquet(parquet_path)
    arrays_as_text(written, sep).write.mode("errorifexists").options(**{**CSV_WRITE_OPTIONS, "emptyValue": ""}).csv(
        csv_path
    )


def read_responses(spark: SparkSession, path: str, record: str, items: str = "laureates") -> DataFrame:
    """One row per record of the array ``items`` in the saved API responses under ``path``.

    Each file is one JSON object. Only the fields that ``record`` declares are read; folders named
    ``column=value`` add that column. A NULL or missing array has no records.
    """
    docs = spark.read.schema(f"{items} array<struct<{record}>>").option("multiLine", "true").json(path)
    named = [c for c in docs.columns if c != items]
    return docs.select(*named, F.explode(items).alias("__record")).select(*named, "__record.*")


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """The records of saved responses of the current API, which names the prize list ``nobelPrizes``."""
    kinds = {f.name: f.dataType.simpleString() for f in LAUREATE_SCHEMA.fields}
    kinds["nobelPrizes"] = kinds.pop("prizes")
    return read_responses(spark, path, ", ".join(f"{c}: {kind}" for c, kind in kinds.items())).withColumnRenamed("nobelPrizes", "prizes")
