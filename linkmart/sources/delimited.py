"""Headerless, unquoted delimited text: positional typed reads, table loads, and the
two directory sinks of batch report jobs.

Fields are split on the separator only: quotes are ordinary characters, so a
separator inside a value shifts the following fields, as positional text formats
do. Empty fields read as NULL, integer fields that are not integers read as NULL,
missing trailing fields are NULL and extra fields are dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmart.session import HadoopFS, new_run_id
from linkmart.sources.tables import publish_table, read_published

_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",", column: str = "value") -> DataFrame:
    """Split each text line into the fields of ``schema`` by position."""
    parts = F.split(F.col(column), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        text = F.when(raw != "", raw)
        if isinstance(field.dataType, _INTEGRAL):
            value = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(field.dataType))
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read headerless delimited text files at ``path`` with a positional schema."""
    return parse_delimited(spark.read.text(path), schema, sep)


def load_table(spark: SparkSession, warehouse: str, name: str, schema: T.StructType, path: str, sep: str = ",") -> DataFrame:
    """Create table ``name`` under ``warehouse`` if absent and replace its contents with
    the delimited files at ``path`` (a new committed version; the files stay in place)."""
    publish_table(read_delimited(spark, path, schema, sep), warehouse, name)
    return read_published(spark, warehouse, name)


def as_delimited_lines(df: DataFrame, sep: str = ",", null_as: str = "") -> DataFrame:
    """One text column: every value as text, NULL as ``null_as``, joined by ``sep``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_as)) for c in df.columns]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def store_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write part files (and ``_SUCCESS``) to a new folder; fails if ``path`` exists."""
    as_delimited_lines(df, sep).write.mode("errorifexists").text(path)


def overwrite_directory(df: DataFrame, path: str, sep: str = ",", null_as: str = "\\N") -> None:
    """Replace the contents of directory ``path`` with ``df`` as delimited text, NULL written as ``\\N``.

    The text is written in full beside ``path`` and then takes its place by a rename, so a run that
    stops while it writes leaves the earlier contents. These are kept as ``_<name>.old-<run>``, which
    Spark's readers skip; should a run stop between the two renames, the next one puts them back first.
    """
    root, _, name = path.rstrip("/").rpartition("/")
    fs, run = HadoopFS(df.sparkSession, root), new_run_id()
    earlier = [n for n in fs.list_names(root) if n.startswith(f"_{name}.old-")]
    if earlier and not fs.exists(path):
        fs.rename(f"{root}/{earlier[-1]}", path)
    as_delimited_lines(df, sep, null_as).write.text(f"{root}/_{name}.new-{run}")
    if fs.exists(path):
        fs.rename(path, f"{root}/_{name}.old-{run}")
    fs.rename(f"{root}/_{name}.new-{run}", path)
