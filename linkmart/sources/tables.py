"""Typed table reads and versioned, all-or-nothing table publishing.

Input tables are Parquet files named ``<root>/<name>.parquet``; every read can use the
explicit schema in :data:`SCHEMAS`, so a job never depends on inference.

Published tables are immutable versions: ``<root>/<name>/<version>/`` holds the files
of one complete write and ``<root>/<name>/_commits/<version>`` marks it complete. The
current table is the newest complete version. A rerun therefore replaces a table
whole, a run that stops midway leaves the previous version readable, and nothing is
ever deleted by the job itself; pruning old versions is an operator's choice.

Tables that grow by appends are tables of Spark's own catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmart.session import HadoopFS, new_run_id

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_EN = _struct(("en", _S))
_EVENT = _struct(("date", _S), ("place", _struct(("city", _EN), ("country", _EN))))
_PRIZE = _struct(
    ("awardYear", _S),
    ("category", _EN),
    ("categoryFullName", _EN),
    ("motivation", _EN),
    ("affiliations", T.ArrayType(_struct(("name", _EN)))),
)

LAUREATE_SCHEMA = _struct(
    ("id", _S),
    ("knownName", _EN),
    ("givenName", _EN),
    ("familyName", _EN),
    ("fullName", _EN),
    ("gender", _S),
    ("birth", _EVENT),
    ("death", _EVENT),
    ("prizes", T.ArrayType(_PRIZE)),
)

TRIPLE_SCHEMA = _struct(("s", _S), ("p", _S), ("o", _S), ("o_kind", _S), ("o_lang", _S), ("o_type", _S))

# Explicit schemas of the catalogue and linked-record tables.
SCHEMAS: dict[str, T.StructType] = {
    "albums": _struct(
        ("pair", _S), ("performer", _S), ("format", _S), ("title", _S),
        ("rel_date", _D), ("publisher", _S), ("manager", _L),
    ),
    "tracks": _struct(("track_id", _L), ("pair", _S), ("track_no", _I), ("studio", _S), ("rec_date", _D)),
    "performers": _struct(("name", _S), ("nationality", _S)),
    "musicians": _struct(("passport", _S), ("full_name", _S), ("birthdate", _D)),
    "involvement": _struct(("band", _S), ("musician", _S), ("role", _S), ("start_d", _D), ("end_d", _D)),
    "concerts": _struct(("performer", _S), ("event_date", _D), ("municipality", _S), ("manager", _L)),
    "fans": _struct(("e_mail", _S), ("phone", _L), ("birthdate", _D)),
    "attendances": _struct(
        ("scan_id", _L), ("client", _S), ("performer", _S), ("event_date", _D),
        ("scanned_at", _TS), ("received_at", _TS),
    ),
    "tours": _struct(("performer", _S), ("name", _S), ("manager", _L)),
    "managers": _struct(("name", _S), ("f_name", _S), ("surname", _S), ("mobile", _L)),
    "triples": TRIPLE_SCHEMA,
    "laureates": LAUREATE_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str, typed: bool = True) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with its explicit schema when one is known."""
    reader = spark.read
    if typed and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Read several tables at once; their file listings are fixed at this call."""
    return {n: read_table(spark, root, n) for n in names}


def _mark_complete(spark: SparkSession, base: str, version: str) -> None:
    fs = HadoopFS(spark, base)
    fs.mkdirs(f"{base}/_commits")
    fs.write_text(f"{base}/_commits/{version}", "")


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` and commit it; returns its path."""
    spark = df.sparkSession
    version = f"v-{new_run_id()}"
    base = f"{root.rstrip('/')}/{name}"
    target = f"{base}/{version}"
    writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    _mark_complete(spark, base, version)
    return target


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the newest complete version of a published table."""
    base = f"{root.rstrip('/')}/{name}"
    versions = HadoopFS(spark, base).list_names(f"{base}/_commits")
    return f"{base}/{versions[-1]}" if versions else None


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the current version of a published table."""
    path = published_path(spark, root, name)
    if not path:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def create_table(df: DataFrame, table: str, path: str) -> None:
    """Create the catalog table ``table`` with the rows of ``df``, its files under the new folder ``path``."""
    df.write.mode("errorifexists").option("path", path).saveAsTable(table)


def insert_new_rows(rows: DataFrame, table: str, key: list[str], columns: list[str]) -> None:
    """Append the listed columns of every row whose key the catalog table ``table`` lacks; the table's
    other columns get their defaults. Loading the same rows again therefore adds nothing.

    Keys that hold NULL compare like any other. Only the table's key columns are read."""
    spark = rows.sparkSession
    known = spark.table(table).select(*[F.col(k).alias(f"__known_{k}") for k in key])
    same = [F.col(k).eqNullSafe(F.col(f"__known_{k}")) for k in key]
    new = rows.select(*columns).join(known, reduce(Column.__and__, same), "left_anti")
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {{new}}", new=new)


def publish_together(tables: dict[str, DataFrame], root: str, name: str) -> dict[str, DataFrame]:
    """Publish several tables as one version of ``name``: they appear together or not at all. Returns
    them as stored."""
    spark = next(iter(tables.values())).sparkSession
    base, version = f"{root.rstrip('/')}/{name}", f"v-{new_run_id()}"
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{version}/{table}")
    _mark_complete(spark, base, version)
    return {table: spark.read.parquet(f"{published_path(spark, root, name)}/{table}") for table in tables}


def publish_tables(tables: dict[str, DataFrame], root: str, parallel: int = 4) -> dict[str, str]:
    """Publish several independent tables, up to ``parallel`` Spark jobs at a time, and
    return each table's new version path.

    Each table commits on its own, so a failure leaves the others published; the first
    error is raised once every job has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(publish_table, df, root, name) for name, df in tables.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}
