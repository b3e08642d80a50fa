"""Compare a Spark result with the same query written as DuckDB SQL.

Both sides are normalised to plain Python values (dates as ISO text, decimals and
doubles rounded) and compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(x, places) for x in row) for row in df.collect())


def rows_of_sql(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_norm(x, places) for x in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, places: int = 6) -> int:
    """Assert equal multisets; returns the row count."""
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"spark {sum(got.values())} rows vs sql {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
    return sum(got.values())
