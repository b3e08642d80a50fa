"""Column expressions that the corpus operators share.

A *word* is a longest run of characters other than the space and the five ASCII
controls from tab to carriage return. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, BLANKS, -1), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often the body uses it.

    Inside a lambda of a higher-order function Spark would otherwise compute an inlined
    expression again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def free_name(df: DataFrame, base: str) -> str:
    """``base`` with as many leading underscores as it needs to clash with no column."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base
