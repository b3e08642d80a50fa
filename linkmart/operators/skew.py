"""Joins whose work per key grows with both sides.

An equi-join with a residual condition (a pattern match, a range) compares every left row
of a key with every right row of that key, all in one task. Here the left rows of each key
are dealt over a fixed number of tasks and the right rows are copied to each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    residual: Column,
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """``left.join(right, keys equal and residual, how)`` with every left key split.

    Valid for inner, left outer, left semi and left anti joins: every left row still
    meets every right row of its key, once. ``right`` should be the smaller side.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)).cast("int")
    l = left.withColumn("__salt_l", spread)
    r = right.withColumn("__salt_r", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = reduce(lambda a, b: a & b, [l[lk] == r[rk] for lk, rk in zip(left_keys, right_keys)])
    out = l.join(r, cond & (l["__salt_l"] == r["__salt_r"]) & residual, how)
    return out.drop("__salt_l", "__salt_r")
