"""Exact percentages of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(n: str, d: str) -> Column:
    """``100 * n / d`` rounded half up to two decimals, computed in exact integer
    arithmetic on the count columns ``n`` and ``d``; NULL when ``d`` is 0 or NULL.

    ``(20000 n + d) div (2 d)`` is ``round_half_up(10000 n / d)`` for non-negative counts,
    so no floating-point step can turn 14.375 into 14.37.
    """
    hundredths = F.expr(f"(`{n}` * 20000 + `{d}`) div nullif(`{d}` * 2, 0)")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
