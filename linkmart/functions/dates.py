"""Date expressions: activity at a date, month gaps and ages in years."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmart.functions.text import col_of

# Mean length of a tropical year in days, used to turn day differences into ages.
DAYS_PER_YEAR = 365.2422


def active_at(start: str | Column, end: str | Column, at: str | Column | _dt.date) -> Column:
    """A spell is active at ``at`` when it started on or before it and has not ended:
    ``start <= at`` and (``end`` is NULL or ``end > at``). A spell ending on ``at`` is over.
    """
    at_c = F.lit(at) if isinstance(at, _dt.date) else col_of(at)
    return (col_of(start) <= at_c) & (col_of(end).isNull() | (col_of(end) > at_c))


def in_half_open(c: str | Column, lo: _dt.date, hi: _dt.date) -> Column:
    """``lo <= c < hi``."""
    c = col_of(c)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def months_gap(later: str | Column, earlier: str | Column) -> Column:
    """Months from ``earlier`` to ``later``: 12 x years + months + days / 31, the day
    term left out when both days of month match or both are month ends; then rounded
    half away from zero to an int. NULL when either side is NULL.
    """
    return F.round(F.months_between(col_of(later), col_of(earlier), True), 0).cast("int")


def age_years(at: str | Column, born: str | Column) -> Column:
    """Age at ``at`` in years: day difference over :data:`DAYS_PER_YEAR`."""
    return F.datediff(col_of(at), col_of(born)) / F.lit(DAYS_PER_YEAR)
