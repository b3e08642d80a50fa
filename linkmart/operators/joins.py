"""Join operators that Spark has no single built-in for.

Interval joins are equi-joins on the given keys plus a calendar-year bucket: each
interval is copied into the years it covers and each pair (or point) is emitted from
exactly one bucket. So a hot key is spread over its years and only intervals alive
in the same year are ever compared, instead of every pair within the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _year_cap(df: DataFrame, col: str) -> int:
    """The largest calendar year of ``col`` (one scalar), bounding open-ended intervals."""
    value = df.agg(F.max(F.year(col))).first()[0]
    return int(value) if value is not None else 1


def point_in_interval(
    points: DataFrame,
    spans: DataFrame,
    point_keys: list[str],
    span_keys: list[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Pairs of a point row and a span row with equal keys where the span is active at
    the point: ``start <= at`` and (``end`` is NULL or ``end > at``).

    Spans are copied into each calendar year from ``start`` to ``end`` (open ends up to
    the points' last year) and points are matched within their own year.
    """
    cap = _year_cap(points, at)
    spans_b = (
        spans.filter(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
        .withColumn(
            "__bucket",
            F.explode(
                F.sequence(
                    F.year(start),
                    F.greatest(F.year(start), F.least(F.coalesce(F.year(end), F.lit(cap)), F.lit(cap))),
                )
            ),
        )
    )
    points_b = points.withColumn("__bucket", F.year(at))
    cond = [points_b[p] == spans_b[s] for p, s in zip(point_keys, span_keys)]
    cond.append(points_b["__bucket"] == spans_b["__bucket"])
    cond.append(spans_b[start] <= points_b[at])
    cond.append(spans_b[end].isNull() | (spans_b[end] > points_b[at]))
    joined = points_b.join(spans_b, cond, "inner")
    return joined.drop(points_b["__bucket"]).drop(spans_b["__bucket"])


def interval_overlap_pairs(
    spells: DataFrame,
    keys: list[str],
    order_col: str,
    start: str,
    end: str,
    cols: list[str],
) -> DataFrame:
    """Pairs (a, b) of rows with equal ``keys``, ``a.order_col < b.order_col`` and
    overlapping closed intervals: (a.end NULL or b.start <= a.end) and
    (b.end NULL or a.start <= b.end). Touching ends overlap; NULL ends are open.

    Output columns: ``keys``, then ``cols`` of a suffixed ``_a`` and of b suffixed ``_b``.
    Each interval is copied into the years between the smaller and larger of its two
    dates, but not past the last start year; a pair is emitted only from the
    year of the later start, which both intervals cover when they overlap.
    """
    cap = _year_cap(spells, start)
    lo = F.least(F.col(start), F.coalesce(F.col(end), F.col(start)))
    hi_year = F.greatest(F.year(start), F.least(F.lit(cap), F.coalesce(F.year(end), F.lit(cap))))
    base = spells.withColumn("__bucket", F.explode(F.sequence(F.year(lo), hi_year)))
    side_cols = sorted(set(cols) | {order_col, start, end})
    a = base.select(*keys, "__bucket", *[F.col(c).alias(f"{c}_a") for c in side_cols])
    b = base.select(*keys, "__bucket", *[F.col(c).alias(f"{c}_b") for c in side_cols])
    cond = (
        (F.col(f"{order_col}_a") < F.col(f"{order_col}_b"))
        & (F.col(f"{end}_a").isNull() | (F.col(f"{start}_b") <= F.col(f"{end}_a")))
        & (F.col(f"{end}_b").isNull() | (F.col(f"{start}_a") <= F.col(f"{end}_b")))
        & (F.col("__bucket") == F.year(F.greatest(F.col(f"{start}_a"), F.col(f"{start}_b"))))
    )
    pairs = a.join(b, keys + ["__bucket"], "inner").filter(cond)
    return pairs.select(*keys, *[f"{c}_a" for c in cols], *[f"{c}_b" for c in cols])


def join_any_key(
    left: DataFrame, right: DataFrame, left_key: str, candidates: list[str]
) -> DataFrame:
    """Join ``left`` to ``right`` where ``left_key`` equals any of the ``candidates``
    columns of ``right``; a right row matching through several candidates joins once.

    The OR condition becomes an equi-join on the exploded distinct candidate values, so
    it plans as a hash or sort-merge join rather than a nested loop.
    """
    exploded = right.withColumn(
        "__cand",
        F.explode(F.array_distinct(F.filter(F.array(*[F.col(c) for c in candidates]), lambda x: x.isNotNull()))),
    )
    return left.join(exploded, left[left_key] == exploded["__cand"], "inner").drop("__cand")


def lookup_first(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: list[str],
    order: list[str],
    right_key: str | None = None,
) -> DataFrame:
    """Copy ``columns`` from the first matching right row (by ``order``, ascending,
    NULLs last) into each left row; NULLs when nothing matches. Left row count is kept.

    ``right`` is reduced to one row per key with ``min_by`` over a sortable struct of
    the order columns (NULLs last via a flag per column), so a hot key costs a
    partial aggregate instead of a sort of all its rows.
    """
    rk = right_key or key
    sort_key = F.struct(
        *[x for c in order for x in (F.col(c).isNull().alias(f"__n_{c}"), F.col(c).alias(f"__v_{c}"))]
    )
    first = (
        right.filter(F.col(rk).isNotNull() & (F.col(rk) != ""))
        .groupBy(rk)
        .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), sort_key).alias("__first"))
        .select(F.col(rk).alias("__lk"), *[F.col(f"__first.{c}").alias(c) for c in columns])
    )
    return left.join(first, left[key] == first["__lk"], "left").drop("__lk")


def lookup_all(
    left: DataFrame,
    right: DataFrame,
    key: str,
    column: str,
    order: list[str],
    out: str,
    sep: str = "; ",
    right_key: str | None = None,
) -> DataFrame:
    """Join the distinct non-NULL ``column`` values of all matches with ``sep``, in the
    order each value is first seen (by ``order``, NULLs last); NULL when none.

    Values are first reduced to (key, value, first position), so the list per key holds
    distinct values only.
    """
    rk = right_key or key
    sort_key = F.struct(
        *[x for c in order for x in (F.col(c).isNull().alias(f"__n_{c}"), F.col(c).alias(f"__v_{c}"))]
    )
    firsts = (
        right.filter(F.col(rk).isNotNull() & (F.col(rk) != "") & F.col(column).isNotNull())
        .groupBy(rk, column)
        .agg(F.min(sort_key).alias("__pos"))
    )
    joined = (
        firsts.groupBy(rk)
        .agg(F.array_sort(F.collect_list(F.struct("__pos", F.col(column).alias("__val")))).alias("__vals"))
        .select(F.col(rk).alias("__lk"), F.array_join(F.col("__vals.__val"), sep).alias(out))
    )
    return left.join(joined, left[key] == joined["__lk"], "left").drop("__lk")


def running_count_by_day(df: DataFrame, key: str, day: str, out: str) -> DataFrame:
    """Add ``out``: rows of the same ``key`` dated on or before this row's ``day``.

    Counted per (key, day) first, so the running sum runs over at most one row per
    key and calendar day however many rows a key has, then joined back.
    """
    daily = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumn(out, F.sum("__n").over(w)).drop("__n")
    return df.join(daily, [key, day], "left")
