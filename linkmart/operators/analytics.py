"""Group-wide analytics expressed so that no single group has to fit in one task.

A hot key (one performer or publisher holding a large share of all rows) is the common
case in catalogue data. Counts per group are therefore computed as partial (map-side)
aggregates and joined back, instead of window functions that buffer a whole group in
one task; adaptive execution then picks a broadcast or a skew-split join from the
measured size of the aggregate. Window functions are used only over aggregates whose
size per partition key is bounded by the calendar (one row per key and day).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmart.functions.numeric import percent_of


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; the key columns appear once."""
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    return left.join(r, cond, how).drop(*renamed.values())


def attach_group_count(
    df: DataFrame, keys: str | list[str], name: str, counted: DataFrame | None = None
) -> DataFrame:
    """Add the number of rows sharing this row's ``keys`` (NULL is a group).

    ``counted`` may name a simpler plan with the same rows (say, the stored table that
    ``df`` extends by row-preserving joins), so the counts need not repeat those joins.
    """
    keys = _keys(keys)
    counts = (df if counted is None else counted).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return join_on_keys(df, counts, keys, "left")


def peer_counts(
    df: DataFrame, keys: str | list[str], incl: str, excl: str, counted: DataFrame | None = None
) -> DataFrame:
    """Partition size including this row (``incl``) and excluding it (``excl``);
    ``counted`` as in :func:`attach_group_count`."""
    out = attach_group_count(df, keys, incl, counted)
    return out.withColumn(excl, F.col(incl) - F.lit(1))


def previous_in_order(
    df: DataFrame, keys: str | list[str], date: str, tiebreak: str, out: str
) -> DataFrame:
    """Add ``out``: the ``date`` of the previous row of the same ``keys`` when rows are
    ordered by (``date``, ``tiebreak``); NULL for the first row. ``tiebreak`` must be
    unique within ``keys``; a NULL key is one group, as in a window partition.

    Only the first row of a day looks back to an earlier day; any other row's previous
    row is on the same day. So the window runs over one row per key and day (bounded by
    the calendar, however many rows a key has) and the result is joined back.
    """
    keys = _keys(keys)
    days = df.groupBy(*keys, date).agg(F.min(tiebreak).alias("__first_of_day"))
    w = Window.partitionBy(*keys).orderBy(date)
    days = days.withColumn("__prev_day", F.lag(date).over(w))
    joined = join_on_keys(df, days, keys + [date], "left")
    return joined.withColumn(
        out,
        F.when(F.col(tiebreak) == F.col("__first_of_day"), F.col("__prev_day")).otherwise(F.col(date)),
    ).drop("__first_of_day", "__prev_day")


def cumulative_count_asof(
    probes: DataFrame,
    events: DataFrame,
    keys: str | list[str],
    probe_at: str,
    event_at: str,
    out: str,
) -> DataFrame:
    """Add ``out`` to each probe row: the number of ``events`` rows with the same ``keys``
    dated on or before ``probe_at``; 0 when none, or when the probe date or key is NULL.
    Events with a NULL date never count.

    Written as a running sum over one row per key and day, instead of the correlated
    count (a nested-loop join): events and probe dates are reduced to (key, day)
    weights, summed cumulatively, and joined back to the probes.
    """
    keys = _keys(keys)
    ev = (
        events.filter(F.col(event_at).isNotNull())
        .select(*keys, F.col(event_at).alias("__d"), F.lit(1).cast("long").alias("__w"))
    )
    pr = probes.filter(F.col(probe_at).isNotNull()).select(
        *keys, F.col(probe_at).alias("__d"), F.lit(0).cast("long").alias("__w")
    )
    daily = ev.unionByName(pr).groupBy(*keys, "__d").agg(F.sum("__w").alias("__w"))
    w = Window.partitionBy(*keys).orderBy("__d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn(out, F.sum("__w").over(w)).select(*keys, F.col("__d").alias(probe_at), out)
    joined = probes.join(running, on=keys + [probe_at], how="left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("long")))


def two_sided_share(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows per (a, b) pair and the totals of each side: ``cnt``, ``total_a``, ``total_b``.

    Totals are re-aggregated from the pair counts, so the base table is scanned and
    shuffled once. Rows with a NULL ``a`` or ``b`` count towards the other side's total
    but form no pair.
    """
    pairs = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("cnt"))
    ta = pairs.groupBy(a).agg(F.sum("cnt").alias("total_a"))
    tb = pairs.groupBy(b).agg(F.sum("cnt").alias("total_b"))
    out = pairs.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    return out.join(ta, a, "inner").join(tb, b, "inner")


def partition_share(df: DataFrame, part: list[str], whole: list[str], n_part: str, n_whole: str, pct: str) -> DataFrame:
    """Sub-group size ``n_part`` (by ``part``), group size ``n_whole`` (by ``whole``) and
    ``pct`` = 100 x n_part / n_whole, exact to two decimals."""
    out = attach_group_count(df, whole, n_whole)
    out = attach_group_count(out, part, n_part, counted=df)
    return out.withColumn(pct, percent_of(n_part, n_whole))


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is at least the ``k``-th largest: the first ``k`` plus every row tied with the
    ``k``-th. Rows without a value are left out.

    Each task passes on its ``k`` largest values only; their ``k``-th is then a filter, so ties are
    never gathered in one task, however many there are."""
    largest = df.select(value).where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(k)
    return df.where(F.col(value) >= largest.agg(F.min(value)).scalar())


def keep_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the column's maximum (a one-row aggregate joined
    by equality)."""
    mx = df.agg(F.max(col).alias("__max"))
    return df.join(F.broadcast(mx), df[col] == mx["__max"], "inner").drop("__max")


def single_valued_groups(df: DataFrame, key: str, col: str, value: str, n: str) -> DataFrame:
    """Groups of ``key`` whose ``col`` takes exactly one non-NULL value: that ``value`` and
    the group's row count ``n``."""
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).alias(n), F.min(col).alias("__lo"), F.max(col).alias("__hi")
    )
    return g.filter(F.col("__lo") == F.col("__hi")).select(key, F.col("__lo").alias(value), n)


def paginate(df: DataFrame, order: list[Column], limit: int, offset: int = 0) -> DataFrame:
    """One page of ``df`` in a total ``order``: skip ``offset`` rows, return ``limit``."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(limit)
