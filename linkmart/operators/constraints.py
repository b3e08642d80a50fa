"""Table-wide constraint checks and referential deletes.

Checks return violations as rows instead of rejecting writes: every check is one
aggregation (partial, map-side) followed where needed by an anti-join against the
parent keys. Deletes never modify their inputs; they return the new tables, which a
job writes to new locations from the same snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    return c.cast("string")


def broken_rules(
    df: DataFrame,
    not_null: list[str],
    lengths: dict[str, int],
    precision: dict[str, tuple[int, int]],
    checks: dict[str, Column],
) -> Column:
    """Names of the row rules that a row of ``df`` breaks, all found in one scan: mandatory
    columns (empty text counts as missing), text lengths, numbers that do not fit
    DECIMAL(p, s), and named conditions that are FALSE (NULL passes)."""
    types = dict(df.dtypes)
    missing = {c: F.col(c).isNull() | (F.col(c) == "") if types[c] == "string" else F.col(c).isNull() for c in not_null}
    rules = [(f"not_null:{c}", bad) for c, bad in missing.items()]
    rules += [(f"length:{c}", F.length(c) > n) for c, n in lengths.items()]
    rules += [
        (f"precision:{c}", F.col(c).isNotNull() & F.expr(f"try_cast(`{c}` AS DECIMAL({p},{s}))").isNull())
        for c, (p, s) in precision.items()
    ]
    rules += [(f"check:{name}", ~ok) for name, ok in checks.items()]
    return F.filter(F.array(*[F.when(bad, F.lit(rule)) for rule, bad in rules]), lambda rule: rule.isNotNull())


def duplicate_keys(df: DataFrame, cols: list[str], include_null: bool = True) -> DataFrame:
    """Key values held by two or more rows (identical rows included), and NULL keys,
    with their row counts ``n_rows``. Key columns are kept as they are."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    cond = F.col("n_rows") > 1
    if include_null:
        cond = cond | any_null
    else:
        cond = cond & ~any_null
    return counts.filter(cond)


def check_primary_key(df: DataFrame, table: str, col: str) -> DataFrame:
    """(table_name, key_value, n_rows) for NULL keys and keys held by several rows."""
    return duplicate_keys(df, [col]).select(
        F.lit(table).alias("table_name"), as_text(F.col(col)).alias("key_value"), "n_rows"
    )


def check_unique(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Alternate key: values held by several rows, all-NULL keys ignored."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
    return counts.filter((F.col("n_rows") > 1) & ~all_null).select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *[as_text(F.col(c)) for c in cols]).alias("key_value"),
        "n_rows",
    )


def check_references(references: list[tuple[DataFrame, list[str], DataFrame, list[str], str]]) -> DataFrame:
    """(rule, value, n_rows) per child value (none NULL or empty) with no parent row of exactly equal
    values, for every (child, its columns, parent, its columns, rule); composite values are joined with '|'.

    The values of all children and parents are counted in one aggregation, so that all references
    share its tasks and no table of keys is sorted or joined."""
    values = []
    for child, child_cols, parent, parent_cols, rule in references:
        types = dict(child.dtypes)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ((F.col(c) != "") if types[c] == "string" else F.lit(True)) for c in child_cols])
        children = child.filter(present).select(*child_cols, F.lit(True).alias("__child"))
        both = children.union(parent.select(*parent_cols, F.lit(False))).toDF(*[f"__{i}" for i in range(len(child_cols))], "__child")
        value = F.array(*[as_text(F.col(f"__{i}")) for i in range(len(child_cols))])
        values.append(both.select(F.lit(rule).alias("rule"), value.alias("value"), "__child"))
    counts = reduce(DataFrame.union, values).groupBy("rule", "value").agg(
        F.count_if("__child").alias("n_rows"), F.count_if(~F.col("__child")).alias("__parents")
    )
    return counts.where("n_rows > 0 AND __parents = 0").select("rule", F.array_join("value", "|").alias("value"), "n_rows")


def holds(predicate: Column) -> Column:
    """A delete predicate that is NULL deletes nothing."""
    return F.coalesce(predicate, F.lit(False))


def delete_cascade(
    parent: DataFrame, child: DataFrame, parent_key: str, child_key: str, predicate: Column
) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows matching ``predicate`` and every child row referring to them.
    Returns (new_parent, new_child)."""
    deleted = parent.filter(holds(predicate)).select(F.col(parent_key).alias(child_key)).distinct()
    kept = child.join(deleted, child_key, "left_anti").select(*child.columns)
    return parent.filter(~holds(predicate)), kept


def clear_references(child: DataFrame, child_key: str, deleted: DataFrame) -> DataFrame:
    """``child`` with NULL for every reference to a key of the one-column table ``deleted``. Rows without
    a reference, often most of them, stay out of the join."""
    gone = deleted.select(F.col(deleted.columns[0]).alias("__deleted_key")).distinct().withColumn("__hit", F.lit(True))
    referring = child.filter(F.col(child_key).isNotNull())
    joined = referring.join(gone, F.col(child_key) == F.col("__deleted_key"), "left")
    cleared = joined.select(
        *[F.when(F.col("__hit"), F.lit(None).cast(t)).otherwise(F.col(c)).alias(c) if c == child_key else F.col(c)
          for c, t in child.dtypes]
    )
    return cleared.union(child.filter(F.col(child_key).isNull()))


def delete_set_null(
    parent: DataFrame, child: DataFrame, parent_key: str, child_key: str, predicate: Column
) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows matching ``predicate`` and set child references to them to
    NULL, one hop only. Returns (new_parent, new_child) with the child's columns."""
    deleted = parent.filter(holds(predicate)).select(parent_key)
    return parent.filter(~holds(predicate)), clear_references(child, child_key, deleted)


def delete_blockers(
    parent: DataFrame, child: DataFrame, parent_key: str, child_key: str, predicate: Column, count_as: str
) -> DataFrame:
    """Parent rows to be deleted that some child row still refers to: (key, count)."""
    refs = child.groupBy(F.col(child_key).alias(parent_key)).agg(F.count(F.lit(1)).alias(count_as))
    doomed = parent.filter(holds(predicate)).select(parent_key).distinct()
    return doomed.join(refs, parent_key, "inner")


@dataclass(frozen=True)
class Reference:
    """``child.column`` refers to ``parent.key``; ``on_delete`` is "cascade", "set null" or "restrict"."""

    child: str
    column: str
    parent: str
    key: str
    on_delete: str


def _cascade_order(references: list[Reference], table: str) -> Iterator[str]:
    """``table`` and all tables that a delete reaches from it, parents first."""
    edges = {(r.parent, r.child) for r in references if r.on_delete == "cascade"}
    reached = {table}
    while new := {c for p, c in edges if p in reached} - reached:
        reached |= new
    while reached:
        ready = sorted(t for t in reached if not any(c == t and p in reached for p, c in edges))
        if not ready:
            raise ValueError(f"cascading references form a ring: {sorted(reached)}")
        yield from ready
        reached -= set(ready)


def delete_rows(
    tables: dict[str, DataFrame], references: list[Reference], table: str, key: str, condition: Column, whole: bool = False
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the rows of ``table`` for which ``condition`` holds, under the rules of all ``references``.

    Restricting references are tested first, also those to rows that the delete would reach by a
    cascade. A request they forbid is refused: its row stays, with all that depends on it. The others
    are carried out: rows that refer to them by a cascade go, level by level, and references that are
    to be cleared become NULL. With ``whole``, one refusal refuses everything and no table changes.

    Returns the new tables and the requests: ``key`` (unique in ``table``) and whether it was ``refused``.
    The inputs stay as they are. Rows without a key can't be referred to and are deleted.
    """
    order = list(_cascade_order(references, table))
    keys = {t: sorted({r.key for r in references if r.parent == t} | ({key} if t == table else set())) for t in order}
    requested = tables[table].filter(holds(condition))
    # Per table: the keys of the rows that the delete reaches, with the request that reaches them.
    reached = {table: requested.select(F.col(key).alias("__request"), *keys[table])}

    def referring(ref: Reference, gone: DataFrame) -> DataFrame:
        gone = gone.select("__request", F.col(ref.key).alias("__gone")).distinct()
        return tables[ref.child].join(gone, F.col(ref.column) == F.col("__gone"))

    for parent in order:
        for ref in references:
            if ref.parent == parent and ref.on_delete == "cascade":
                found = referring(ref, reached[parent]).select("__request", *keys[ref.child]).distinct()
                reached[ref.child] = reached[ref.child].union(found) if ref.child in reached else found
    blocked = [
        reached[r.parent].join(tables[r.child].select(F.col(r.column).alias(r.key)).distinct(), r.key, "left_semi")
        for r in references
        if r.on_delete == "restrict" and r.parent in reached
    ]
    refused = reduce(DataFrame.union, [b.select("__request") for b in blocked], requested.select(key).limit(0)).distinct()
    refused = refused.toDF("__request")
    mark = refused.withColumn("__refused", F.lit(True))
    requests = requested.select(F.col(key).alias("__request")).distinct().join(mark, "__request", "left").select(
        F.col("__request").alias(key), F.coalesce("__refused", F.lit(False)).alias("refused")
    )
    if whole and not refused.isEmpty():
        return dict(tables), requests

    new = dict(tables)
    stay = requested.join(refused.toDF(key), key, "left_semi").select(*requested.columns)
    new[table] = tables[table].filter(~holds(condition)).union(stay)
    deleted = {t: rows.join(refused, "__request", "left_anti") for t, rows in reached.items()}
    for ref in references:
        if ref.parent in deleted and ref.on_delete == "cascade":
            gone = deleted[ref.parent].select(F.col(ref.key).alias(ref.column)).distinct()
            new[ref.child] = new[ref.child].join(gone, ref.column, "left_anti").select(*tables[ref.child].columns)
    for ref in references:
        if ref.parent in deleted and ref.on_delete == "set null":
            new[ref.child] = clear_references(new[ref.child], ref.column, deleted[ref.parent].select(ref.key))
    return new, requests
