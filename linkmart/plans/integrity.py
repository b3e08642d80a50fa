"""Catalogue integrity: key and reference checks over all tables, and deletes that
follow the catalogue's referential actions (cascade, set NULL, restrict).

Deletes read their inputs once, derive every new table from that snapshot and
publish them under a new output folder; the inputs are never modified.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.operators.constraints import (
    check_primary_key,
    check_references,
    delete_blockers,
    delete_cascade,
    delete_set_null,
)
from linkmart.session import run_dir
from linkmart.sources.tables import publish_table, read_published, read_table

# Tables whose first column is their key.
PRIMARY_KEYS = [
    ("albums", "pair"),
    ("performers", "name"),
    ("musicians", "passport"),
    ("fans", "e_mail"),
    ("tracks", "track_id"),
    ("managers", "mobile"),
]

# Catalogue references: (child table, child columns, parent table, parent columns).
FOREIGN_KEYS = [
    ("tracks", ["pair"], "albums", ["pair"]),
    ("albums", ["manager"], "managers", ["mobile"]),
    ("tours", ["manager"], "managers", ["mobile"]),
    ("concerts", ["manager"], "managers", ["mobile"]),
    ("albums", ["performer"], "performers", ["name"]),
    ("concerts", ["performer"], "performers", ["name"]),
    ("tours", ["performer"], "performers", ["name"]),
    ("involvement", ["band"], "performers", ["name"]),
    ("involvement", ["musician"], "musicians", ["passport"]),
    ("attendances", ["client"], "fans", ["e_mail"]),
    ("attendances", ["performer"], "performers", ["name"]),
    ("attendances", ["performer", "event_date"], "concerts", ["performer", "event_date"]),
]

# Delete conditions of the three referential-action jobs.
CASCADE_PUBLISHER = "Wavecrest"
SET_NULL_SURNAME = "Toledo"
RESTRICT_BORN_BEFORE = dt.date(1945, 1, 1)


def fk_rule_name(child: str, child_cols: list[str], parent: str, parent_cols: list[str]) -> str:
    if len(child_cols) == 1:
        return f"{child}.{child_cols[0]}->{parent}.{parent_cols[0]}"
    return f"{child}.({','.join(child_cols)})->{parent}"


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, n_rows) for NULL or repeated keys of every keyed table."""
    return reduce(DataFrame.unionByName, [check_primary_key(tables[t], t, c) for t, c in PRIMARY_KEYS])


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, value, n_rows) for child values without an exactly equal parent value."""
    return check_references([(tables[c], cc, tables[p], pc, fk_rule_name(c, cc, p, pc)) for c, cc, p, pc in FOREIGN_KEYS])


def delete_albums_cascade(
    spark: SparkSession, albums: DataFrame, tracks: DataFrame, out_root: str, publisher: str = CASCADE_PUBLISHER
) -> DataFrame:
    """Delete albums of ``publisher`` and their tracks; publish the new albums and
    tracks tables and return the new tracks table."""
    new_albums, new_tracks = delete_cascade(albums, tracks, "pair", "pair", F.col("publisher") == publisher)
    publish_table(new_albums, out_root, "albums")
    publish_table(new_tracks, out_root, "tracks")
    return read_published(spark, out_root, "tracks")


def delete_managers_set_null(
    spark: SparkSession,
    managers: DataFrame,
    albums: DataFrame,
    tours: DataFrame,
    concerts: DataFrame,
    out_root: str,
    surname: str = SET_NULL_SURNAME,
) -> DataFrame:
    """Delete managers with ``surname``, clear album, tour and concert references to
    them, publish the four new tables and return the new albums table."""
    pred = F.col("surname") == surname
    new_managers, new_albums = delete_set_null(managers, albums, "mobile", "manager", pred)
    _, new_tours = delete_set_null(managers, tours, "mobile", "manager", pred)
    _, new_concerts = delete_set_null(managers, concerts, "mobile", "manager", pred)
    for name, df in [("managers", new_managers), ("albums", new_albums), ("tours", new_tours), ("concerts", new_concerts)]:
        publish_table(df, out_root, name)
    return read_published(spark, out_root, "albums")


def delete_musicians_restrict(
    spark: SparkSession,
    musicians: DataFrame,
    involvement: DataFrame,
    out_root: str,
    born_before: dt.date = RESTRICT_BORN_BEFORE,
) -> DataFrame:
    """Delete musicians born before ``born_before`` unless a membership refers to one
    of them. Returns the blockers (passport, spells); when there are none the new
    musicians table is published, otherwise nothing is written."""
    pred = F.col("birthdate") < F.lit(born_before)
    blockers = delete_blockers(musicians, involvement, "passport", "musician", pred, "spells")
    published = publish_table(blockers, out_root, "delete_blockers")
    blockers = spark.read.parquet(published)
    if blockers.isEmpty():
        publish_table(musicians.filter(~F.coalesce(pred, F.lit(False))), out_root, "musicians")
    return blockers


def _tables(spark, root, names):
    return {n: read_table(spark, root, n) for n in names}


def run_check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return check_primary_keys(_tables(spark, root, [t for t, _ in PRIMARY_KEYS]))


def run_check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({c for c, *_ in FOREIGN_KEYS} | {p for _, _, p, _ in FOREIGN_KEYS})
    return check_foreign_keys(_tables(spark, root, names))


def run_delete_albums_cascade(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["albums", "tracks"])
    return delete_albums_cascade(spark, t["albums"], t["tracks"], run_dir(spark, "delete_albums_cascade"))


def run_delete_managers_set_null(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["managers", "albums", "tours", "concerts"])
    return delete_managers_set_null(
        spark, t["managers"], t["albums"], t["tours"], t["concerts"], run_dir(spark, "delete_managers_set_null")
    )


def run_delete_musicians_restrict(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["musicians", "involvement"])
    return delete_musicians_restrict(spark, t["musicians"], t["involvement"], run_dir(spark, "delete_musicians_restrict"))


# Reference SQL (DuckDB) for the checks and deletes.
CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS n_rows FROM {t} "
    f"GROUP BY {c} HAVING count(*) > 1 OR {c} IS NULL"
    for t, c in PRIMARY_KEYS
)


def _fk_sql(child: str, cc: list[str], parent: str, pc: list[str]) -> str:
    rule = fk_rule_name(child, cc, parent, pc)
    present = " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) <> ''" for c in cc)
    match = " AND ".join(f"p.{p} = x.{c}" for c, p in zip(cc, pc))
    value = " || '|' || ".join(f"CAST(x.{c} AS VARCHAR)" for c in cc)
    return (
        f"SELECT '{rule}' AS rule, {value} AS value, count(*) AS n_rows FROM {child} x "
        f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match}) GROUP BY {value}"
    )


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)

DELETE_ALBUMS_CASCADE_SQL = """
SELECT * FROM tracks t WHERE NOT EXISTS (SELECT 1 FROM albums a WHERE a.publisher = 'Wavecrest' AND a.pair = t.pair)
"""

DELETE_MANAGERS_SET_NULL_SQL = """
SELECT pair, performer, format, title, rel_date, publisher,
  CASE WHEN manager IN (SELECT mobile FROM managers WHERE surname = 'Toledo') THEN NULL ELSE manager END AS manager
FROM albums
"""

DELETE_MUSICIANS_RESTRICT_SQL = """
SELECT m.passport, count(*) AS spells FROM (SELECT DISTINCT passport FROM musicians WHERE birthdate < DATE '1945-01-01') m
JOIN involvement i ON i.musician = m.passport GROUP BY m.passport
"""
