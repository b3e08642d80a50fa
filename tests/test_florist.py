"""Florist checks find every planted violation and nothing else; chains match a walk."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from linkmart.plans.florist import (
    KEYS,
    RETIRED_SEASON,
    SOLD_UNTIL,
    build_catalogue,
    read_catalogue,
    retire,
    substitute_chains,
    validate_catalogue,
)
from linkmart.session import run_dir
from linkmart.sources.tables import published_path, read_published

FLORES = "nombre_flor string, nombre_cientifico string, coste_unitario decimal(4,2), temporada string, flor_sustituta string"
RAMOS = "referencia string, nombre_ramo string, disponible_desde date, disponible_hasta date, precio decimal(5,2)"
RACIMOS = "ramo string, flor string, unidades decimal(6,3)"


def test_planted_violations(spark):
    d = dt.date
    flores = spark.createDataFrame(
        [
            ("rosa", "Rosa gallica", Decimal("1.00"), "P", None),
            ("lirio", "Lilium", Decimal("-1.00"), "X", "lirio"),
            ("tulipan", "Tulipa", Decimal("0.50"), "V", "nada"),
            ("rosa", "Rosa canina", Decimal("1.00"), "P", None),
        ],
        FLORES,
    )
    ramos = spark.createDataFrame(
        [
            ("R1", "Primavera", d(2020, 1, 1), d(2020, 6, 1), Decimal("10.00")),
            ("R2", "Primavera", d(2020, 6, 1), d(2021, 1, 1), Decimal("2.00")),
            ("R3", "Vacio", d(2020, 1, 1), d(2020, 2, 1), Decimal("5.00")),
        ],
        RAMOS,
    )
    racimos = spark.createDataFrame(
        [("R1", "rosa", Decimal("2.000")), ("R2", "rosa", Decimal("2.000")), ("R2", "tulipan", Decimal("0.500")), ("R9", "rosa", Decimal("1.000"))],
        RACIMOS,
    )
    got = sorted(tuple(r) for r in validate_catalogue(flores, ramos, racimos).collect())
    assert got == sorted([
        ("flores", "primary_key", "rosa"),
        ("flores", "check:temporada", "lirio"),
        ("flores", "check:coste_unitario", "lirio"),
        ("flores", "check:no_self_substitute", "lirio"),
        ("flores", "flores.flor_sustituta->flores.nombre_flor", "nada"),
        ("ramos", "unique:nombre_ramo", "Primavera"),
        ("ramos", "check:fechas", "R2"),
        ("ramos", "price_exceeds_cost", "R2"),
        ("ramos", "has_flower", "R3"),
        ("racimos", "check:unidades", "R2|tulipan"),
        ("racimos", "racimos.ramo->ramos.referencia", "R9"),
    ])


def test_chains_match_a_walk(spark, sf01):
    flores = read_catalogue(spark, sf01)[0]
    pointers = {}
    for r in flores.collect():
        if r.nombre_flor is not None:
            known = [x for x in (pointers.get(r.nombre_flor), r.flor_sustituta) if x is not None]
            pointers[r.nombre_flor] = min(known, default=None)

    def walk(x):
        seen = [x]
        while True:
            s = pointers.get(seen[-1])
            if s is None or s not in pointers:
                return seen[-1], len(seen), False
            if s in seen:
                return seen[-1], len(seen), True
            seen.append(s)

    got = {r.nombre_flor: (r.end_flor, r.length, r.cycles) for r in substitute_chains(flores).collect()}
    assert got == {k: walk(k) for k in pointers}


def test_built_catalogue_keeps_the_rules_and_loses_no_row(spark, sf01):
    tables = read_catalogue(spark, sf01)
    out = run_dir(spark, "florist-test")
    runs = [sorted(map(tuple, build_catalogue(*tables, out).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]
    names = ["flores", "ramos", "racimos"]
    stored = {name: read_published(spark, out, name) for name in names}
    assert validate_catalogue(*stored.values()).isEmpty()
    rejected = Counter(r.table_name for r in read_published(spark, out, "rejects").collect())
    for name, table in zip(names, tables):
        assert stored[name].count() + rejected[name] == table.count()

    prices = {r.nombre_flor: r.coste_unitario for r in stored["flores"].collect()}
    costs = defaultdict(list)
    for r in stored["racimos"].collect():
        costs[r.ramo].append(r.unidades * prices[r.flor])
    assert {r[0]: r[3:] for r in runs[0]} == {
        r.referencia: (len(costs[r.referencia]), sum(costs[r.referencia]), r.precio - sum(costs[r.referencia]))
        for r in stored["ramos"].collect()
    }


def test_keys_with_a_missing_part_are_no_repeats(spark):
    units = Decimal("2.000")
    racimos = spark.createDataFrame([(None, "Rosa", units), ("Rosa", None, units), ("R", "a|b", units), ("R|a", "b", units)], RACIMOS)
    none = [spark.createDataFrame([], schema) for schema in (FLORES, RAMOS)]
    assert validate_catalogue(*none, racimos).where("rule = 'primary_key'").isEmpty()
    assert validate_catalogue(*none, racimos.union(racimos)).where("rule = 'primary_key'").count() == 2


def test_retirement_keeps_flowers_in_use(spark, sf01):
    out = run_dir(spark, "retirement-test")
    build_catalogue(*read_catalogue(spark, sf01), out)
    old = {name: read_published(spark, out, name) for name in KEYS}
    got = {r.nombre_flor: tuple(r)[1:] for r in retire(old, out).collect()}
    flores, ramos, racimos = ([r.asDict() for r in old[name].collect()] for name in KEYS)
    gone = {r["referencia"] for r in ramos if r["disponible_hasta"] < SOLD_UNTIL}
    used = Counter(r["flor"] for r in racimos if r["ramo"] not in gone)
    asked = {r["nombre_flor"] for r in flores if r["temporada"] == RETIRED_SEASON}
    deleted = {f for f in asked if not used[f]}
    cleared = Counter(r["flor_sustituta"] for r in flores if r["nombre_flor"] not in deleted)
    assert got == {f: (f in deleted, used[f], cleared[f] if f in deleted else 0) for f in asked}
    assert deleted and asked - deleted
    new = {name: spark.read.parquet(f"{published_path(spark, out, 'catalogue')}/{name}") for name in KEYS}
    assert {r.nombre_flor: r.flor_sustituta for r in new["flores"].collect()} == {
        r["nombre_flor"]: None if r["flor_sustituta"] in deleted else r["flor_sustituta"]
        for r in flores if r["nombre_flor"] not in deleted
    }
    assert new["ramos"].count() == len(ramos) - len(gone) and new["racimos"].count() == sum(used.values())
