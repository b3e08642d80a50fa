"""Florist catalogue: every declared rule checked table-wide, a build of the constrained
tables, and substitute chains.

Tables: ``flores`` (flowers, keyed by name, with an optional substitute flower),
``ramos`` (bouquets, keyed by reference, unique name, priced, available in a date
range) and ``racimos`` (composition: units of a flower in a bouquet). They arrive in one
extract, whose column ``tabla`` names the table of a row.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.functions.text import strip_trailing_blanks
from linkmart.operators.constraints import (
    Reference,
    broken_rules,
    check_references,
    check_unique,
    delete_rows,
    duplicate_keys,
)
from linkmart.session import job_dir, run_dir, shared_dir
from linkmart.sources.tables import publish_table, publish_tables, publish_together, read_published, read_table

# Declared columns, lengths, numeric precision and the season codes of the catalogue.
FLOWER_NOT_NULL = ["nombre_flor", "nombre_cientifico", "coste_unitario", "temporada"]
BOUQUET_NOT_NULL = ["referencia", "nombre_ramo", "disponible_desde", "disponible_hasta", "precio"]
COMPOSITION_NOT_NULL = ["ramo", "flor", "unidades"]
FLOWER_LENGTHS = {"nombre_flor": 20, "nombre_cientifico": 30, "temporada": 1, "flor_sustituta": 20}
BOUQUET_LENGTHS = {"referencia": 12, "nombre_ramo": 40}
COMPOSITION_LENGTHS = {"ramo": 12, "flor": 20}
FLOWER_PRECISION = {"coste_unitario": (4, 2)}
BOUQUET_PRECISION = {"precio": (5, 2)}
COMPOSITION_PRECISION = {"unidades": (6, 3)}
SEASONS = ["P", "V", "O", "I"]
# What a delete does to the rows that refer to the deleted one.
REFERENCES = [
    Reference("racimos", "ramo", "ramos", "referencia", "cascade"),
    Reference("racimos", "flor", "flores", "nombre_flor", "restrict"),
    Reference("flores", "flor_sustituta", "flores", "nombre_flor", "set null"),
]
# Bouquets whose sale ended before this day are retired, and so are the flowers of this season.
SOLD_UNTIL, RETIRED_SEASON = dt.date(2025, 1, 1), "I"


FLOWER_COLUMNS = [*FLOWER_NOT_NULL, "flor_sustituta"]
KEYS = {"flores": ["nombre_flor"], "ramos": ["referencia"], "racimos": ["ramo", "flor"]}


def split_extract(extract: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``flores``, ``ramos`` and ``racimos`` of the extract; fixed-width codes lose their
    trailing blanks."""
    rows = extract.withColumns({c: strip_trailing_blanks(c) for c in ("referencia", "ramo")})
    columns = {"flores": FLOWER_COLUMNS, "ramos": BOUQUET_NOT_NULL, "racimos": COMPOSITION_NOT_NULL}
    return tuple(rows.filter(F.col("tabla") == name).select(*cols) for name, cols in columns.items())


def _key(table: str) -> Column:
    """The key of a row of ``table`` as one text, for reports."""
    cols = KEYS[table]
    return (F.concat_ws("|", *cols) if len(cols) > 1 else F.col(cols[0])).alias("key")


def with_broken_rules(flores: DataFrame, ramos: DataFrame, racimos: DataFrame) -> dict[str, DataFrame]:
    """The three tables with each row's ``key`` and the row ``rules`` that it breaks."""
    dates = (F.col("disponible_desde") < F.col("disponible_hasta")) & (
        F.year("disponible_desde") == F.year("disponible_hasta")
    )
    flower_checks = {
        "temporada": F.col("temporada").isin(SEASONS),
        "coste_unitario": F.col("coste_unitario") >= 0,
        "no_self_substitute": F.col("flor_sustituta") != F.col("nombre_flor"),
    }
    rules = {
        "flores": (flores, FLOWER_NOT_NULL, FLOWER_LENGTHS, FLOWER_PRECISION, flower_checks),
        "ramos": (ramos, BOUQUET_NOT_NULL, BOUQUET_LENGTHS, BOUQUET_PRECISION, {"precio": F.col("precio") >= 0, "fechas": dates}),
        "racimos": (racimos, COMPOSITION_NOT_NULL, COMPOSITION_LENGTHS, COMPOSITION_PRECISION, {"unidades": F.col("unidades") >= 1}),
    }
    return {name: r[0].withColumns({"key": _key(name), "rules": broken_rules(*r)}) for name, r in rules.items()}


def _key_rows(df: DataFrame, rule: str) -> DataFrame:
    return df.select("table_name", F.lit(rule).alias("rule"), F.col("key_value").alias("key"))


def validate_catalogue(flores: DataFrame, ramos: DataFrame, racimos: DataFrame) -> DataFrame:
    """(table_name, rule, key) for every violation: missing and over-long values,
    numbers outside their precision, repeated keys, repeated bouquet names, row checks,
    broken references, and the price and composition rules."""
    checked = with_broken_rules(flores, ramos, racimos)
    parts = [df.select(F.lit(name).alias("table_name"), F.explode("rules").alias("rule"), "key") for name, df in checked.items()]
    parts += [
        duplicate_keys(df, KEYS[name], include_null=len(KEYS[name]) == 1).select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), _key(name))
        for name, df in checked.items()
    ]
    parts += [_key_rows(check_unique(ramos, "ramos", ["nombre_ramo"]), "unique:nombre_ramo")]
    references = check_references([
        (flores, ["flor_sustituta"], flores, ["nombre_flor"], "flores.flor_sustituta->flores.nombre_flor"),
        (racimos, ["ramo"], ramos, ["referencia"], "racimos.ramo->ramos.referencia"),
        (racimos, ["flor"], flores, ["nombre_flor"], "racimos.flor->flores.nombre_flor"),
    ])
    parts += [references.select(F.substring_index("rule", ".", 1).alias("table_name"), "rule", F.col("value").alias("key"))]
    parts += [price_rules(flores, ramos, racimos)]
    return reduce(DataFrame.unionByName, parts)


def price_rules(flores: DataFrame, ramos: DataFrame, racimos: DataFrame) -> DataFrame:
    """Bouquets whose price does not exceed the cost of their flowers (sum of unit cost
    x units), and bouquets without any flower."""
    cost = (
        racimos.join(
            flores.groupBy("nombre_flor").agg(F.max("coste_unitario").alias("coste")).withColumnRenamed("nombre_flor", "flor"),
            "flor",
            "inner",
        )
        .groupBy("ramo")
        .agg(F.sum(F.col("coste") * F.col("unidades")).alias("total"))
    )
    priced = ramos.join(cost, ramos["referencia"] == cost["ramo"], "inner")
    too_cheap = priced.filter(F.col("precio") <= F.col("total")).select(
        F.lit("ramos").alias("table_name"), F.lit("price_exceeds_cost").alias("rule"), F.col("referencia").alias("key")
    )
    empty = ramos.join(racimos.select(F.col("ramo").alias("referencia")), "referencia", "left_anti").select(
        F.lit("ramos").alias("table_name"), F.lit("has_flower").alias("rule"), F.col("referencia").alias("key")
    )
    return too_cheap.unionByName(empty)


def _accepted(df: DataFrame, unique: list[list[str]]) -> tuple[DataFrame, DataFrame]:
    """Rows that break no row rule and share none of the ``unique`` keys, and the others with
    their rules. Keys are counted over all rows."""
    for cols in unique:
        shared = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").drop("__n")
        rule = F.lit("repeated:" + "|".join(cols))
        df = df.join(shared.withColumn("__shared", F.lit(True)), cols, "left").withColumn(
            "rules", F.when(F.col("__shared"), F.array_append("rules", rule)).otherwise(F.col("rules"))
        ).drop("__shared")
    return df.filter(F.size("rules") == 0), df.filter(F.size("rules") > 0)


def build_catalogue(flores: DataFrame, ramos: DataFrame, racimos: DataFrame, out_root: str) -> DataFrame:
    """Publish the three tables without the rows that break a rule, and ``rejects``
    (``table_name, key, rules``), replacing those of earlier runs.

    Substitutes that were rejected become NULL. Compositions go with their flower or bouquet,
    and bouquets that have no flower or cost as much as their price go with their compositions.
    Returns the bouquets left, with ``n_flores``, ``coste`` and ``margen``.
    """
    spark = flores.sparkSession
    checked = with_broken_rules(flores, ramos, racimos)
    flowers, bad_flowers = _accepted(checked["flores"], [["nombre_flor"]])
    bouquets, bad_bouquets = _accepted(checked["ramos"], [["referencia"], ["nombre_ramo"]])
    parts, bad_parts = _accepted(checked["racimos"], [["ramo", "flor"]])

    known = flowers.select(F.col("nombre_flor").alias("flor_sustituta"), F.col("nombre_flor").alias("__known"))
    flowers = flowers.join(known, "flor_sustituta", "left").withColumn("flor_sustituta", F.col("__known"))
    costs = flowers.select(F.col("nombre_flor").alias("flor"), "coste_unitario")
    parts = parts.join(costs, "flor", "left").join(
        bouquets.select(F.col("referencia").alias("ramo"), F.lit(True).alias("__sold")), "ramo", "left"
    )
    whole = F.col("coste_unitario").isNotNull() & F.col("__sold").isNotNull()
    orphans = parts.filter(~whole).withColumn("rules", F.array(F.lit("foreign_key")))
    parts = parts.filter(whole)
    cost = (F.col("unidades").cast("decimal(6,3)") * F.col("coste_unitario").cast("decimal(4,2)"))
    totals = parts.groupBy(F.col("ramo").alias("referencia")).agg(
        F.count(F.lit(1)).alias("n_flores"), F.sum(cost).cast("decimal(18,5)").alias("coste")
    )
    priced = bouquets.join(totals, "referencia", "left").withColumn(
        "margen", (F.col("precio") - F.col("coste")).cast("decimal(18,5)")
    )
    sold = priced.filter("margen > 0")
    unsold = priced.filter("margen is null or margen <= 0").withColumn(
        "rules", F.array(F.when(F.col("coste").isNull(), "has_flower").otherwise("price_exceeds_cost"))
    )
    publish_table(
        sold.select("referencia", "nombre_ramo", "disponible_desde", "disponible_hasta",
                    F.col("precio").cast("decimal(5,2)").alias("precio"), "n_flores", "coste", "margen"),
        out_root, "ramos",
    )
    stored = read_published(spark, out_root, "ramos")
    references = stored.select(F.col("referencia").alias("ramo"))
    dropped = parts.join(references, "ramo", "left_anti").withColumn("rules", F.array(F.lit("bouquet_rejected")))
    rejected = {"flores": [bad_flowers], "ramos": [bad_bouquets, unsold], "racimos": [bad_parts, orphans, dropped]}
    rejects = [df.select(F.lit(name).alias("table_name"), "key", "rules") for name, dfs in rejected.items() for df in dfs]
    publish_tables(
        {
            "flores": flowers.select(*FLOWER_COLUMNS),
            "racimos": parts.join(references, "ramo", "left_semi").select(*COMPOSITION_NOT_NULL),
            "rejects": reduce(DataFrame.unionByName, rejects),
        },
        out_root,
    )
    return stored.select("referencia", "nombre_ramo", "precio", "n_flores", "coste", "margen")


def retire(catalogue: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Take bouquets off the catalogue whose sale ended before ``SOLD_UNTIL``, with their compositions,
    then the flowers of season ``RETIRED_SEASON``, and publish the three new tables together.

    A flower that a remaining bouquet uses is refused and stays. Substitutes that went are cleared.
    Returns per requested flower whether it was ``deleted``, the compositions that still name it
    (``n_ramos``) and the substitutes cleared for it (``n_cleared``).
    """
    spark = catalogue["flores"].sparkSession
    current, _ = delete_rows(catalogue, REFERENCES, "ramos", "referencia", F.col("disponible_hasta") < SOLD_UNTIL)
    retired, requests = delete_rows(current, REFERENCES, "flores", "nombre_flor", F.col("temporada") == RETIRED_SEASON)
    stored = publish_together(retired, out_root, "catalogue")
    names = stored["racimos"].groupBy(F.col("flor").alias("nombre_flor")).agg(F.count(F.lit(1)).alias("n_ramos"))
    left = stored["flores"].select("nombre_flor")
    cleared = (
        catalogue["flores"].join(left, "nombre_flor", "left_semi")
        .groupBy(F.col("flor_sustituta").alias("nombre_flor")).agg(F.count(F.lit(1)).alias("n_cleared"))
    )
    return (
        requests.join(names, "nombre_flor", "left")
        .join(cleared, "nombre_flor", "left")
        .select(
            "nombre_flor",
            (~F.col("refused")).alias("deleted"),
            F.coalesce("n_ramos", F.lit(0)).alias("n_ramos"),
            F.when(F.col("refused"), 0).otherwise(F.coalesce("n_cleared", F.lit(0))).alias("n_cleared"),
        )
    )


def read_catalogue(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return split_extract(read_table(spark, root, "florist"))


def run_validate_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return validate_catalogue(*read_catalogue(spark, root))


def run_substitute_chains(spark: SparkSession, root: str) -> DataFrame:
    return substitute_chains(read_catalogue(spark, root)[0])


def run_florist_retirement(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "florist_retirement")
    build_catalogue(*read_catalogue(spark, root), out)
    return retire({name: read_published(spark, out, name) for name in KEYS}, out)


def run_florist_catalogue_build(spark: SparkSession, root: str) -> DataFrame:
    return build_catalogue(*read_catalogue(spark, root), job_dir(spark, "florist_catalogue"))


def substitute_chains(flores: DataFrame) -> DataFrame:
    """Per flower: follow substitute pointers until a flower without one (or whose
    substitute is not a flower) or a repeat. Returns ``nombre_flor``, ``end_flor`` (the
    last distinct flower reached), ``length`` (distinct flowers on the walk, the start
    included) and ``cycles``.

    Pointer doubling over the substitute graph: each round follows every pointer twice
    as far, so at most ``ceil(log2(n)) + 1`` rounds of one join each settle every
    chain; no walk is ever done flower by flower. Each phase stops as soon as a round
    can change nothing more, so short chains take a few rounds. A repeated flower name
    keeps its smallest substitute.

    Stopping rules, all exact: the distance phase stops when the set of flowers that
    pointers reach stops shrinking (every reached flower then ends a chain or lies on
    a cycle); the cycle phase when no cycle minimum falls (all windows of the cycle
    then share its minimum); the tail phase when no pointer moves.
    """
    spark = flores.sparkSession
    shared_dir(spark)
    names = flores.filter(F.col("nombre_flor").isNotNull()).groupBy("nombre_flor").agg(
        F.min("flor_sustituta").alias("s")
    )
    known = names.select(F.col("nombre_flor").alias("s"), F.lit(True).alias("__ok"))
    nodes = names.join(known, "s", "left").select(
        F.col("nombre_flor").alias("n"), F.when(F.col("__ok"), F.col("s")).alias("nxt")
    ).checkpoint()
    rounds = max(1, math.ceil(math.log2(max(2, nodes.count())))) + 1

    def double(state: DataFrame, carry: list[tuple[str, str]]) -> DataFrame:
        """One doubling round: ``j`` jumps to ``j`` of ``j``; carried columns combine."""
        other = state.select(F.col("n").alias("__j"), F.col("j").alias("__jj"), *[F.col(c).alias(f"__o_{c}") for c, _ in carry])
        s = state.join(other, state["j"] == other["__j"], "left")
        cols = [F.col("n"), F.coalesce("__jj", "j").alias("j"), (F.col("__jj") != F.col("j")).alias("__moved")]
        for c, how in carry:
            if how == "sum":
                cols.append((F.col(c) + F.col(f"__o_{c}")).alias(c))
            else:
                cols += [F.least(F.col(c), F.col(f"__o_{c}")).alias(c), (F.col(f"__o_{c}") < F.col(c)).alias("__lowered")]
        return s.select(*cols).checkpoint()

    # Phase 1: distance to a terminal flower (terminals point to themselves).
    st = nodes.select("n", F.coalesce("nxt", "n").alias("j"), F.when(F.col("nxt").isNotNull(), 1).otherwise(0).alias("d"))
    reached = st.select("j").distinct().count()
    for _ in range(rounds):
        st = double(st, [("d", "sum")])
        now = st.select("j").distinct().count()
        if now == reached:
            break
        reached = now
    terminal = nodes.filter(F.col("nxt").isNull()).select(F.col("n").alias("j"), F.lit(True).alias("__t"))
    st = st.join(terminal, "j", "left").withColumn("cycles", F.col("__t").isNull()).drop("__t")
    ends = st.filter(~F.col("cycles")).select(
        "n", F.col("j").alias("end_flor"), (F.col("d") + 1).cast("int").alias("length"), "cycles"
    )
    # Phase 2: cycle members are the flowers that cycling chains land on; each cycle's
    # id is its smallest member and its length the member count.
    on_cycle = st.filter("cycles").select(F.col("j").alias("n")).distinct().checkpoint()
    cyc = nodes.join(on_cycle, "n", "left_semi").select("n", F.col("nxt").alias("j"), F.least("n", "nxt").alias("m"))
    for _ in range(rounds):
        cyc = double(cyc, [("m", "min")])
        if cyc.filter(F.col("__lowered")).isEmpty():
            break
    cyc_len = cyc.groupBy("m").agg(F.count(F.lit(1)).alias("cycle_len"))
    members = cyc.select("n", "m").join(cyc_len, "m")
    # Phase 3: tail length to the first cycle member (cycle members are terminals).
    mark = on_cycle.withColumn("__c", F.lit(True))
    tail = nodes.join(mark, "n", "left").select(
        "n", F.when(F.col("__c"), F.col("n")).otherwise(F.col("nxt")).alias("j"),
        F.when(F.col("__c"), 0).otherwise(1).alias("d"),
    )
    tail = tail.join(st.filter("cycles").select("n"), "n", "left_semi")
    for _ in range(rounds):
        tail = double(tail, [("d", "sum")])
        if tail.filter(F.col("__moved")).isEmpty():
            break
    preds = nodes.join(on_cycle, "n", "left_semi").select(F.col("nxt").alias("entry"), F.col("n").alias("end_flor"))
    looped = (
        tail.select("n", F.col("j").alias("entry"), "d")
        .join(members.select(F.col("n").alias("entry"), "cycle_len"), "entry")
        .join(preds, "entry")
        .select("n", "end_flor", (F.col("d") + F.col("cycle_len")).cast("int").alias("length"), F.lit(True).alias("cycles"))
    )
    return ends.unionByName(looped).withColumnRenamed("n", "nombre_flor")
