"""Record linkage against the graph: entity candidates by name key, reconciliation
(exact key or scored similarity, disambiguated by birth year), enrichment with
multi-valued entity properties, and replayable cleaning recipes.

All of it is joins and aggregations: candidates are found by equi-joins on keys or
key tokens (blocking), and every per-record decision is an aggregation over that
record's candidates, never a per-record loop.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmart.functions.names import full_name, name_key
from linkmart.functions.text import col_of, empty_as_null, strip_outer_whitespace
from linkmart.operators.graph import expand, lang_is, triple_match
from linkmart.operators.joins import lookup_all, lookup_first
from linkmart.session import shared_dir

HUMAN_TYPE = "wd:entity/Q5"
INSTANCE_OF = "wd:prop/direct/P31"
BIRTH_DATE_PROP = "wd:prop/direct/P569"
# The six multi-valued entity properties added by enrichment, and their column names.
ENRICH_PROPERTIES = [
    ("P69", "educated_at"),
    ("P108", "employer"),
    ("P512", "academic_degree"),
    ("P166", "award_received"),
    ("P101", "field_of_work"),
    ("P737", "influenced_by"),
]


def leading_year(c: str | Column) -> Column:
    """The first four characters as a year when they are digits, else NULL."""
    head = F.substring(col_of(c), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head)


def entity_keys(triples: DataFrame, entity_type: str = HUMAN_TYPE, lang: str = "en") -> DataFrame:
    """(entity_id, key): name keys of the ``lang`` labels of entities of one type,
    non-empty keys only, each pair once."""
    typed = triple_match(triples, "?e", INSTANCE_OF, entity_type).select(F.col("e").alias("entity_id")).distinct()
    labels = triple_match(triples, "?e", "rdfs:label", "?label").filter(lang_is("label", lang))
    keys = labels.select(F.col("e").alias("entity_id"), name_key("label").alias("key")).filter(F.col("key") != "")
    return keys.join(typed, "entity_id", "left_semi").distinct()


def entity_birth_years(triples: DataFrame) -> DataFrame:
    """(entity_id, year) from the first four characters of birth-date literals."""
    d = triple_match(triples, "?e", BIRTH_DATE_PROP, "?d").filter(F.col("d__kind") == "literal")
    return d.select(F.col("e").alias("entity_id"), F.substring("d", 1, 4).alias("year")).distinct()


def _with_agreement(cands: DataFrame, years: DataFrame) -> DataFrame:
    """Add ``agrees`` to candidates (id, entity_id, record_year, ...): whether the
    entity has the record's birth year. One left join to the entity's few years and
    one aggregation, so the candidates are read once."""
    cols = cands.columns
    joined = cands.join(years, "entity_id", "left")
    hit = F.coalesce(F.col("year") == F.col("record_year"), F.lit(False))
    return joined.groupBy(*cols).agg(F.max(hit).alias("agrees"))


def reconcile_exact(records: DataFrame, triples: DataFrame) -> DataFrame:
    """(id, entity_id, status) per record of (id, join_key, record_year).

    Candidates are human entities with an equal label key. When the record has a
    birth year and some candidates share it, only those remain. Exactly one left is
    'matched', several 'ambiguous' (no entity), none 'unmatched'.
    """
    keys = entity_keys(triples)
    cands = records.filter(F.col("join_key") != "").join(
        keys, records["join_key"] == keys["key"], "inner"
    ).select("id", "entity_id", "record_year").distinct()
    cands = _with_agreement(cands, entity_birth_years(triples))
    per = cands.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.sum(F.col("agrees").cast("int")).alias("n_agree"),
        F.min("entity_id").alias("any_all"),
        F.min(F.when(F.col("agrees"), F.col("entity_id"))).alias("any_agree"),
    )
    narrowed = F.col("n_agree") > 0
    remaining = F.when(narrowed, F.col("n_agree")).otherwise(F.col("n_all"))
    chosen = F.when(narrowed, F.col("any_agree")).otherwise(F.col("any_all"))
    per = per.select(
        "id",
        F.when(remaining == 1, chosen).alias("entity_id"),
        F.when(remaining == 1, F.lit("matched")).otherwise(F.lit("ambiguous")).alias("status"),
    )
    out = records.select("id").distinct().join(per, "id", "left")
    return out.select("id", "entity_id", F.coalesce("status", F.lit("unmatched")).alias("status"))


def near_keys(left: DataFrame, right: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of a ``join_key`` of ``left`` and a ``key`` of ``right`` whose similarity, 1 - levenshtein /
    longer length, is at least ``threshold`` (over 0.5); empty and NULL keys have no partner.

    The similarity bounds how many edits can part two keys of given lengths. A right key is cut into
    one piece more than that, so a partner holds at least one piece unchanged, moved by no more
    places than there are edits. Pairs are found by joining on length, piece number and text.
    """
    ratio = (1 - threshold) / threshold
    edits = lambda length: F.floor(length * ratio + 1e-9).cast("int")
    begin = lambda piece: F.floor(piece * F.col("l") / (F.col("edits") + 1)).cast("int")
    cut = {"begin": begin(F.col("piece")), "size": begin(F.col("piece") + 1) - begin(F.col("piece"))}
    numbered = F.explode(F.sequence(F.lit(0), "edits")).alias("piece")

    pieces = right.select("key").where("key != ''").distinct().withColumn("l", F.length("key"))
    pieces = pieces.withColumn("edits", edits(F.col("l"))).select("*", numbered).withColumns(cut)
    pieces = pieces.select("key", "l", "piece", F.substring("key", F.col("begin") + 1, F.col("size")).alias("text"))

    # A few keys become very many places: they are dealt over all tasks first.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = left.select("join_key").where("join_key != ''").distinct().repartition(tasks, "join_key")
    probes = probes.withColumn("n", F.length("join_key"))
    lengths = F.sequence(F.ceil(F.col("n") * threshold - 1e-9).cast("int"), F.floor(F.col("n") / threshold + 1e-9).cast("int"))
    probes = probes.select("*", F.explode(lengths).alias("l")).withColumn("edits", edits(F.col("l")))
    probes = probes.select("*", numbered).withColumns(cut)
    first = F.greatest(F.col("begin") - F.col("edits"), F.lit(0))
    last = F.least(F.col("begin") + F.col("edits"), F.col("n") - F.col("size"))
    places = F.when(first <= last, F.sequence(first, last))
    probes = probes.select("join_key", "l", "piece", "size", F.explode(places).alias("place"))
    text = F.substring("join_key", F.col("place") + 1, F.col("size")).alias("text")
    found = probes.select("join_key", "l", "piece", text).distinct().join(pieces, ["l", "piece", "text"])
    distance = F.levenshtein("join_key", "key") / F.greatest(F.length("join_key"), F.length("key"))
    # Most candidates are too distant: they go before the rest is shuffled.
    return found.where(1 - distance >= threshold).select("join_key", "key").distinct()


def nearest_keys(left: DataFrame, right: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The pairs of :func:`near_keys` that a search for each ``join_key``'s best partners needs: all
    of the best similarity, and some of less.

    Equal keys are looked up first, then those over half way to the threshold. Only keys without
    a partner so far go on, since a more distant partner can't be better. So the widest search,
    whose pieces are short and common, has few keys left.
    """
    waiting = left.select("join_key").where("join_key != ''").distinct().checkpoint()
    found = []
    for level in (1.0, (1 + threshold) / 2, threshold):
        found.append(near_keys(waiting, right, level).checkpoint())
        waiting = waiting.join(found[-1], "join_key", "left_anti").checkpoint()
    return reduce(DataFrame.union, found)


def reconcile_fuzzy(
    records: DataFrame, triples: DataFrame, max_block: int | None = None, threshold: float = 0.8
) -> DataFrame:
    """(id, entity_id, score, status) per record of (id, join_key, record_year).

    Candidates are all human entities with a label key near the record's key; with ``max_block``,
    only those whose key equals it or shares a token with it that at most so many entities hold.
    score = 1 - levenshtein / longer key length, the best over an
    entity's labels; candidates under ``threshold`` are dropped. The best (score, then
    birth-year agreement) wins; a tie on both is 'ambiguous'.
    """
    # Both inputs are read several times below: store them once.
    shared_dir(records.sparkSession)
    keys = entity_keys(triples).checkpoint()
    records = records.select("id", "join_key", "record_year").checkpoint()
    if max_block is None:
        pairs = records.join(nearest_keys(records, keys, threshold), "join_key").join(keys, "key")
    else:
        pairs = _sharing_a_token(records, keys, max_block)
    longer = F.greatest(F.length("join_key"), F.length("key"))
    cands = pairs.withColumn("score", F.lit(1.0) - F.levenshtein("join_key", "key") / longer)
    best = (
        cands.groupBy("id", "entity_id", "record_year")
        .agg(F.max("score").alias("score"))
        .filter(F.col("score") >= threshold)
    )
    best = _with_agreement(best, entity_birth_years(triples))
    # A record's candidates are the entities with nearly its name, so ranking them is a small window.
    rank_key = F.struct(F.col("score"), F.col("agrees"))
    at_top = best.withColumn("__top", F.max(rank_key).over(Window.partitionBy("id"))).filter(
        rank_key == F.col("__top")
    )
    per = at_top.groupBy("id").agg(
        F.count(F.lit(1)).alias("__n"), F.min("entity_id").alias("__e"), F.max("score").alias("score")
    )
    per = per.select(
        "id",
        F.when(F.col("__n") == 1, F.col("__e")).alias("entity_id"),
        "score",
        F.when(F.col("__n") == 1, F.lit("matched")).otherwise(F.lit("ambiguous")).alias("status"),
    )
    out = records.select("id").distinct().join(per, "id", "left")
    return out.select("id", "entity_id", "score", F.coalesce("status", F.lit("unmatched")).alias("status"))


def _sharing_a_token(records: DataFrame, keys: DataFrame, max_block: int) -> DataFrame:
    """Records with the entities whose key equals theirs or shares a token held by at most ``max_block`` entities."""
    ent_tokens = keys.select("entity_id", "key", F.explode(F.split("key", " ")).alias("tok"))
    usable = (
        ent_tokens.groupBy("tok")
        .agg(F.count_distinct("entity_id").alias("n_ent"))
        .filter(F.col("n_ent") <= max_block)
        .select("tok")
    )
    recs = records.filter(F.col("join_key") != "").select("id", "join_key", "record_year")
    rec_tokens = recs.select("id", "join_key", "record_year", F.explode(F.split("join_key", " ")).alias("tok"))
    by_token = rec_tokens.join(usable, "tok", "left_semi").join(ent_tokens, "tok", "inner")
    by_key = recs.join(keys, recs["join_key"] == keys["key"], "inner")
    cols = ["id", "join_key", "record_year", "entity_id", "key"]
    return by_token.select(*cols).unionByName(by_key.select(*cols)).distinct()


def enrich(reconciled: DataFrame, triples: DataFrame, properties=ENRICH_PROPERTIES) -> DataFrame:
    """Add one sorted list of distinct object texts per property for 'matched'
    records ([] when the entity has none); NULL lists for other records.

    Claims are pivoted per entity (one aggregation) and joined once."""
    by_iri = {expand(f"wd:prop/direct/{code}"): col for code, col in properties}
    claims = (
        triples.filter(F.col("p").isin(list(by_iri)))
        .select(F.col("s").alias("entity_id"), F.col("p"), F.col("o"))
        .distinct()
    )
    pivot = claims.groupBy("entity_id").pivot("p", list(by_iri)).agg(F.array_sort(F.collect_list("o")))
    for iri, col in by_iri.items():
        pivot = pivot.withColumnRenamed(iri, col)
    matched = F.col("status") == "matched"
    out = reconciled.join(pivot, "entity_id", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "id",
        "entity_id",
        *[F.when(matched, F.coalesce(F.col(c), empty)).alias(c) for _, c in properties],
    )


def splice_column(df: DataFrame, source: str, name: str, column: Column) -> DataFrame:
    """Add ``column`` as ``name`` right after the ``source`` column (at the end when
    ``source`` is absent), as a cleaning tool adds a derived column."""
    cols = []
    for c in df.columns:
        if c == name:
            continue
        cols.append(F.col(f"`{c}`"))
        if c == source:
            cols.append(column.alias(name))
    if source not in df.columns:
        cols.append(column.alias(name))
    return df.select(*cols)


def _select(df: DataFrame, columns) -> DataFrame:
    if isinstance(columns, dict):
        return df.select(*[F.col(c).alias(a) for c, a in columns.items()])
    return df.select(*columns)


# Named cleaning steps a recipe may use: each maps (DataFrame, arguments) to a DataFrame.
RECIPE_STEPS = {
    "dedupe": lambda df, keys=None: df.dropDuplicates(keys) if keys else df.distinct(),
    "select": _select,
    "filter": lambda df, condition: df.filter(F.expr(condition)),
    "rename": lambda df, mapping: df.withColumnsRenamed(mapping),
    "strip_whitespace": lambda df, columns: df.withColumns({c: strip_outer_whitespace(c) for c in columns}),
    "empty_as_null": lambda df, columns: df.withColumns({c: empty_as_null(c) for c in columns}),
    "lower": lambda df, columns: df.withColumns({c: F.lower(c) for c in columns}),
    "upper": lambda df, columns: df.withColumns({c: F.upper(c) for c in columns}),
    "full_name": lambda df, given, family, name: splice_column(df, family, name, full_name(given, family)),
    "name_key": lambda df, source, name: splice_column(df, source, name, name_key(source)),
    "add_column": lambda df, source, name, expr: splice_column(df, source, name, F.expr(expr)),
}


def join_tables(df: DataFrame, other: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join two tables on equally named keys; other columns that ``df`` has already are not taken again."""
    return df.join(other.drop(*[c for c in df.columns if c not in keys]), keys, how)


# Steps that use a second table, given by name in the recipe.
RECIPE_STEPS |= {
    "join": join_tables,
    "lookup_first": lambda df, right, **how: lookup_first(df, right, **how),
    "lookup_all": lambda df, right, **how: lookup_all(df, right, **how),
    "reconcile": lambda df, triples: reconcile_exact(df, triples),
    "enrich": lambda df, triples, properties=ENRICH_PROPERTIES: enrich(df, triples, properties),
}


def run_recipe(tables: dict[str, DataFrame], steps: list[dict], more: dict | None = None) -> dict[str, DataFrame]:
    """Apply ``steps`` in order to named ``tables``; returns all tables, those made by the steps included.

    A step is ``{"step": name, "table": input, "into": output, "using": {argument: table}, **arguments}``.
    Without ``into`` it replaces its input. ``more`` holds steps beyond :data:`RECIPE_STEPS`.
    """
    known, tables = RECIPE_STEPS | (more or {}), dict(tables)
    for step in steps:
        args = {k: v for k, v in step.items() if k not in ("step", "table", "into", "using")}
        using = {arg: tables[name] for arg, name in step.get("using", {}).items()}
        tables[step.get("into", step["table"])] = known[step["step"]](tables[step["table"]], **using, **args)
    return tables


def apply_recipe(df: DataFrame, steps: list[dict]) -> DataFrame:
    """Apply ``steps`` (each ``{"step": name, **arguments}``) in order to one table."""
    return run_recipe({"rows": df}, [{"table": "rows", **step} for step in steps])["rows"]


def recipe_json(steps: list[dict], more: dict | None = None) -> str:
    """The recipe as JSON text, for audit and replay."""
    for step in steps:
        if step["step"] not in RECIPE_STEPS | (more or {}):
            raise KeyError(f"unknown recipe step {step['step']!r}")
    return json.dumps({"version": 1, "steps": steps}, indent=2, sort_keys=True)


def recipe_from_json(text: str) -> list[dict]:
    return json.loads(text)["steps"]
