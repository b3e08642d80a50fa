"""Graph queries over the triple table: load, lookups by author, homepage and type,
paged creators, existence questions, category profiles, influence chains and ranks.

Repeated triples count once: results are distinct rows. Reading the
predicate-partitioned layout of :func:`load_triples` lets each pattern scan only
its predicate's files.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.operators.analytics import paginate
from linkmart.operators.graph import (
    ask,
    distinct_triples,
    expand,
    lang_is,
    numeric_value,
    optional,
    pattern_join,
    triple_match,
)
from linkmart.session import run_dir, shared_dir
from linkmart.sources.tables import publish_table, read_published, read_table

# Query constants: resources, types and the profiled category.
SAMPLE_RESOURCE = "kb:resource/Product_00_000001"
HOMEPAGE_OWNER = "kb:resource/Product_00_000002"
SOFTWARE_TYPE = "kb:ontology/Software"
SAMPLE_AUTHOR = "kb:resource/Orbital_Widgets"
PLACE_A, PLACE_B = "kb:resource/Spain", "kb:resource/France"
PROFILE_CATEGORY = "kb:resource/Category:Laureates_in_Physics"
PROFILE_LANG = "en"
INFLUENCED_BY = "wd:prop/direct/P737"
# The part of its score that an entity passes on to those that influenced it, and how many steps are
# taken between looks at what still changes.
DAMPING, STEPS_PER_CHECK = 0.85, 6

AUTHOR, LANGUAGE, HOMEPAGE = "kb:ontology/author", "kb:property/language", "kb:terms/homepage"
CREATOR, BIRTH_DATE, BIRTH_PLACE = "kb:ontology/creator", "kb:ontology/birthDate", "kb:ontology/birthPlace"
SUBJECT, ABSTRACT, COUNTRY = "kb:terms/subject", "kb:ontology/abstract", "kb:ontology/country"
POPULATION = "kb:ontology/populationTotal"
PROFILE_COLUMNS = ["person", "personLabel", "birthDate", "birthPlaceLabel", "countryLabel", "abstract"]


def load_triples(triples: DataFrame, out_root: str) -> DataFrame:
    """Publish the distinct triples as a table partitioned by predicate; returns it."""
    publish_table(distinct_triples(triples), out_root, "triples", partition_by=["p"])
    t = read_published(triples.sparkSession, out_root, "triples")
    return t.select("s", "p", "o", "o_kind", "o_lang", "o_type")


def resource_authors_languages(triples: DataFrame, resource: str = SAMPLE_RESOURCE) -> DataFrame:
    """Every (author, language) combination of one resource."""
    # Both patterns are anchored on the same constant subject: bind it as a variable
    # and join on it, which keeps the product to that one resource.
    sols = pattern_join(
        triples.filter(F.col("s") == expand(resource)),
        [("?r", AUTHOR, "?autor"), ("?r", LANGUAGE, "?idioma")],
    )
    return sols.select("autor", "idioma").distinct()


def resource_by_homepage(triples: DataFrame, homepage: str, rtype: str = SOFTWARE_TYPE) -> DataFrame:
    """Resources of type ``rtype`` whose homepage is the IRI ``homepage``, with their
    languages."""
    sols = pattern_join(
        triples,
        [("?recurso", HOMEPAGE, homepage), ("?recurso", "rdf:type", rtype), ("?recurso", LANGUAGE, "?idioma")],
    )
    return sols.select("recurso", "idioma").distinct()


def homepage_of(triples: DataFrame, resource: str = HOMEPAGE_OWNER) -> str | None:
    """The (smallest) homepage IRI of a resource, as a constant for later queries."""
    row = triple_match(triples, resource, HOMEPAGE, "?h").filter(F.col("h__kind") == "iri").agg(F.min("h")).first()
    return row[0] if row else None


def resources_by_author(triples: DataFrame, author: str = SAMPLE_AUTHOR) -> DataFrame:
    """Distinct resources with the IRI ``author`` as an author."""
    return triple_match(triples, "?producto", AUTHOR, author).select("producto").distinct()


def creators_page(triples: DataFrame, limit: int = 6, offset: int = 0) -> DataFrame:
    """One page of distinct (creator, birthDate, birthPlace), sorted by all three."""
    sols = pattern_join(
        triples,
        [("?r", CREATOR, "?creator"), ("?creator", BIRTH_DATE, "?birthDate"), ("?creator", BIRTH_PLACE, "?birthPlace")],
    )
    cands = sols.select("creator", "birthDate", "birthPlace").distinct()
    return paginate(cands, [F.col(c) for c in cands.columns], limit, offset)


def ask_has_type(triples: DataFrame, resource: str = SAMPLE_RESOURCE, rtype: str = SOFTWARE_TYPE) -> DataFrame:
    """One row: whether (resource, rdf:type, rtype) is stated with an IRI object."""
    return ask(triple_match(triples, resource, "rdf:type", rtype))


def ask_less_populated(triples: DataFrame, a: str = PLACE_A, b: str = PLACE_B) -> DataFrame:
    """One row: whether some numeric population of ``a`` is below some of ``b``.

    Equivalent to min(a) < max(b), computed in one aggregation instead of pairing
    every population of ``a`` with every population of ``b``.
    """
    pops = triple_match(triples, "?place", POPULATION, "?pop").filter(
        (F.col("pop__kind") == "literal") & F.col("place").isin(expand(a), expand(b))
    )
    pops = pops.withColumn("__v", numeric_value("pop"))
    agg = pops.agg(
        F.min(F.when(F.col("place") == expand(a), F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("place") == expand(b), F.col("__v"))).alias("__hi"),
    )
    return agg.select(F.coalesce(F.col("__lo") < F.col("__hi"), F.lit(False)).alias("answer"))


def category_profiles(triples: DataFrame, category: str = PROFILE_CATEGORY, lang: str = PROFILE_LANG) -> DataFrame:
    """Distinct profile rows of every person in ``category``: label and abstract in
    ``lang``, birth date, birthplace label and the birthplace country's label, each
    optional (a left join whose language filter is part of the optional group)."""
    persons = triple_match(triples, "?person", SUBJECT, category).distinct()
    labels = triple_match(triples, "?person", "rdfs:label", "?personLabel").filter(lang_is("personLabel", lang))
    abstracts = triple_match(triples, "?person", ABSTRACT, "?abstract").filter(lang_is("abstract", lang))
    dates = triple_match(triples, "?person", BIRTH_DATE, "?birthDate").filter(F.col("birthDate__kind") == "literal")
    places = triple_match(triples, "?person", BIRTH_PLACE, "?birthPlace")
    place_labels = triple_match(triples, "?birthPlace", "rdfs:label", "?birthPlaceLabel").filter(
        lang_is("birthPlaceLabel", lang)
    )
    countries = triple_match(triples, "?birthPlace", COUNTRY, "?country")
    # Labels of countries are stated again and again; each repeat would multiply the profiles.
    country_labels = triple_match(triples, "?country", "rdfs:label", "?countryLabel").filter(
        lang_is("countryLabel", lang)
    ).distinct()
    place_group = optional(optional(places, place_labels), optional(countries, country_labels))
    sols = optional(optional(optional(optional(persons, labels), abstracts), dates), place_group)
    return sols.select(*PROFILE_COLUMNS).distinct()


def profile_coverage(profiles: DataFrame) -> DataFrame:
    """Per optional field, the persons with at least one non-NULL value, and all
    persons. One aggregation by person, then one global sum."""
    fields = ["personLabel", "abstract", "birthDate", "birthPlaceLabel", "countryLabel"]
    per_person = profiles.groupBy("person").agg(
        *[F.max(F.col(f).isNotNull().cast("int")).alias(f) for f in fields]
    )
    totals = per_person.agg(F.count(F.lit(1)).alias("persons_total"), *[F.sum(f).alias(f) for f in fields])
    stacked = totals.select(
        "persons_total",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("persons_with")) for f in fields])).alias("x"),
    )
    return stacked.select("x.field", F.col("x.persons_with").cast("long").alias("persons_with"), "persons_total")


def influence_edges(triples: DataFrame, predicate: str = INFLUENCED_BY) -> DataFrame:
    """Distinct (entity, ancestor) edges of an IRI-valued predicate."""
    return (
        triple_match(triples, "?entity", predicate, "?ancestor")
        .filter(F.col("ancestor__kind") == "iri")
        .select("entity", "ancestor")
        .distinct()
    )


def transitive_closure(edges: DataFrame, src: str = "entity", dst: str = "ancestor") -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges, with the length of
    the shortest path in ``hops``.

    Breadth-first and semi-naive: each round extends only the pairs found in the
    previous round by one edge and keeps those not seen before, so every pair is
    found first at its shortest length. Each round's new pairs are checkpointed once
    to the session's checkpoint folder, which cuts the lineage; the pairs found so far
    are the union of those levels, read back rather than rewritten every round.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = edges.select(F.col(src).alias("__a"), F.col(dst).alias("__b")).distinct().checkpoint()
    frontier = e.select(F.col("__a").alias(src), F.col("__b").alias(dst)).withColumn("hops", F.lit(1))
    frontier = frontier.checkpoint()
    levels = [frontier]
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        found = reduce(DataFrame.unionByName, levels).select(src, dst)
        frontier = (
            frontier.join(e, frontier[dst] == e["__a"], "inner")
            .select(F.col(src), F.col("__b").alias(dst))
            .distinct()
            .join(found, [src, dst], "left_anti")
            .withColumn("hops", F.lit(hops))
            .checkpoint()
        )
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels).select(src, dst, F.col("hops").cast("int").alias("hops"))


def influence_rank(edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5) -> DataFrame:
    """(entity, influenced, score) for every entity at either end of a distinct (entity, ancestor) edge:
    how many edges end in it, and its share of all influence, where influence on influential entities
    counts more (PageRank). Scores sum to 1 and are within a few ``tolerance`` of the exact ones,
    relative to each; without edges there are no rows.

    An entity that nothing leaves hands its score to all alike. That only scales the scores, so they
    are found without it, as 1 + damping * the shares received, and divided by their sum at the end.
    They only grow from step to step. If a step raises no score by more than a fraction g, the exact
    ones are at most 1 / (1 - g * the largest score) times as high, which tells when to stop.
    """
    shared_dir(edges.sparkSession)
    leaving = edges.groupBy("entity").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = edges.join(leaving, "entity").checkpoint()
    ends = F.inline(F.array(F.struct("entity", F.lit(0).alias("n")), F.struct(F.col("ancestor").alias("entity"), F.lit(1).alias("n"))))
    nodes = links.select(ends).groupBy("entity").agg(F.sum("n").alias("influenced")).checkpoint()
    start = nodes.select("entity", F.lit(1.0).alias("score"))

    def step(scores: DataFrame) -> DataFrame:
        passed = links.join(scores, "entity").select(F.col("ancestor").alias("entity"), F.col("share") * F.col("score"))
        return start.union(passed).groupBy("entity").agg(F.sum("score").alias("score"))

    scores, total = start, 1.0
    # After so many steps what is still to come is below the tolerance for any graph of this size.
    most = math.log(tolerance * (1 - damping) / max(1, nodes.count())) / math.log(damping)
    for _ in range(math.ceil(most / STEPS_PER_CHECK)):
        for _ in range(STEPS_PER_CHECK):
            before, scores = scores, step(scores)
        grown = scores.join(before.withColumnRenamed("score", "before"), "entity").checkpoint()
        growth, largest, total = grown.agg(F.max(F.col("score") / F.col("before") - 1), F.max("score"), F.sum("score")).first()
        scores = grown.select("entity", "score")
        if growth is None or growth * largest <= tolerance:
            break
    return nodes.join(scores, "entity").select("entity", "influenced", (F.col("score") / F.lit(total)).alias("score"))


def _triples(spark, root):
    """The edges with their repeats, for queries whose own result is distinct."""
    return read_table(spark, root, "triples")


def run_load_triples(spark: SparkSession, root: str) -> DataFrame:
    return load_triples(read_table(spark, root, "triples"), run_dir(spark, "triples"))


def run_resource_authors_languages(spark: SparkSession, root: str) -> DataFrame:
    return resource_authors_languages(_triples(spark, root))


def run_resource_by_homepage(spark: SparkSession, root: str) -> DataFrame:
    t = _triples(spark, root)
    return resource_by_homepage(t, homepage_of(t) or "")


def run_resources_by_author(spark: SparkSession, root: str) -> DataFrame:
    return resources_by_author(_triples(spark, root))


def run_creators_page(spark: SparkSession, root: str) -> DataFrame:
    return creators_page(_triples(spark, root))


def run_ask_has_type(spark: SparkSession, root: str) -> DataFrame:
    return ask_has_type(_triples(spark, root))


def run_ask_less_populated(spark: SparkSession, root: str) -> DataFrame:
    return ask_less_populated(_triples(spark, root))


def run_category_profiles(spark: SparkSession, root: str) -> DataFrame:
    return category_profiles(_triples(spark, root))


def run_profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profile_coverage(category_profiles(_triples(spark, root)))


def run_influence_closure(spark: SparkSession, root: str) -> DataFrame:
    return transitive_closure(influence_edges(_triples(spark, root)))


def run_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    return influence_rank(influence_edges(_triples(spark, root)))


_KB = "http://kb.example.org/"
_RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"

# Reference SQL (DuckDB) for the graph queries, written as plain joins.
LOAD_TRIPLES_SQL = "SELECT DISTINCT * FROM triples"

RESOURCE_AUTHORS_LANGUAGES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM triples)
SELECT DISTINCT a.o AS autor, l.o AS idioma FROM t a, t l
WHERE a.s = '{_KB}resource/Product_00_000001' AND a.p = '{_KB}ontology/author'
  AND l.s = '{_KB}resource/Product_00_000001' AND l.p = '{_KB}property/language'
"""

RESOURCE_BY_HOMEPAGE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM triples),
h AS (SELECT min(o) AS hp FROM t WHERE s = '{_KB}resource/Product_00_000002' AND p = '{_KB}terms/homepage' AND o_kind = 'iri')
SELECT DISTINCT x.s AS recurso, l.o AS idioma FROM t x JOIN h ON x.o = h.hp
JOIN t ty ON ty.s = x.s AND ty.p = '{_RDF_TYPE}' AND ty.o = '{_KB}ontology/Software' AND ty.o_kind = 'iri'
JOIN t l ON l.s = x.s AND l.p = '{_KB}property/language'
WHERE x.p = '{_KB}terms/homepage' AND x.o_kind = 'iri'
"""

RESOURCES_BY_AUTHOR_SQL = f"""
SELECT DISTINCT s AS producto FROM triples
WHERE p = '{_KB}ontology/author' AND o = '{_KB}resource/Orbital_Widgets' AND o_kind = 'iri'
"""

CREATORS_PAGE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM triples)
SELECT DISTINCT c.o AS creator, d.o AS birthDate, b.o AS birthPlace
FROM t c JOIN t d ON d.s = c.o AND c.o_kind = 'iri' AND d.p = '{_KB}ontology/birthDate'
JOIN t b ON b.s = c.o AND b.p = '{_KB}ontology/birthPlace'
WHERE c.p = '{_KB}ontology/creator'
ORDER BY creator, birthDate, birthPlace LIMIT 6 OFFSET 0
"""

ASK_HAS_TYPE_SQL = f"""
SELECT count(*) > 0 AS answer FROM triples
WHERE s = '{_KB}resource/Product_00_000001' AND p = '{_RDF_TYPE}' AND o = '{_KB}ontology/Software' AND o_kind = 'iri'
"""

ASK_LESS_POPULATED_SQL = f"""
WITH pop AS (
  SELECT s, CAST(o AS DOUBLE) AS v FROM triples
  WHERE p = '{_KB}ontology/populationTotal' AND o_kind = 'literal'
    AND regexp_full_match(o, '[+-]?[0-9]+(\\.[0-9]+)?'))
SELECT coalesce(EXISTS (SELECT 1 FROM pop a, pop b WHERE a.s = '{_KB}resource/Spain'
  AND b.s = '{_KB}resource/France' AND a.v < b.v), false) AS answer
"""

CATEGORY_PROFILES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM triples),
persons AS (SELECT DISTINCT s AS person FROM t WHERE p = '{_KB}terms/subject'
            AND o = '{_KB}resource/Category:Laureates_in_Physics' AND o_kind = 'iri'),
lab AS (SELECT s, o FROM t WHERE p = '{_LABEL}' AND o_kind = 'literal' AND o_lang = 'en'),
ab AS (SELECT s, o FROM t WHERE p = '{_KB}ontology/abstract' AND o_kind = 'literal' AND o_lang = 'en'),
bd AS (SELECT s, o FROM t WHERE p = '{_KB}ontology/birthDate' AND o_kind = 'literal'),
bp AS (SELECT s, o, o_kind FROM t WHERE p = '{_KB}ontology/birthPlace'),
cty AS (SELECT c.s AS place, cl.o AS countryLabel FROM t c LEFT JOIN lab cl ON c.o_kind = 'iri' AND cl.s = c.o
        WHERE c.p = '{_KB}ontology/country'),
place AS (SELECT bp.s AS person, pl.o AS birthPlaceLabel, cty.countryLabel FROM bp
          LEFT JOIN lab pl ON bp.o_kind = 'iri' AND pl.s = bp.o
          LEFT JOIN cty ON bp.o_kind = 'iri' AND cty.place = bp.o)
SELECT DISTINCT p.person, l.o AS personLabel, d.o AS birthDate, place.birthPlaceLabel, place.countryLabel,
       a.o AS abstract
FROM persons p LEFT JOIN lab l ON l.s = p.person LEFT JOIN ab a ON a.s = p.person
LEFT JOIN bd d ON d.s = p.person LEFT JOIN place ON place.person = p.person
"""

PROFILE_COVERAGE_SQL = f"""
WITH pr AS ({CATEGORY_PROFILES_SQL}),
tot AS (SELECT count(DISTINCT person) AS n FROM pr)
SELECT 'personLabel' AS field, count(DISTINCT person) FILTER (WHERE personLabel IS NOT NULL) AS persons_with, (SELECT n FROM tot) AS persons_total FROM pr
UNION ALL SELECT 'abstract', count(DISTINCT person) FILTER (WHERE abstract IS NOT NULL), (SELECT n FROM tot) FROM pr
UNION ALL SELECT 'birthDate', count(DISTINCT person) FILTER (WHERE birthDate IS NOT NULL), (SELECT n FROM tot) FROM pr
UNION ALL SELECT 'birthPlaceLabel', count(DISTINCT person) FILTER (WHERE birthPlaceLabel IS NOT NULL), (SELECT n FROM tot) FROM pr
UNION ALL SELECT 'countryLabel', count(DISTINCT person) FILTER (WHERE countryLabel IS NOT NULL), (SELECT n FROM tot) FROM pr
"""

INFLUENCE_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT s AS a, o AS b FROM triples WHERE p = 'http://wd.example.org/prop/direct/P737' AND o_kind = 'iri'),
r(entity, ancestor, hops) AS (
  SELECT a, b, 1 FROM e
  UNION
  SELECT r.entity, e.b, r.hops + 1 FROM r JOIN e ON e.a = r.ancestor
  WHERE r.hops < (SELECT count(DISTINCT a) FROM e))
SELECT entity, ancestor, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY entity, ancestor
"""
