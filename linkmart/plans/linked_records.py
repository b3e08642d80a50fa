"""Linked-records job: flatten award records, rebuild names and join keys, merge
graph profiles by key, reconcile records to graph entities, enrich them with entity
properties, and export one row per record.

The award records come as nested structs (names as language-keyed texts, prizes as a
list with affiliations); the graph side is the triple table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.functions.names import full_name, name_key
from linkmart.operators.joins import lookup_all, lookup_first
from linkmart.operators.linkage import enrich, leading_year, reconcile_exact, reconcile_fuzzy
from linkmart.plans.graph_queries import category_profiles
from linkmart.session import run_dir
from linkmart.sources.records import csv_exchange, read_responses
from linkmart.sources.tables import LAUREATE_SCHEMA, publish_table, read_published, read_table

# Prize category codes and the category names they stand for.
CATEGORY_CODES = {
    "phy": "Physics",
    "che": "Chemistry",
    "med": "Medicine",
    "lit": "Literature",
    "pea": "Peace",
    "eco": "Economics",
}

FLAT_COLUMNS = [
    "id", "prize_no", "given_name", "family_name", "full_name", "known_name", "gender", "birth_date",
    "birth_city", "birth_country", "death_date", "award_year", "category", "motivation", "affiliations",
]


def unique_records(laureates: DataFrame) -> DataFrame:
    """One row per record id (rows with equal ids are copies)."""
    return laureates.dropDuplicates(["id"])


def flatten_laureates(laureates: DataFrame) -> DataFrame:
    """One row per (record, prize): name, birth, death and prize fields as columns."""
    recs = unique_records(laureates)
    exploded = recs.select("*", F.posexplode("prizes").alias("__pos", "__prize"))
    award = F.col("__prize.awardYear")
    return exploded.select(
        "id",
        (F.col("__pos") + 1).cast("int").alias("prize_no"),
        F.col("givenName.en").alias("given_name"),
        F.col("familyName.en").alias("family_name"),
        F.col("fullName.en").alias("full_name"),
        F.col("knownName.en").alias("known_name"),
        "gender",
        F.col("birth.date").alias("birth_date"),
        F.col("birth.place.city.en").alias("birth_city"),
        F.col("birth.place.country.en").alias("birth_country"),
        F.col("death.date").alias("death_date"),
        F.when(award.rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(__prize.awardYear AS INT)")).alias("award_year"),
        F.col("__prize.category.en").alias("category"),
        F.col("__prize.motivation.en").alias("motivation"),
        F.coalesce(
            F.transform(F.col("__prize.affiliations"), lambda a: a["name"]["en"]), F.array().cast("array<string>")
        ).alias("affiliations"),
    )


def laureates_in_category(laureates: DataFrame, code: str = "phy") -> DataFrame:
    """Distinct ids with a prize whose category is the one named by ``code``."""
    name = CATEGORY_CODES.get(code)
    if name is None:
        return laureates.select("id").limit(0)
    return laureates.filter(F.exists("prizes", lambda p: p["category"]["en"] == name)).select("id").distinct()


# The fields of a saved response that the table of records keeps.
RESPONSE_RECORD = (
    "id: string, fullName: struct<en: string>, gender: string, birth: struct<date: string>, prizes: array<struct<awardYear: string>>"
)


def import_responses(spark: SparkSession, path: str, out_root: str) -> DataFrame:
    """Turn the saved responses under ``path`` (folders ``response=<code>``) into the published table
    ``records``: each record once, with the codes of the ``responses`` that hold it.

    A record that the responses give in several versions keeps the smallest one, whole.
    """
    found = read_responses(spark, path, RESPONSE_RECORD)
    version = F.struct(
        F.col("fullName.en").alias("full_name"), "gender", F.col("birth.date").alias("birth_date"),
        F.size("prizes").alias("n_prizes"),
    )
    records = found.groupBy("id").agg(
        F.min(version).alias("version"), F.sort_array(F.collect_set("response")).alias("responses")
    )
    publish_table(records.select("id", "version.*", "responses"), out_root, "records")
    return read_published(spark, out_root, "records")


def people_name_keys(laureates: DataFrame) -> DataFrame:
    """Per record: rebuilt ``fullName`` and its normalised ``join_key``."""
    recs = unique_records(laureates).select("id", full_name("givenName.en", "familyName.en").alias("fullName"))
    return recs.withColumn("join_key", name_key("fullName"))


def keyed_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows with the name key of ``personLabel`` (NULL label: NULL key)."""
    return profiles.withColumn("profile_key", name_key("personLabel"))


def merge_people(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Bring profile columns into each record by key: single values from the first
    match (profiles ordered by all six columns, NULLs last), and all distinct
    birthplace labels joined with '; ' in first-seen order."""
    kp = keyed_profiles(profiles)
    out = lookup_first(
        records.select("id", "fullName", "join_key"),
        kp,
        "join_key",
        ["person", "birthDate", "birthPlaceLabel", "countryLabel", "abstract"],
        order=["personLabel", "person", "birthDate", "birthPlaceLabel", "countryLabel", "abstract"],
        right_key="profile_key",
    )
    out = lookup_all(
        out, kp, "join_key", "birthPlaceLabel",
        order=["personLabel", "person", "birthDate", "birthPlaceLabel", "countryLabel", "abstract"],
        out="birthPlaceLabel_all_dbp", right_key="profile_key",
    )
    return out.select(
        "id", "fullName", "join_key",
        F.col("person").alias("dbpedia_uri"),
        F.col("birthDate").alias("birthDate_dbp"),
        F.col("birthPlaceLabel").alias("birthPlaceLabel_dbp"),
        F.col("countryLabel").alias("countryLabel_dbp"),
        F.col("abstract").alias("abstract_dbp"),
        "birthPlaceLabel_all_dbp",
    )


def reconcile_records(laureates: DataFrame) -> DataFrame:
    """(id, join_key, record_year) for reconciliation."""
    keys = people_name_keys(laureates)
    years = unique_records(laureates).select("id", leading_year("birth.date").alias("record_year"))
    return keys.join(years, "id")


def reconcile_people(laureates: DataFrame, triples: DataFrame) -> DataFrame:
    return reconcile_exact(reconcile_records(laureates), triples)


def reconcile_people_fuzzy(laureates: DataFrame, triples: DataFrame) -> DataFrame:
    return reconcile_fuzzy(reconcile_records(laureates), triples, max_block=50)


def reconcile_people_near(laureates: DataFrame, triples: DataFrame) -> DataFrame:
    """As :func:`reconcile_people_fuzzy`, with every entity of a similar name as a candidate, also where
    all name parts are misspelt or very common."""
    return reconcile_fuzzy(reconcile_records(laureates), triples)


def enrich_people(laureates: DataFrame, triples: DataFrame) -> DataFrame:
    return enrich(reconcile_people(laureates, triples), triples)


def name_join_coverage(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: records, those an exact full-name join finds, those the key join finds."""
    labels = profiles.select(F.col("personLabel").alias("fullName")).filter(F.col("fullName").isNotNull()).distinct()
    keys = (
        keyed_profiles(profiles)
        .select(F.col("profile_key").alias("join_key"))
        .filter(F.col("join_key").isNotNull() & (F.col("join_key") != ""))
        .distinct()
    )
    r = records.select("id", "fullName", "join_key").dropDuplicates(["id"])
    flagged = (
        r.join(labels.withColumn("__exact", F.lit(1)), "fullName", "left")
        .join(keys.withColumn("__key", F.lit(1)), "join_key", "left")
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("__exact"), F.lit(0)).cast("long").alias("exact_matches"),
        F.coalesce(F.sum(F.when(F.col("join_key") != "", F.col("__key"))), F.lit(0)).cast("long").alias("key_matches"),
    )


def name_key_collisions(profiles: DataFrame) -> DataFrame:
    """Keys held by two or more distinct persons, with the smallest and largest."""
    kp = keyed_profiles(profiles).filter(F.col("profile_key").isNotNull() & (F.col("profile_key") != ""))
    g = kp.select(F.col("profile_key").alias("join_key"), "person").distinct().groupBy("join_key").agg(
        F.count(F.lit(1)).alias("persons"), F.min("person").alias("first_person"), F.max("person").alias("last_person")
    )
    return g.filter(F.col("persons") >= 2)


def linked_people(laureates: DataFrame, triples: DataFrame) -> DataFrame:
    """One row per record: merged profile columns, reconciliation and enrichment."""
    profiles = category_profiles(triples)
    records = people_name_keys(laureates)
    merged = merge_people(records, profiles)
    reconciled = reconcile_exact(reconcile_records(laureates), triples)
    enriched = enrich(reconciled, triples)
    out = merged.join(reconciled, "id", "left").join(enriched.drop("entity_id"), "id", "left")
    return out.select(
        "id", "fullName", "join_key", "dbpedia_uri", "birthDate_dbp", "birthPlaceLabel_dbp", "countryLabel_dbp",
        "abstract_dbp", "birthPlaceLabel_all_dbp", "entity_id", "status",
        "educated_at", "employer", "academic_degree", "award_received", "field_of_work", "influenced_by",
    )


def _records(spark, root):
    return read_table(spark, root, "laureates")


def _triples(spark, root):
    """The edges with their repeats; every use below keeps distinct rows only."""
    return read_table(spark, root, "triples")


def run_flatten_laureates(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "flatten_laureates")
    laureates = spark.read.schema(LAUREATE_SCHEMA).parquet(f"{root}/laureates.parquet")
    publish_table(flatten_laureates(laureates), out, "laureates_flat")
    return read_published(spark, out, "laureates_flat")


def run_laureates_in_category(spark: SparkSession, root: str) -> DataFrame:
    return laureates_in_category(_records(spark, root))


def run_people_name_keys(spark: SparkSession, root: str) -> DataFrame:
    return people_name_keys(_records(spark, root))


def run_merge_people(spark: SparkSession, root: str) -> DataFrame:
    return merge_people(people_name_keys(_records(spark, root)), category_profiles(_triples(spark, root)))


def run_reconcile_people(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_people(_records(spark, root), _triples(spark, root))


def run_reconcile_people_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_people_fuzzy(_records(spark, root), _triples(spark, root))


def run_reconcile_people_near(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_people_near(_records(spark, root), _triples(spark, root))


def run_enrich_people(spark: SparkSession, root: str) -> DataFrame:
    return enrich_people(_records(spark, root), _triples(spark, root))


def run_name_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    return name_join_coverage(people_name_keys(_records(spark, root)), category_profiles(_triples(spark, root)))


def run_name_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return name_key_collisions(category_profiles(_triples(spark, root)))


def run_profiles_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    profiles = category_profiles(_triples(spark, root))
    return csv_exchange(profiles, run_dir(spark, "profiles_csv") + "/profiles")


def run_linked_people_export(spark: SparkSession, root: str) -> DataFrame:
    from linkmart.plans.linked_export import linked_people_export

    return linked_people_export(spark, root, run_dir(spark, "linked_people"))


_PEOPLE_KEYS_BODY = r"""
r AS (SELECT id, any_value(givenName.en) AS g, any_value(familyName.en) AS f, any_value(birth.date) AS bd
      FROM laureates GROUP BY id),
n AS (SELECT id, bd, regexp_replace(coalesce(g, '') || ' ' || coalesce(f, ''), '^\s+|\s+$', '', 'g') AS fullName FROM r),
k1 AS (SELECT id, bd, fullName, trim(regexp_replace(regexp_replace(regexp_replace(lower(fullName),
         '\s*\([^)]*\)\s*', ' ', 'g'), '[^A-Za-zÀ-ÿ\s]', ' ', 'g'), '\s+', ' ', 'g')) AS s FROM n),
k2 AS (SELECT id, bd, fullName, string_split(s, ' ') AS t FROM k1),
k3 AS (SELECT id, bd, fullName, CASE WHEN len(t) >= 2 THEN [t[1], t[len(t)]] ELSE t END AS t FROM k2),
rec AS (SELECT id, bd, fullName, array_to_string(list_sort(list_distinct(list_transform(t, lambda x:
         replace(replace(replace(replace(translate(x, 'àáâãäåçèéêëìíîïñòóôõöùúûüýÿø', 'aaaaaaceeeeiiiinooooouuuuyyo'),
         'æ', 'ae'), 'ß', 'ss'), 'þ', 'th'), 'ð', 'd')))), ' ') AS join_key FROM k3)
"""


def _key_sql(col: str) -> str:
    """DuckDB text of the name key of ``col``."""
    s = (
        f"trim(regexp_replace(regexp_replace(regexp_replace(lower({col}), '\\s*\\([^)]*\\)\\s*', ' ', 'g'), "
        f"'[^A-Za-zÀ-ÿ\\s]', ' ', 'g'), '\\s+', ' ', 'g'))"
    )
    t = f"string_split({s}, ' ')"
    ends = f"(CASE WHEN len({t}) >= 2 THEN [{t}[1], {t}[len({t})]] ELSE {t} END)"
    fold = (
        "replace(replace(replace(replace(translate(x, 'àáâãäåçèéêëìíîïñòóôõöùúûüýÿø', "
        "'aaaaaaceeeeiiiinooooouuuuyyo'), 'æ', 'ae'), 'ß', 'ss'), 'þ', 'th'), 'ð', 'd')"
    )
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_sort(list_distinct(list_transform({ends}, lambda x: {fold}))), ' ') END)"


# Reference SQL (DuckDB) for the linked-record queries.
PEOPLE_NAME_KEYS_SQL = f"WITH {_PEOPLE_KEYS_BODY} SELECT id, fullName, join_key FROM rec"

LAUREATES_IN_CATEGORY_SQL = """
SELECT DISTINCT id FROM laureates WHERE len(list_filter(prizes, lambda x: x.category.en = 'Physics')) > 0
"""

FLATTEN_LAUREATES_SQL = r"""
WITH r AS (SELECT DISTINCT ON (id) * FROM laureates),
u AS (SELECT r.*, unnest(range(1, len(prizes) + 1)) AS prize_no FROM r)
SELECT id, CAST(prize_no AS INTEGER) AS prize_no, givenName.en AS given_name, familyName.en AS family_name,
  fullName.en AS full_name, knownName.en AS known_name, gender, birth.date AS birth_date,
  birth.place.city.en AS birth_city, birth.place.country.en AS birth_country, death.date AS death_date,
  CASE WHEN regexp_full_match(prizes[prize_no].awardYear, '[+-]?[0-9]+') THEN TRY_CAST(prizes[prize_no].awardYear AS INTEGER) END AS award_year,
  prizes[prize_no].category.en AS category, prizes[prize_no].motivation.en AS motivation,
  coalesce(list_transform(prizes[prize_no].affiliations, lambda a: a.name.en), []) AS affiliations
FROM u
"""

_PROFILES_KEYED = "pk AS (SELECT *, {key} AS profile_key FROM pr)".format(key=_key_sql("personLabel"))


def _with_profiles(body: str) -> str:
    from linkmart.plans.graph_queries import CATEGORY_PROFILES_SQL

    return f"WITH {_PEOPLE_KEYS_BODY}, pr AS ({CATEGORY_PROFILES_SQL}), {_PROFILES_KEYED} {body}"


MERGE_PEOPLE_SQL = _with_profiles("""
, m AS (SELECT rec.id, pk.*, row_number() OVER (PARTITION BY rec.id ORDER BY personLabel NULLS LAST, person NULLS LAST,
          birthDate NULLS LAST, birthPlaceLabel NULLS LAST, countryLabel NULLS LAST, abstract NULLS LAST) AS rn
        FROM rec JOIN pk ON pk.profile_key = rec.join_key AND rec.join_key <> ''),
f AS (SELECT * FROM m WHERE rn = 1),
a AS (SELECT id, string_agg(birthPlaceLabel, '; ' ORDER BY fr) AS allp FROM
        (SELECT id, birthPlaceLabel, min(rn) AS fr FROM m WHERE birthPlaceLabel IS NOT NULL GROUP BY id, birthPlaceLabel)
      GROUP BY id)
SELECT rec.id, rec.fullName, rec.join_key, f.person AS dbpedia_uri, f.birthDate AS birthDate_dbp,
  f.birthPlaceLabel AS birthPlaceLabel_dbp, f.countryLabel AS countryLabel_dbp, f.abstract AS abstract_dbp,
  a.allp AS birthPlaceLabel_all_dbp
FROM rec LEFT JOIN f ON f.id = rec.id LEFT JOIN a ON a.id = rec.id
""")

NAME_JOIN_COVERAGE_SQL = _with_profiles("""
SELECT count(*) AS records,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pk WHERE pk.personLabel = rec.fullName)) AS exact_matches,
  count(*) FILTER (WHERE rec.join_key <> '' AND EXISTS (SELECT 1 FROM pk WHERE pk.profile_key = rec.join_key)) AS key_matches
FROM rec
""")

NAME_KEY_COLLISIONS_SQL = _with_profiles("""
SELECT profile_key AS join_key, count(DISTINCT person) AS persons, min(person) AS first_person, max(person) AS last_person
FROM pk WHERE profile_key IS NOT NULL AND profile_key <> '' GROUP BY profile_key HAVING count(DISTINCT person) >= 2
""")

_ENTITIES = """
t AS (SELECT DISTINCT * FROM triples),
hum AS (SELECT DISTINCT s AS e FROM t WHERE p = 'http://wd.example.org/prop/direct/P31'
        AND o = 'http://wd.example.org/entity/Q5' AND o_kind = 'iri'),
ek AS (SELECT DISTINCT t.s AS e, {key} AS k FROM t JOIN hum ON hum.e = t.s
       WHERE t.p = 'http://www.w3.org/2000/01/rdf-schema#label' AND t.o_kind = 'literal' AND t.o_lang = 'en'),
ey AS (SELECT DISTINCT s AS e, substr(o, 1, 4) AS y FROM t WHERE p = 'http://wd.example.org/prop/direct/P569'
       AND o_kind = 'literal'),
ry AS (SELECT id, join_key, CASE WHEN regexp_full_match(substr(bd, 1, 4), '[0-9]{{4}}') THEN substr(bd, 1, 4) END AS y FROM rec)
""".format(key=_key_sql("t.o"))

_RECONCILE_BODY = f"""
WITH {_PEOPLE_KEYS_BODY}, {_ENTITIES},
c AS (SELECT DISTINCT ry.id, ek.e, ry.y, EXISTS (SELECT 1 FROM ey WHERE ey.e = ek.e AND ey.y = ry.y) AS agrees
      FROM ry JOIN ek ON ek.k = ry.join_key AND ek.k <> ''),
g AS (SELECT id, count(*) AS n_all, count(*) FILTER (WHERE agrees) AS n_agree,
        min(e) AS e_all, min(e) FILTER (WHERE agrees) AS e_agree FROM c GROUP BY id),
res AS (SELECT rec.id,
  CASE WHEN g.id IS NULL THEN NULL WHEN n_agree > 0 THEN (CASE WHEN n_agree = 1 THEN e_agree END)
       ELSE (CASE WHEN n_all = 1 THEN e_all END) END AS entity_id,
  CASE WHEN g.id IS NULL THEN 'unmatched' WHEN (CASE WHEN n_agree > 0 THEN n_agree ELSE n_all END) = 1 THEN 'matched'
       ELSE 'ambiguous' END AS status
  FROM rec LEFT JOIN g ON g.id = rec.id)
"""

RECONCILE_PEOPLE_SQL = _RECONCILE_BODY + " SELECT id, entity_id, status FROM res"

ENRICH_PEOPLE_SQL = _RECONCILE_BODY + """
, cl AS (SELECT s AS e, p, list_sort(list(DISTINCT o)) AS vals FROM t
         WHERE p LIKE 'http://wd.example.org/prop/direct/P%' GROUP BY s, p)
SELECT res.id, res.entity_id,
""" + ",\n".join(
    f"CASE WHEN status = 'matched' THEN coalesce((SELECT vals FROM cl WHERE cl.e = res.entity_id AND "
    f"cl.p = 'http://wd.example.org/prop/direct/{code}'), []) END AS {col}"
    for code, col in [("P69", "educated_at"), ("P108", "employer"), ("P512", "academic_degree"),
                      ("P166", "award_received"), ("P101", "field_of_work"), ("P737", "influenced_by")]
) + " FROM res"

def _best_entity_sql(candidates: str) -> str:
    """DuckDB text: the best entity per record among the rows ``c0`` of ``candidates``."""
    return f"""WITH {_PEOPLE_KEYS_BODY}, {_ENTITIES}, {candidates},
c1 AS (SELECT id, e, y, max(1.0 - levenshtein(join_key, k) / greatest(length(join_key), length(k))) AS score
       FROM c0 GROUP BY id, e, y),
c2 AS (SELECT c1.*, EXISTS (SELECT 1 FROM ey WHERE ey.e = c1.e AND ey.y = c1.y) AS agrees FROM c1 WHERE score >= 0.8),
top AS (SELECT id, max(score) AS s FROM c2 GROUP BY id),
top2 AS (SELECT c2.id, max(agrees) AS a FROM c2 JOIN top ON top.id = c2.id AND c2.score = top.s GROUP BY c2.id),
best AS (SELECT c2.id, count(*) AS n, min(c2.e) AS e, max(c2.score) AS score FROM c2 JOIN top ON top.id = c2.id AND c2.score = top.s
         JOIN top2 ON top2.id = c2.id AND c2.agrees = top2.a GROUP BY c2.id)
SELECT rec.id, CASE WHEN n = 1 THEN best.e END AS entity_id, best.score,
  CASE WHEN best.id IS NULL THEN 'unmatched' WHEN n = 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM rec LEFT JOIN best ON best.id = rec.id
"""


RECONCILE_PEOPLE_FUZZY_SQL = _best_entity_sql("""
tok AS (SELECT DISTINCT e, k, unnest(string_split(k, ' ')) AS w FROM ek WHERE k <> ''),
freq AS (SELECT w FROM tok GROUP BY w HAVING count(DISTINCT e) <= 50),
rt AS (SELECT DISTINCT id, join_key, y, unnest(string_split(join_key, ' ')) AS w FROM ry WHERE join_key <> ''),
c0 AS (SELECT rt.id, rt.join_key, rt.y, tok.e, tok.k FROM rt JOIN freq ON freq.w = rt.w JOIN tok ON tok.w = rt.w
       UNION SELECT ry.id, ry.join_key, ry.y, ek.e, ek.k FROM ry JOIN ek ON ek.k = ry.join_key AND ry.join_key <> '')
""")

# Every record with every entity, compared one by one.
RECONCILE_PEOPLE_NEAR_SQL = _best_entity_sql(
    "c0 AS (SELECT ry.id, ry.join_key, ry.y, ek.e, ek.k FROM ry, ek WHERE ry.join_key <> '' AND ek.k <> '')"
)


# Cleaning recipe applied to the award records before keying them.
RECORD_CLEANING_RECIPE = [
    {"step": "dedupe", "keys": ["id"]},
    {
        "step": "select",
        "columns": {"id": "id", "givenName.en": "given_name", "familyName.en": "family_name", "birth.date": "birth_date"},
    },
    {"step": "full_name", "given": "given_name", "family": "family_name", "name": "fullName"},
    {"step": "name_key", "source": "fullName", "name": "join_key"},
    {"step": "empty_as_null", "columns": ["join_key"]},
    {
        "step": "add_column",
        "source": "birth_date",
        "name": "birth_year",
        "expr": "CASE WHEN substr(birth_date, 1, 4) RLIKE '^[0-9]{4}$' THEN CAST(substr(birth_date, 1, 4) AS INT) END",
    },
]


def run_apply_recipe(spark: SparkSession, root: str) -> DataFrame:
    """Apply the record-cleaning recipe, save it as JSON, and return the result of
    replaying the saved JSON (identical to the direct application)."""
    from linkmart.operators.linkage import apply_recipe, recipe_from_json, recipe_json
    from linkmart.session import HadoopFS

    out = run_dir(spark, "apply_recipe")
    laureates = _records(spark, root)
    path = f"{out}/recipe.json"
    HadoopFS(spark, out).write_text(path, recipe_json(RECORD_CLEANING_RECIPE))
    steps = recipe_from_json(HadoopFS(spark, out).read_text(path))
    return apply_recipe(laureates, steps)

LINKED_PEOPLE_EXPORT_SQL = f"""
SELECT m.*, r.entity_id, r.status, e.educated_at, e.employer, e.academic_degree, e.award_received,
  e.field_of_work, e.influenced_by
FROM ({MERGE_PEOPLE_SQL}) m JOIN ({RECONCILE_PEOPLE_SQL}) r ON r.id = m.id JOIN ({ENRICH_PEOPLE_SQL}) e ON e.id = m.id
"""
