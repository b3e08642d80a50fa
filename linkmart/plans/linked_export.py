"""End-to-end linked-records export, driven by a recipe over several tables.

The job loads the graph once (predicate-partitioned), profiles the category, keys
the award records, merges, reconciles and enriches them, and exports one row per
record as Parquet and as CSV. The ordered steps and their parameters are saved as
JSON beside the export; :func:`replay` runs the same steps from that file.

:func:`store_people` keeps the same rows as a table that :func:`refresh_people` brings up to date with
a later fetch of the records, computing only what is new or changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.operators.linkage import ENRICH_PROPERTIES, recipe_from_json, recipe_json, run_recipe
from linkmart.plans.graph_queries import PROFILE_CATEGORY, PROFILE_LANG, category_profiles, load_triples
from linkmart.plans.linked_records import linked_people, merge_people, people_name_keys, reconcile_records, unique_records
from linkmart.session import HadoopFS
from linkmart.sources.records import export_dataset
from linkmart.sources.tables import publish_table, publish_together, published_path, read_published, read_table

EXPORT_COLUMNS = [
    "id", "fullName", "join_key", "dbpedia_uri", "birthDate_dbp", "birthPlaceLabel_dbp", "countryLabel_dbp",
    "abstract_dbp", "birthPlaceLabel_all_dbp", "entity_id", "status",
    "educated_at", "employer", "academic_degree", "award_received", "field_of_work", "influenced_by",
]

# Steps of this job beyond the general ones.
LINKED_STEPS = {
    "category_profiles": category_profiles,
    "name_keys": people_name_keys,
    "name_keys_and_years": reconcile_records,
    "merge_profiles": merge_people,
}
DEFAULT_STEPS = [
    {"step": "category_profiles", "table": "triples", "into": "profiles", "category": PROFILE_CATEGORY, "lang": PROFILE_LANG},
    {"step": "name_keys", "table": "laureates", "into": "people"},
    {"step": "merge_profiles", "table": "people", "using": {"profiles": "profiles"}},
    {"step": "name_keys_and_years", "table": "laureates", "into": "linked"},
    {"step": "reconcile", "table": "linked", "using": {"triples": "triples"}},
    {"step": "join", "table": "people", "using": {"other": "linked"}, "keys": ["id"]},
    {"step": "enrich", "table": "linked", "using": {"triples": "triples"}, "properties": [list(p) for p in ENRICH_PROPERTIES]},
    {"step": "join", "table": "people", "using": {"other": "linked"}, "keys": ["id"]},
    {"step": "select", "table": "people", "columns": EXPORT_COLUMNS},
]


def linked_people_export(spark: SparkSession, root: str, out_root: str, steps: list[dict] = DEFAULT_STEPS) -> DataFrame:
    """Run the recipe over the tables of ``root``; write its table ``people`` and the recipe under
    ``out_root``; return the exported Parquet table."""
    tables = {
        "laureates": read_table(spark, root, "laureates"),
        "triples": load_triples(read_table(spark, root, "triples"), f"{out_root}/graph"),
    }
    people = run_recipe(tables, steps, LINKED_STEPS)["people"]
    export_dataset(people, f"{out_root}/export_parquet", f"{out_root}/export_csv")
    HadoopFS(spark, out_root).write_text(f"{out_root}/steps.json", recipe_json(steps, LINKED_STEPS))
    return spark.read.parquet(f"{out_root}/export_parquet")


def replay(spark: SparkSession, root: str, steps_path: str, out_root: str) -> DataFrame:
    """Run the recipe saved at ``steps_path`` again, writing under ``out_root``."""
    return linked_people_export(spark, root, out_root, recipe_from_json(HadoopFS(spark, steps_path).read_text(steps_path)))


def record_digests(laureates: DataFrame, triples: DataFrame) -> DataFrame:
    """(id, digest) per record; the digest changes with the record's content and with that of the graph."""
    edge = F.xxhash64(*triples.columns).cast("decimal(38,0)")
    graph = triples.agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(edge))).first()[0]
    digest = F.sha2(F.concat(F.lit(graph), F.to_json(F.struct("*"))), 256)
    return unique_records(laureates).select("id", digest.alias("digest"))


def store_people(laureates: DataFrame, triples: DataFrame, out_root: str) -> DataFrame:
    """Store the export rows of all records, with the digests that a refresh needs; returns the rows."""
    tables = {"people": linked_people(laureates, triples), "fetched": record_digests(laureates, triples)}
    return publish_together(tables, out_root, "linked_people")["people"]


def refresh_people(laureates: DataFrame, triples: DataFrame, out_root: str) -> DataFrame:
    """Bring the stored people up to date with a later fetch of the records and return what changed: per id
    of either fetch ``change`` (added, removed, changed or same) and the name, entity and status now stored.

    Only records that are new or differ from the last fetch are linked again; if the graph differs, all
    are. The new rows, digests and changes appear together; until then the earlier ones stay readable.
    """
    spark = laureates.sparkSession
    stored = published_path(spark, out_root, "linked_people")
    people, known = (spark.read.parquet(f"{stored}/{name}") for name in ("people", "fetched"))
    publish_table(record_digests(laureates, triples), out_root, "fetched")
    fetched = read_published(spark, out_root, "fetched")
    kept = fetched.join(known, ["id", "digest"], "left_semi").select("id")
    renewed = laureates.join(fetched.join(kept, "id", "left_anti"), "id", "left_semi")
    publish_table(linked_people(renewed, triples), out_root, "renewed")
    now = people.join(kept, "id", "left_semi").unionByName(read_published(spark, out_root, "renewed"))

    row = F.struct(*[c for c in people.columns if c != "id"])
    both = people.select("id", row.alias("before")).join(now.select("id", row.alias("after")), "id", "full")
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(F.col("before") == F.col("after"), "same")
        .otherwise("changed")
    )
    changes = both.select("id", change.alias("change"), "after.fullName", "after.entity_id", "after.status")
    return publish_together({"people": now, "fetched": fetched, "changes": changes}, out_root, "linked_people")["changes"]
