"""Refreshing the stored people equals exporting the later fetch anew."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkmart.plans.linked_export import refresh_people, store_people
from linkmart.plans.linked_records import linked_people
from linkmart.session import run_dir
from linkmart.sources.tables import published_path, read_published, read_table


def test_refresh(spark, odd):
    records, triples = read_table(spark, odd, "laureates"), read_table(spark, odd, "triples")
    out = run_dir(spark, "test_people_refresh")
    family = F.when(~F.col("id").endswith("2"), F.col("familyName"))
    store_people(records.where("id NOT LIKE '%1'").withColumn("familyName", family), triples, out)
    later = records.where("id NOT LIKE '%3'")

    changes = dict(refresh_people(later, triples, out).select("id", "change").collect())
    assert {i for i, c in changes.items() if c == "added"} == {i for i in changes if i.endswith("1")}
    assert {i for i, c in changes.items() if c == "removed"} == {i for i in changes if i.endswith("3")}
    assert {i for i, c in changes.items() if c == "changed"} <= {i for i in changes if i.endswith("2")}
    renewed = {r.id for r in read_published(spark, out, "renewed").collect()}
    assert renewed == {i for i in changes if i[-1] in "12"}

    stored = spark.read.parquet(f"{published_path(spark, out, 'linked_people')}/people")
    wanted = linked_people(later, triples)
    assert stored.exceptAll(wanted).isEmpty() and wanted.exceptAll(stored).isEmpty()

    assert {r.change for r in refresh_people(later, triples, out).collect()} == {"same"}
    assert read_published(spark, out, "renewed").isEmpty()

    known = later.select(F.min("id")).first()[0]
    refresh_people(later.where(F.col("id") == known), triples.where("p NOT LIKE '%label'"), out)
    assert [r.id for r in read_published(spark, out, "renewed").collect()] == [known]
