"""Readers and writers: positional text, directory sinks, CSV exchange, JSON import,
range layouts and versioned tables. Each test writes into its own new folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmart.plans.documents import DOCUMENT_SCHEMA, ORDER_SCHEMA, documents_in_country, lay_out_documents
from linkmart.plans.linked_records import import_responses
from linkmart.plans.publishing import EBOOKS_SCHEMA, books_per_publisher_bag, count_books_of_year, write_reports
from linkmart.plans.warehouse import create_yearly_totals, refresh_albums
from linkmart.session import HadoopFS
from linkmart.sources.delimited import overwrite_directory, parse_delimited, store_delimited
from linkmart.sources.documents import import_documents, layout_report, read_layout, write_even_layout
from linkmart.sources.records import csv_exchange, read_api_responses
from linkmart.sources.tables import (
    SCHEMAS,
    create_table,
    insert_new_rows,
    publish_table,
    publish_tables,
    publish_together,
    published_path,
    read_published,
)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="linkmart-test-")


def test_positional_fields_ignore_quotes(spark):
    lines = spark.createDataFrame([('1,"A, B",X,2000',), ("3,T",), ("4,,Y,20x0,extra",)], "value string")
    got = [tuple(r) for r in parse_delimited(lines, EBOOKS_SCHEMA).collect()]
    assert got == [("1", '"A', ' B"', None), ("3", "T", None, None), ("4", None, "Y", None)]


def test_new_folder_sink_fails_when_it_exists(spark):
    out = fresh() + "/out"
    df = spark.createDataFrame([("a", None)], "x string, y string")
    store_delimited(df, out)
    assert os.path.exists(out + "/_SUCCESS")
    with pytest.raises(Exception):
        store_delimited(df, out)


def test_replacing_sink_leaves_only_the_new_rows(spark):
    out = fresh() + "/dir"
    overwrite_directory(spark.createDataFrame([("a", None)], "x string, y string"), out)
    assert [r.value for r in spark.read.text(out).collect()] == ["a,\\N"]
    overwrite_directory(spark.createDataFrame([("b", "c"), ("d", "")], "x string, y string"), out)
    for reader in (spark.read, spark.read.option("recursiveFileLookup", "true")):
        assert sorted(r.value for r in reader.text(out).collect()) == ["b,c", "d,"]
    overwrite_directory(spark.createDataFrame([], "x string, y string"), out)
    assert spark.read.text(out).count() == 0


@pytest.mark.parametrize("stop_at", ["write", "second rename"])
def test_replacing_sink_survives_a_stop(spark, monkeypatch, stop_at):
    out = fresh() + "/dir"
    overwrite_directory(spark.createDataFrame([("old",)], "x string"), out)
    failing = spark.range(1).selectExpr("CAST(CAST('not a number' AS INT) AS STRING) AS x")
    rename, calls = HadoopFS.rename, []

    def stopped(fs, src, dst):
        calls.append(dst)
        if len(calls) == 2:
            raise OSError("stopped")
        rename(fs, src, dst)

    if stop_at == "write":
        with pytest.raises(Exception):
            overwrite_directory(failing, out)
        assert [r.value for r in spark.read.text(out).collect()] == ["old"]
    else:
        with monkeypatch.context() as patch:
            patch.setattr(HadoopFS, "rename", stopped)
            with pytest.raises(OSError):
                overwrite_directory(spark.createDataFrame([("new",)], "x string"), out)
        with pytest.raises(Exception):
            overwrite_directory(failing, out)
        assert [r.value for r in spark.read.text(out).collect()] == ["old"]
    overwrite_directory(spark.createDataFrame([("new",)], "x string"), out)
    assert [r.value for r in spark.read.text(out).collect()] == ["new"]


def test_counts_on_empty_input(spark):
    empty = spark.createDataFrame([], EBOOKS_SCHEMA)
    assert [tuple(r) for r in count_books_of_year(empty).collect()] == [(0,)]
    pubs = spark.createDataFrame([], "isbn string, editorial string")
    assert books_per_publisher_bag(pubs).count() == 0
    pubs = spark.createDataFrame([(None, "E"), (None, None), ("1", None)], "isbn string, editorial string")
    assert sorted((tuple(r) for r in books_per_publisher_bag(pubs).collect()), key=str) == sorted([("E", 0), (None, 1)], key=str)


def test_reports_replace_those_of_the_run_before(spark):
    folder = fresh()
    with open(f"{folder}/ebooks.csv", "w") as fh:
        fh.write("1,T,A,2000\n2,,B,2000\n3,U,C,1980\n")
    with open(f"{folder}/publishers.csv", "w") as fh:
        fh.write("1,Bluefin Records\n,Bluefin Records\n3,\n")
    for _ in range(2):
        counts = write_reports(spark, f"{folder}/ebooks.csv", f"{folder}/publishers.csv", f"{folder}/out")
        assert dict(map(tuple, counts.collect())) == {
            "books_of_year": 2, "count_books_of_year": 1, "books_per_publisher": 2, "books_per_publisher_bag": 2, "books_by_publisher": 1,
        }
        read = lambda name: sorted(r.value for r in spark.read.text(f"{folder}/out/{name}").collect())
        assert read("books_of_year") == ["T,A", "\\N,B"] and read("books_per_publisher_bag") == ["Bluefin Records,1", "\\N,1"]


def test_csv_round_trip_is_lossless(spark):
    # Made-up profile texts with separators, quotes, line breaks and blanks.
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["a", "b", "c"]])
    rows = [("x, y", 'say "hi"', "line1\nline2"), ("", None, "  padded  "), ("Ünïcødé", "a\nb", ","), (None, "", '"')]
    df = spark.createDataFrame(rows, schema)
    back = csv_exchange(df, fresh() + "/csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_legacy_documents_import(spark):
    folder = fresh()
    with open(f"{folder}/docs.json", "w") as fh:
        fh.write('{_id: ObjectId("a1"), Address: {Country: \'Spain\'}}\n')
        fh.write("{'_id': 'b2', 'Address': null}\n")
        fh.write("not a document\n")
    docs, rejects = import_documents(spark, folder, DOCUMENT_SCHEMA, legacy=True)
    assert sorted((r["_id"], r["Address"] and r["Address"]["Country"]) for r in docs.collect()) == [("a1", "Spain"), ("b2", None)]
    assert [r[0] for r in rejects.collect()] == ["not a document"]


def test_range_layout_reads_one_bucket(spark):
    docs = spark.createDataFrame(
        [("d1", ("Argentina",)), ("d2", ("Spain",)), ("d3", ("France",)), ("d4", None), ("d5", ("Spain",))], DOCUMENT_SCHEMA
    )
    path = fresh() + "/layout"
    lay_out_documents(docs, path)
    for bucket in os.listdir(f"{path}/data"):
        if not bucket.startswith("bucket="):
            continue
        keys = {r["Address"]["Country"] if r["Address"] else None for r in spark.read.parquet(f"{path}/data/{bucket}").collect()}
        b = int(bucket.split("=")[1])
        assert all((k is None or k < "F") if b == 0 else ("F" <= k < "N") if b == 1 else k >= "N" for k in keys)
    hits = documents_in_country(spark, path, "Spain")
    assert sorted(r["_id"] for r in hits.collect()) == ["d2", "d5"]
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "= 2)" in plan
    laid, key, _ = read_layout(spark, path)
    report = sorted((r.bucket, r.docs, str(r.share_pct), r.min_key, r.max_key) for r in layout_report(laid, key).collect())
    assert report == [(0, 2, "40.00", "Argentina", "Argentina"), (1, 1, "20.00", "France", "France"), (2, 2, "40.00", "Spain", "Spain")]


def test_published_versions_replace_whole_tables(spark):
    root = fresh()
    publish_table(spark.createDataFrame([(1,), (2,)], "x int"), root, "t")
    publish_table(spark.createDataFrame([(3,)], "x int"), root, "t")
    assert [r.x for r in read_published(spark, root, "t").collect()] == [3]


def test_loads_append_new_keys_by_listed_columns(spark):
    table = f"loads_{uuid.uuid4().hex}"
    create_table(spark.createDataFrame([(1, "a", 5), (None, "n", 5)], "x int, y string, z int"), table, fresh() + "/t")
    extract = spark.createDataFrame([("late", 1, "drop"), ("b", 2, "drop"), ("n2", None, "drop")], "y string, x int, w string")
    for _ in range(2):
        insert_new_rows(extract, table, ["x"], ["y", "x"])
        got = sorted(map(tuple, spark.table(table).collect()), key=str)
        assert got == sorted([(1, "a", 5), (None, "n", 5), (2, "b", None)], key=str)


def test_yearly_totals_follow_the_staging_table(spark):
    """The view exists before the load; only albums that the table lacks are added."""
    table, view = f"albums_{uuid.uuid4().hex}", f"years_{uuid.uuid4().hex}"
    day = lambda year: dt.date(year, 5, 1)
    album = lambda pair, year, manager: (pair, "P", "V", "T", day(year), "Pub", manager)
    schema = SCHEMAS["albums"]
    create_table(spark.createDataFrame([album("a", 2013, 1), album("b", 2014, 1)], schema), table, fresh() + "/t")
    create_yearly_totals(spark, view, table)
    assert sorted(map(tuple, spark.table(view).collect())) == [(2013, 1, 1), (2014, 1, 1)]
    later = spark.createDataFrame([album("b", 2014, 9), album("c", 2014, 2), album("d", 2015, 2)], schema)
    for _ in range(2):
        refresh_albums(later, table)
        assert sorted(map(tuple, spark.table(view).collect())) == [(2013, 1, 1), (2014, 2, 2), (2015, 1, 1)]


def test_concurrent_publishing_commits_each_table_alone(spark):
    root = fresh()
    good = {f"t{i}": spark.range(i + 1).toDF("x") for i in range(5)}
    paths = publish_tables(good, root, parallel=3)
    assert sorted(paths) == sorted(good)
    assert [read_published(spark, root, f"t{i}").count() for i in range(5)] == [1, 2, 3, 4, 5]
    failing = spark.range(1).selectExpr("CAST('not a number' AS INT) AS x")
    with pytest.raises(Exception):
        publish_tables({"ok": spark.range(2).toDF("x"), "bad": failing}, root)
    assert read_published(spark, root, "ok").count() == 2
    assert published_path(spark, root, "bad") is None


def test_tables_published_together_appear_together(spark):
    root = fresh()
    publish_together({"a": spark.range(2), "b": spark.range(3)}, root, "pair")
    failing = spark.range(1).selectExpr("CAST('not a number' AS INT) AS x")
    before = published_path(spark, root, "pair")
    with pytest.raises(Exception):
        publish_together({"a": spark.range(9), "b": failing}, root, "pair")
    assert published_path(spark, root, "pair") == before
    assert spark.read.parquet(f"{before}/a").count() == 2


def test_api_responses_become_rows(spark):
    folder = fresh()
    with open(f"{folder}/page1.json", "w") as fh:
        fh.write('{"laureates": [{"id": "1", "givenName": {"en": "Ana"}, "nobelPrizes": [{"awardYear": "1901",'
                 ' "category": {"en": "Physics"}}]}, {"id": "2", "givenName": {"en": "Bo"}, "nobelPrizes": []}]}')
    rows = read_api_responses(spark, folder).collect()
    assert [(r.id, r.givenName.en, len(r.prizes)) for r in rows] == [("1", "Ana", 1), ("2", "Bo", 0)]
    assert rows[0].prizes[0].category.en == "Physics"


def test_responses_become_one_row_per_record(spark):
    """Responses made up for the test; record 1 stands in two of them."""
    folder = fresh()
    files = {
        "phy": '{"laureates": [{"id": "1", "fullName": {"en": " Ana\\tÉ "}, "prizes": [{"awardYear": "1901"}, {}]},\n'
               ' {"id": "2", "gender": "f", "birth": {"date": "1900-00-00"}, "prizes": []}]}',
        "lit": '{"meta": 1, "laureates": [{"id": "1", "fullName": {"en": " Ana\\tÉ "}, "prizes": [{"awardYear": "1901"}, {}]}]}',
        "pea": '{"laureates": null}',
    }
    for code, text in files.items():
        os.makedirs(f"{folder}/saved/response={code}")
        with open(f"{folder}/saved/response={code}/part.json", "w") as fh:
            fh.write(text)
    for _ in range(2):
        got = sorted(map(tuple, import_responses(spark, f"{folder}/saved", f"{folder}/out").collect()))
        assert got == [("1", " Ana\tÉ ", None, None, 2, ["lit", "phy"]), ("2", None, "f", "1900-00-00", 0, ["phy"])]


@pytest.mark.parametrize("countries", [["A"] * 400, [None] * 400, ["A", "B"] * 20 + ["C"] * 300 + [None] * 60, ["A", "B", "C"], []])
def test_even_layout_splits_frequent_keys(spark, countries):
    docs = spark.createDataFrame([(f"d{i:04}", (c,) if c else None) for i, c in enumerate(countries)], DOCUMENT_SCHEMA)
    path = fresh() + "/layout"
    write_even_layout(docs.repartition(5), ["Address.Country", "_id"], 16, path)
    laid, _, _ = read_layout(spark, path)
    rows = [((c or "") , i, b) for i, c, b in laid.select("_id", "Address.Country", "bucket").collect()]
    assert sorted(i for _, i, _ in rows) == [f"d{i:04}" for i in range(len(countries))]
    buckets = [b for *_, b in sorted(rows)]
    assert buckets == sorted(buckets) and all(0 <= b < 16 for b in buckets)
    assert max((buckets.count(b) for b in set(buckets)), default=0) <= -(-2 * len(countries) // 16)
    for country in {"A", "C", "Z"}:
        hits = documents_in_country(spark, path, country)
        assert hits.count() == countries.count(country)
    assert sum(r.docs for r in spark.read.parquet(f"{path}/report").collect()) == len(countries)


def test_legacy_dates_keep_their_clock_time(spark):
    """In a session far from UTC; the document is made up for the test."""
    folder, zone = fresh(), spark.conf.get("spark.sql.session.timeZone")
    with open(f"{folder}/docs.json", "w") as fh:
        fh.write('{_id: ObjectId("a1"), ordered: {"$date": "2020-07-01T03:04:05.000006Z"}}\n')
        fh.write("{_id: 'a2', ordered: ISODate('2020-07-01T03:04:05Z')}\n")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        docs, rejects = import_documents(spark, folder, ORDER_SCHEMA, legacy=True)
        got = sorted(r.ordered for r in docs.select(F.col("ordered").cast("string")).collect())
        assert got == ["2020-07-01 03:04:05", "2020-07-01 03:04:05.000006"] and rejects.isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
