"""Typed values of the legacy document syntax."""

from __future__ import annotations

import datetime as dt

from linkmart.sources.documents import parse_documents

SCHEMA = "_id string, n long, at timestamp, note string, Address struct<Country string>"


def test_wrappers_are_values_and_text_stays(spark):
    # Made-up documents.
    good = [
        """{"_id": {"$oid": "a1"}, "n": {"$numberLong": "5"}, "at": {"$date": "2020-01-02T03:04:05Z"}, "note": "see Timestamp(5) now", "Address": null}""",
        """{_id: ObjectId('b (2)'), n: NumberLong("6"), at: ISODate("2020-01-02T03:04:05Z"), note: 'say \\'NumberInt(1)\\'', Address: {Country: 'Spain'}}""",
        """{"_id": "c", "n": 7, "note": "{\\"$oid\\": \\"x\\"}"}""",
    ]
    bad = ["""{"_id": ObjectId("d"), "n": NumberLong("1")""", """{"_id": "e", "n": NumberLong("many")}"""]
    lines = spark.createDataFrame([(x,) for x in [*good, *bad, " "]], "value string")
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = [tuple(r) for r in parse_documents(lines, schema, legacy=True).collect()]
    at = dt.datetime.fromtimestamp(dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    assert rows == [
        ("a1", 5, at, "see Timestamp(5) now", None, None),
        ("b (2)", 6, at, "say 'NumberInt(1)'", ("Spain",), None),
        ("c", 7, None, '{"$oid": "x"}', None, None),
        (None, None, None, None, None, bad[0]),
        (None, None, None, None, None, bad[1]),
    ]
