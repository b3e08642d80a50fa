"""Deletes over several tables keep every declared reference whole. Rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkmart.operators.constraints import Reference, delete_rows

REFERENCES = [
    Reference("album", "band", "band", "name", "cascade"),
    Reference("track", "album", "album", "code", "cascade"),
    Reference("tour", "band", "band", "name", "set null"),
    Reference("prize", "track", "track", "id", "restrict"),
    Reference("band", "parent", "band", "name", "set null"),
]


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    return {
        "band": make([("A", None), ("B", "A"), ("C", "A"), (None, "B")], "name string, parent string"),
        "album": make([("a1", "A"), ("a2", "A"), ("b1", "B"), ("x", None)], "code string, band string"),
        "track": make([(1, "a1"), (2, "a2"), (3, "b1"), (4, None), (5, "b1")], "id int, album string"),
        "tour": make([("T1", "A"), ("T1", "A"), ("T2", "B"), ("T3", None)], "title string, band string"),
        "prize": make([("gold", 3), ("iron", 3), ("none", None)], "title string, track int"),
    }


def content(tables):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def test_cascade_reaches_every_level(tables):
    new, requests = delete_rows(tables, REFERENCES, "band", "name", F.col("name") == "A")
    assert [tuple(r) for r in requests.collect()] == [("A", False)]
    assert content(new) == {
        "band": [("B", None), ("C", None), (None, "B")],
        "album": [("b1", "B"), ("x", None)],
        "track": [(3, "b1"), (4, None), (5, "b1")],
        "tour": [("T1", None), ("T1", None), ("T2", "B"), ("T3", None)],
        "prize": content(tables)["prize"],
    }


def test_a_reference_two_levels_down_refuses_the_request(tables):
    """The prize for a track of B's album keeps B with all that depends on it; A and C go."""
    new, requests = delete_rows(tables, REFERENCES, "band", "name", F.col("name").isin("A", "B", "C"))
    assert dict(map(tuple, requests.collect())) == {"A": False, "B": True, "C": False}
    left = content(new)
    assert left["band"] == [("B", None), (None, "B")] and left["track"] == [(3, "b1"), (4, None), (5, "b1")]


def test_one_refusal_may_refuse_everything(tables):
    new, requests = delete_rows(tables, REFERENCES, "band", "name", F.lit(True), whole=True)
    assert requests.where("refused").count() == 1 and content(new) == content(tables)


def test_conditions_that_are_null_delete_nothing(tables):
    new, requests = delete_rows(tables, REFERENCES, "band", "name", F.col("parent") == "nobody")
    assert requests.isEmpty() and content(new) == content(tables)


def test_rings_of_cascades_are_refused(tables):
    ring = [*REFERENCES, Reference("band", "name", "track", "id", "cascade")]
    with pytest.raises(ValueError, match="ring"):
        delete_rows(tables, ring, "band", "name", F.lit(True))
