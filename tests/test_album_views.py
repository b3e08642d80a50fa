"""The album views over four albums made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from linkmart.plans import warehouse

DAY = dt.date


@pytest.fixture(scope="module")
def albums(spark):
    rows = [
        ("a1", "A", "One", DAY(2000, 1, 15), 2000, "P", 1),
        ("a2", "A", "Two", DAY(2000, 3, 20), 2000, "P", 2),
        ("a3", "A", "Three", DAY(2001, 3, 19), 2001, "Q", 1),
        ("b1", "B", "One", DAY(2000, 5, 5), 2000, "P", 1),
    ]
    names = "pair string, performer string, title string, rel_date date, release_year int, publisher string, manager long"
    return spark.createDataFrame(rows, names)


def test_context(albums):
    """Gaps are rounded to the nearest month: a day short of a year is 12."""
    got = {r.pair: tuple(r)[7:] for r in warehouse.album_context(albums).collect()}
    assert got == {
        "a1": (None, None, 3, 2, 2, 1),
        "a2": (DAY(2000, 1, 15), 2, 3, 2, 1, 0),
        "a3": (DAY(2000, 3, 20), 12, 1, 0, 1, 0),
        "b1": (None, None, 3, 2, 2, 1),
    }


def test_shares(albums):
    years = {r.pair: (r[5], r[6], float(r[7])) for r in warehouse.manager_year_share(albums).collect()}
    third = pytest.approx(100 / 3, abs=0.01)
    assert years["a1"] == (3, 2, pytest.approx(200 / 3, abs=0.01)) and years["a2"] == (3, 1, third)
    pairs = {(r.manager, r.publisher): (*r[2:5], float(r[5]), float(r[6])) for r in warehouse.manager_publisher_shares(albums).collect()}
    assert pairs[(1, "Q")] == (1, 3, 1, third, 100) and pairs[(2, "P")] == (1, 1, 3, 100, third)


def test_tracks(spark, albums):
    tracks = [("a1 ", DAY(1999, 1, 1)), ("a1", DAY(2000, 2, 1)), ("b1", DAY(2001, 1, 1)), ("none", DAY(1990, 1, 1))]
    got = warehouse.album_tracks_info(albums, spark.createDataFrame(tracks, "pair string, rec_date date")).collect()
    assert {r.pair: (r.tracks_in_album, r[-1]) for r in got} == {"a1": (2, 1), "a2": (0, 2), "a3": (0, 2), "b1": (1, 0)}
