"""Studio spellings, the album staging job, and shares of a year."""

from __future__ import annotations

from linkmart.plans import studios, warehouse
from linkmart.session import run_dir
from linkmart.sources.tables import read_published, read_table


def test_spellings_of_one_studio(spark):
    names = ["Oak Barn"] * 5 + [" OAK barn"] * 2 + ["Barn, Oak", "Café", "cafe", "--", "!", None]
    tracks = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "track_id long, studio string")
    out = run_dir(spark, "studios-test")
    got = {r.studio: (r.fingerprint, r.canonical, r.n_tracks) for r in studios.unify_studio_names(tracks, out).collect()}
    assert got == {
        "Oak Barn": ("barn oak", "Oak Barn", 5),
        " OAK barn": ("barn oak", "Oak Barn", 2),
        "Barn, Oak": ("barn oak", "Oak Barn", 1),
        "Café": ("cafe", "Café", 1),
        "cafe": ("cafe", "Café", 1),
        "--": ("", "--", 1),
        "!": ("", "!", 1),
    }
    rewritten = {r.track_id: r.studio for r in read_published(spark, out, "tracks").collect()}
    assert rewritten == {i: n and got[n][1] for i, n in enumerate(names)}


def test_staging_reports_its_counts_and_replaces_its_tables(spark, sf01):
    albums = read_table(spark, sf01, "albums")
    out = run_dir(spark, "staging-test")
    warehouse.stage_albums_build(albums, out)
    stored = warehouse.stage_albums_build(albums.limit(500), out)
    counts = read_published(spark, out, "albums_counts").collect()
    assert [tuple(r) for r in counts] == [(stored.count(), read_published(spark, out, "albums_rejects").count())]
    assert 0 < stored.count() <= 500


def test_manager_share_of_a_year(spark):
    rows = [("a", 1961, 1), ("b", 1961, 1), ("c", 1961, 2), ("d", 1962, 1)]
    staged = spark.createDataFrame(rows, "pair string, release_year int, manager long").selectExpr(
        "*", "pair as title", "make_date(release_year, 1, 1) as rel_date"
    )
    got = {r.pair: (r.total_albums_year, r.manager_albums_that_year, float(r.pct_year_albums_by_this_manager))
           for r in warehouse.manager_year_share(staged).collect()}
    assert got == {"a": (3, 2, 66.67), "b": (3, 2, 66.67), "c": (3, 1, 33.33), "d": (1, 1, 100.0)}
