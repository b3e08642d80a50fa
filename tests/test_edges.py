"""Edge cases and worked examples, on small rows built by each test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from linkmart.functions.names import name_key
from linkmart.functions.numeric import percent_of
from linkmart.operators.analytics import cumulative_count_asof, top_k_with_ties
from linkmart.operators.joins import interval_overlap_pairs, join_any_key, lookup_all, lookup_first
from linkmart.operators import graph
from linkmart.operators.linkage import near_keys, nearest_keys
from linkmart.plans import warehouse
from linkmart.plans.graph_queries import ask_less_populated, category_profiles, transitive_closure

D = dt.date
ALBUM_COLS = "pair string, performer string, format string, title string, rel_date date, publisher string, manager long"


def test_release_gap_example(spark):
    rows = [
        ("A1", "P", "V", "t1", D(1987, 12, 18), "pub", 1),
        ("A2", "P", "V", "t2", D(1988, 2, 15), "pub", 1),
    ]
    stg, _ = warehouse.stage_albums(spark.createDataFrame(rows, ALBUM_COLS))
    got = {r.pair: r.months_since_prev_album for r in warehouse.album_context(stg).collect()}
    assert got == {"A1": None, "A2": 2}


def test_month_ends_are_whole_months(spark):
    df = spark.createDataFrame([(D(2001, 2, 28), D(2001, 1, 31))], "a date, b date")
    assert df.select(F.months_between("a", "b")).first()[0] == 1.0


def test_same_day_releases_look_back_correctly(spark):
    rows = [
        ("A1", "P", "V", "t", D(2000, 1, 1), "pub", 1),
        ("A3", "P", "V", "t", D(2000, 5, 1), "pub", 1),
        ("A2", "P", "V", "t", D(2000, 5, 1), "pub", 1),
        ("B1", "Q", "V", "t", D(2000, 5, 1), "pub", 1),
    ]
    stg, _ = warehouse.stage_albums(spark.createDataFrame(rows, ALBUM_COLS))
    got = {r.pair: r.prev_rel_date for r in warehouse.album_context(stg).collect()}
    assert got == {"A1": None, "A2": D(2000, 1, 1), "A3": D(2000, 5, 1), "B1": None}


@pytest.mark.parametrize("n,d,want", [(23, 160, "14.38"), (1, 37, "2.70"), (3, 37, "8.11"), (12, 152, "7.89"), (12, 827, "1.45"), (1, 0, None)])
def test_exact_percent(spark, n, d, want):
    got = spark.createDataFrame([(n, d)], "n long, d long").select(percent_of("n", "d")).first()[0]
    assert (str(got) if got is not None else None) == want


def test_staging_rejects_conflicting_pairs_and_keeps_repeats(spark):
    rows = [
        ("K1", "P", "V", "t", D(2000, 1, 1), "pub", 1),
        ("K1", "P", "V", "t", D(2000, 1, 1), "pub", 1),
        ("K2", "P", "V", "t", D(2000, 1, 1), "pub", 1),
        ("K2", "P", "V", "other", D(2000, 1, 1), "pub", 1),
        ("K3 ", "P", "v", "t", D(2000, 1, 1), "", 1),
        ("K4", "P", "VV", "t", D(2000, 1, 1), "pub", 1),
    ]
    staged, rejects = warehouse.stage_albums(spark.createDataFrame(rows, ALBUM_COLS))
    assert [r.pair for r in staged.collect()] == ["K1"]
    rules = sorted((r.pair, r.rule) for r in rejects.collect())
    assert rules == [("K2", "primary_key"), ("K2", "primary_key"), ("K3", "not_null:publisher"), ("K4", "length:format")]


def test_cumulative_count_covers_all_albums_and_the_release_day(spark):
    probes = spark.createDataFrame([("P", "A", D(2000, 6, 1))], "performer string, pair string, rel_date date")
    events = spark.createDataFrame(
        [("P", D(2000, 1, 1)), ("P", D(2000, 6, 1)), ("P", D(2001, 1, 1)), ("P", None)], "performer string, rec_date date"
    )
    out = cumulative_count_asof(probes, events, ["performer"], "rel_date", "rec_date", "n").first()
    assert out.n == 2


def test_cumulative_count_never_decreases(spark):
    rnd = random.Random(7)
    albums = [("P", f"A{i}", D(2000, 1, 1) + dt.timedelta(days=rnd.randrange(400))) for i in range(30)]
    recs = [("P", D(2000, 1, 1) + dt.timedelta(days=rnd.randrange(400))) for _ in range(80)]
    probes = spark.createDataFrame(albums, "performer string, pair string, rel_date date")
    events = spark.createDataFrame(recs, "performer string, rec_date date")
    got = sorted((r.rel_date, r.n) for r in cumulative_count_asof(probes, events, ["performer"], "rel_date", "rec_date", "n").collect())
    brute = sorted((a[2], sum(1 for e in recs if e[1] <= a[2])) for a in albums)
    assert got == brute


def test_overlap_touching_ends_and_open_spells(spark):
    spells = spark.createDataFrame(
        [
            ("B", "g", "m1", D(2000, 1, 1), D(2000, 6, 1)),
            ("B", "g", "m2", D(2000, 6, 1), None),
            ("B", "g", "m3", D(1990, 1, 1), D(1991, 1, 1)),
            ("B", "g", "m4", D(2010, 1, 1), D(2005, 1, 1)),
        ],
        "band string, role string, musician string, start_d date, end_d date",
    )
    got = {(r.musician_a, r.musician_b) for r in interval_overlap_pairs(
        spells, ["band", "role"], "musician", "start_d", "end_d", ["musician"]).collect()}
    assert got == {("m1", "m2"), ("m2", "m4")}


def test_overlap_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        s = D(1990, 1, 1) + dt.timedelta(days=rnd.randrange(9000))
        e = None if rnd.random() < 0.3 else s + dt.timedelta(days=rnd.randrange(-100, 3000))
        rows.append(("B", rnd.choice("gd"), f"m{rnd.randrange(25):02d}", s, e))
    df = spark.createDataFrame(rows, "band string, role string, musician string, start_d date, end_d date").distinct()
    got = sorted(tuple(r) for r in interval_overlap_pairs(
        df, ["band", "role"], "musician", "start_d", "end_d", ["musician", "start_d", "end_d"]).collect())
    uniq = sorted(set(rows))
    want = sorted(
        (a[0], a[1], a[2], a[3], a[4], b[2], b[3], b[4])
        for a in uniq for b in uniq
        if a[0] == b[0] and a[1] == b[1] and a[2] < b[2]
        and (a[4] is None or b[3] <= a[4]) and (b[4] is None or a[3] <= b[4])
    )
    assert got == want


def test_top_k_keeps_ties_with_the_kth(spark):
    df = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate([9, 8, 7, 6, 5, 5])], "studio string, n long")
    assert top_k_with_ties(df, "n", 5).count() == 6
    assert top_k_with_ties(df.limit(3), "n", 5).count() == 3


def test_or_join_matches_once_when_both_keys_equal(spark):
    musicians = spark.createDataFrame([("M1",), ("M2",)], "passport string")
    songs = spark.createDataFrame([("s1", "M1", "M1"), ("s2", "M1", "M2"), ("s3", "M2", None)], "title string, writer string, cowriter string")
    got = sorted((r.passport, r.title) for r in join_any_key(musicians, songs, "passport", ["writer", "cowriter"]).collect())
    assert got == [("M1", "s1"), ("M1", "s2"), ("M2", "s2"), ("M2", "s3")]


@pytest.mark.parametrize(
    "name,key",
    [
        ("Alexei A. Abrikosov", "abrikosov alexei"),
        ("Alexei Abrikosov (physicist)", "abrikosov alexei"),
        ("Wilhelm Conrad Röntgen", "rontgen wilhelm"),
        ("J. J. Thomson", "j thomson"),
        ("123", ""),
        ("  Éva\tStraße ", "eva strasse"),
    ],
)
def test_name_key_examples(spark, name, key):
    assert spark.createDataFrame([(name,)], "n string").select(name_key("n")).first()[0] == key


def test_first_and_all_lookups(spark):
    left = spark.createDataFrame([("k",), ("none",), ("",)], "key string")
    right = spark.createDataFrame(
        [("k", 1, None), ("k", 2, "b"), ("k", 3, "a"), ("k", 4, "b"), ("", 5, "e")], "key string, pos int, place string"
    )
    first = {r.key: r.place for r in lookup_first(left, right, "key", ["place"], ["pos"]).collect()}
    assert first == {"k": None, "none": None, "": None}
    joined = {r.key: r.places for r in lookup_all(left, right, "key", "place", ["pos"], "places").collect()}
    assert joined == {"k": "b; a", "none": None, "": None}


def _triples(spark, rows):
    return spark.createDataFrame(
        [(s, p, o, k, lang, "") for s, p, o, k, lang in rows], "s string, p string, o string, o_kind string, o_lang string, o_type string"
    )


def test_optional_label_keeps_the_person(spark):
    kb = "http://kb.example.org/"
    label = "http://www.w3.org/2000/01/rdf-schema#label"
    cat = kb + "resource/Category:Laureates_in_Physics"
    t = _triples(spark, [
        (kb + "p1", kb + "terms/subject", cat, "iri", ""),
        (kb + "p1", label, "Nur Deutsch", "literal", "de"),
        (kb + "p2", kb + "terms/subject", cat, "iri", ""),
        (kb + "p2", kb + "ontology/birthPlace", kb + "x", "iri", ""),
        (kb + "p2", kb + "ontology/birthPlace", kb + "y", "iri", ""),
        (kb + "p2", kb + "ontology/birthPlace", kb + "z", "iri", ""),
        (kb + "x", label, "X", "literal", "en"),
    ])
    rows = sorted(((r.person, r.personLabel, r.birthPlaceLabel, r.countryLabel) for r in category_profiles(t).collect()), key=str)
    assert rows == sorted([(kb + "p1", None, None, None), (kb + "p2", None, None, None), (kb + "p2", None, "X", None)], key=str)


def test_population_comparison(spark):
    kb = "http://kb.example.org/"
    pop = kb + "ontology/populationTotal"
    t = _triples(spark, [(kb + "resource/Spain", pop, "9", "literal", ""), (kb + "resource/France", pop, "10", "literal", ""),
                         (kb + "resource/France", pop, "many", "literal", "")])
    assert ask_less_populated(t).first().answer is True
    assert ask_less_populated(t, "kb:resource/France", "kb:resource/Spain").first().answer is False
    assert ask_less_populated(t, "kb:resource/Spain", "kb:resource/Nowhere").first().answer is False


def test_closure_matches_breadth_first_search(spark):
    rnd = random.Random(11)
    edges = sorted({(f"n{rnd.randrange(12)}", f"n{rnd.randrange(12)}") for _ in range(25)})
    df = spark.createDataFrame(edges, "entity string, ancestor string")
    got = {(r.entity, r.ancestor): r.hops for r in transitive_closure(df).collect()}
    want = {}
    for start in {a for a, _ in edges}:
        frontier, seen, hops = {start}, {}, 0
        while frontier:
            hops += 1
            nxt = {b for a, b in edges if a in frontier}
            new = {b for b in nxt if b not in seen}
            for b in new:
                seen[b] = hops
            frontier = new
        want.update({(start, b): h for b, h in seen.items()})
    assert got == want


def test_unconnected_patterns_need_no_pairing(spark):
    """Edges made up for the test: the second group returns nothing, so it only has to hold."""
    edges = [("kb:a", "kb:p", "kb:b"), ("kb:c", "kb:p", "kb:b"), ("kb:x", "kb:q", "kb:y"), ("kb:y", "kb:r", "kb:z")]
    rows = [(graph.expand(s), graph.expand(p), graph.expand(o), "iri", "", "") for s, p, o in edges]
    triples = spark.createDataFrame(rows * 2, "s string, p string, o string, o_kind string, o_lang string, o_type string")
    found = graph.solutions(triples, [("?s", "kb:p", "?o"), ("?x", "kb:q", "?y"), ("?y", "kb:r", "?z")], ["s"])
    assert sorted(r.s for r in found.collect()) == [graph.expand("kb:a"), graph.expand("kb:c")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    nothing = graph.solutions(triples, [("?s", "kb:p", "?o"), ("?x", "kb:q", "?y"), ("?y", "kb:p", "?z")], ["s"])
    assert nothing.isEmpty()
    with pytest.raises(ValueError):
        graph.solutions(triples, [("?s", "kb:p", "?o"), ("?x", "kb:q", "?y")], ["s", "x"])


def test_near_keys_finds_what_comparing_all_pairs_finds(spark):
    """Random keys and misspellings of them, made up for the test."""
    rng = random.Random(11)
    keys = ["".join(rng.choice("abé ") for _ in range(rng.randint(1, 22))) for _ in range(120)]
    near = []
    for key in keys * 2:
        letters = list(key)
        for _ in range(rng.randint(0, 4)):
            place = rng.randrange(len(letters) + 1)
            letters[place : place + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
        near.append("".join(letters))
    left = spark.createDataFrame([(k,) for k in [*near, "", None]], "join_key string")
    right = spark.createDataFrame([(k,) for k in [*keys, "", None]], "key string")
    pairs = left.where("join_key != ''").distinct().crossJoin(right.where("key != ''").distinct())
    for threshold in (0.6, 0.8):
        score = 1 - F.levenshtein("join_key", "key") / F.greatest(F.length("join_key"), F.length("key"))
        want = sorted(map(tuple, pairs.where(score >= threshold).collect()))
        assert sorted(map(tuple, near_keys(left, right, threshold).collect())) == want and len(want) > 100


def test_nearest_keys_keep_every_best_partner(spark):
    """Names made up for the test: only those without an equal or very close partner are searched widely."""
    left = spark.createDataFrame([("anna lindqvist",), ("anna lindqvost",), ("enne lindqvost",), ("otto",)], "join_key string")
    right = spark.createDataFrame([("anna lindqvist",), ("anna lindqvast",), ("anne lindqvast",)], "key string")
    got = {tuple(r) for r in nearest_keys(left, right).collect()}
    assert got == {
        ("anna lindqvist", "anna lindqvist"),
        ("anna lindqvost", "anna lindqvist"),
        ("anna lindqvost", "anna lindqvast"),
        ("enne lindqvost", "anne lindqvast"),
    }
