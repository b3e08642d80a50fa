"""Properties on generated rows: each rewritten operator equals its naive form.

Rows are small and drawn by Hypothesis with NULLs, repeated keys and repeated rows;
every expected result is computed in plain Python from the same rows.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkmart.functions.text import like_pattern_contains
from linkmart.operators.analytics import (
    cumulative_count_asof,
    previous_in_order,
    single_valued_groups,
    top_k_with_ties,
    two_sided_share,
)
from linkmart.operators.constraints import delete_cascade, delete_set_null
from linkmart.operators.joins import interval_overlap_pairs, join_any_key, lookup_all, lookup_first, point_in_interval
from linkmart.operators.skew import salted_join
from linkmart.plans.florist import substitute_chains

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))


def ordered(rows) -> list[tuple]:
    """Rows as sorted tuples, NULLs first in each position."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


days = st.one_of(st.none(), st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2000, 1, 8)))


@SETTINGS
@given(
    left=st.lists(keys, max_size=8),
    right=st.lists(st.tuples(st.integers(0, 5), keys, keys), max_size=8),
)
def test_any_key_join_equals_or_join(spark, left, right):
    l_rows = [(i, k) for i, k in enumerate(left)]
    r_rows = list(right)
    ldf = spark.createDataFrame(l_rows, "lid int, k string")
    rdf = spark.createDataFrame(r_rows, "rid int, a string, b string")
    got = ordered(join_any_key(ldf, rdf, "k", ["a", "b"]).select("lid", "rid", "a", "b").collect())
    want = ordered(
        (lid, rid, a, b) for lid, k in l_rows for rid, a, b in r_rows if k is not None and (k == a or k == b)
    )
    assert got == want


@SETTINGS
@given(
    probes=st.lists(st.tuples(keys, days), max_size=8),
    events=st.lists(st.tuples(keys, days), max_size=12),
)
def test_count_as_of_equals_correlated_count(spark, probes, events):
    p_rows = [(i, k, d) for i, (k, d) in enumerate(probes)]
    pdf = spark.createDataFrame(p_rows, "pid int, k string, d date")
    edf = spark.createDataFrame(events, "k string, e date")
    got = {r.pid: r.n for r in cumulative_count_asof(pdf, edf, "k", "d", "e", "n").collect()}
    want = {
        pid: sum(1 for ek, e in events if k is not None and ek == k and d is not None and e is not None and e <= d)
        for pid, k, d in p_rows
    }
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(keys, days), max_size=12))
def test_previous_row_equals_sorted_scan(spark, rows):
    data = [(i, k, d) for i, (k, d) in enumerate(rows) if d is not None]
    df = spark.createDataFrame(data, "id int, k string, d date")
    got = {r.id: r.prev for r in previous_in_order(df, "k", "d", "id", "prev").collect()}
    want = {}
    for key in {k for _, k, _ in data}:
        ordered = sorted((d, i) for i, k, d in data if k == key)
        for pos, (d, i) in enumerate(ordered):
            want[i] = ordered[pos - 1][0] if pos else None
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(0, 4), max_size=12), k=st.integers(1, 4))
def test_top_k_keeps_every_tie(spark, values, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = sorted(r.id for r in top_k_with_ties(df, "v", k).collect())
    ranked = sorted(values, reverse=True)
    cutoff = ranked[k - 1] if len(ranked) >= k else None
    want = sorted(i for i, v in enumerate(values) if cutoff is None or v >= cutoff)
    assert got == want


@SETTINGS
@given(
    left=st.lists(keys, max_size=8),
    right=st.lists(st.tuples(keys, st.one_of(st.none(), st.sampled_from(["x", "y", "z"])), st.integers(0, 3)), max_size=10),
)
def test_lookups_keep_every_left_row(spark, left, right):
    ldf = spark.createDataFrame([(i, k) for i, k in enumerate(left)], "lid int, k string")
    rdf = spark.createDataFrame(right, "k string, v string, o int")
    first = {r.lid: r.v for r in lookup_first(ldf, rdf, "k", ["v"], ["o", "v"]).collect()}
    assert sorted(first) == list(range(len(left)))
    for lid, k in enumerate(left):
        matches = ordered((o is None, o, v is None, v) for rk, v, o in right if k is not None and rk == k)
        assert first[lid] == (matches[0][3] if matches else None)
    every = lookup_all(ldf, rdf, "k", "v", ["o"], "vs")
    assert every.count() == len(left)


@SETTINGS
@given(
    parents=st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3", "p4"]), st.booleans()), max_size=6),
    children=st.lists(st.tuples(st.integers(0, 9), keys.map(lambda k: None if k is None else "p" + str("abcd".index(k) + 1))), max_size=10),
)
def test_deletes_leave_no_orphans(spark, parents, children):
    pdf = spark.createDataFrame(parents, "id string, gone boolean")
    cdf = spark.createDataFrame(children, "cid int, ref string")
    deleted = {pid for pid, gone in parents if gone}
    new_p, new_c = delete_cascade(pdf, cdf, "id", "ref", F.col("gone"))
    assert sorted(r.cid for r in new_c.collect()) == sorted(c for c, ref in children if ref not in deleted)
    assert sorted(r.id for r in new_p.collect()) == sorted(p for p, gone in parents if not gone)
    _, cleared = delete_set_null(pdf, cdf, "id", "ref", F.col("gone"))
    got = ordered((r.cid, r.ref) for r in cleared.collect())
    assert got == ordered((c, None if ref in deleted else ref) for c, ref in children)


def _like_contains(text: str, pattern: str) -> bool:
    """LIKE '%pattern%' on upper-cased text, read by hand: % any run, _ one character."""
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern.upper())
    return re.search(rx, text.upper(), re.DOTALL) is not None


texts = st.text(alphabet="ab%_\\ ", max_size=6)


@SETTINGS
@given(pairs=st.lists(st.tuples(texts, texts), min_size=1, max_size=10))
def test_like_containment_equals_hand_matcher(spark, pairs):
    df = spark.createDataFrame(pairs, "t string, p string")
    got = [r.m for r in df.select(like_pattern_contains("t", "p").alias("m")).collect()]
    assert got == [_like_contains(t, p) for t, p in pairs]


@SETTINGS
@given(
    left=st.lists(st.tuples(st.sampled_from(["h", "h", "h", "c"]), st.integers(0, 5)), max_size=14),
    right=st.lists(st.tuples(st.sampled_from(["h", "c", "e"]), st.integers(0, 5)), max_size=6),
    how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]),
)
def test_salted_join_equals_plain_join(spark, left, right, how):
    ldf = spark.createDataFrame(left, "k string, x int")
    rdf = spark.createDataFrame(right, "rk string, y int")
    residual = F.col("x") <= F.col("y")
    split = salted_join(ldf, rdf, ["k"], ["rk"], residual, how, salts=4)
    plain = ldf.join(rdf, (ldf["k"] == rdf["rk"]) & residual, how)
    assert ordered(split.collect()) == ordered(plain.collect())


spread_days = st.dates(min_value=dt.date(1999, 11, 1), max_value=dt.date(2002, 2, 1))
open_end = st.one_of(st.none(), spread_days)


@SETTINGS
@given(
    points=st.lists(st.tuples(keys, spread_days), max_size=8),
    spans=st.lists(st.tuples(keys, spread_days, open_end), max_size=8),
)
def test_point_in_interval_equals_nested_loop(spark, points, spans):
    p_rows = [(i, k, at) for i, (k, at) in enumerate(points)]
    s_rows = [(j, k, s, e) for j, (k, s, e) in enumerate(spans)]
    pdf = spark.createDataFrame(p_rows, "pid int, k string, at date")
    sdf = spark.createDataFrame(s_rows, "sid int, sk string, s date, e date")
    got = ordered(point_in_interval(pdf, sdf, ["k"], ["sk"], "at", "s", "e").select("pid", "sid").collect())
    want = ordered(
        (pid, sid)
        for pid, k, at in p_rows
        for sid, sk, s, e in s_rows
        if k is not None and k == sk and s <= at and (e is None or e > at)
    )
    assert got == want


@SETTINGS
@given(spells=st.lists(st.tuples(st.sampled_from(["a", "b"]), spread_days, open_end), max_size=9))
def test_overlap_pairs_equal_nested_loop(spark, spells):
    rows = [(i, k, s, e) for i, (k, s, e) in enumerate(spells)]
    df = spark.createDataFrame(rows, "id int, k string, s date, e date")
    got = ordered(interval_overlap_pairs(df, ["k"], "id", "s", "e", ["id"]).select("id_a", "id_b").collect())
    want = ordered(
        (ia, ib)
        for ia, ka, sa, ea in rows
        for ib, kb, sb, eb in rows
        if ka == kb and ia < ib and (ea is None or sb <= ea) and (eb is None or sa <= eb)
    )
    assert got == want


def _walk(pointers: dict, start: str) -> tuple[str, int, bool]:
    """Follow substitutes one by one until a flower without one, a substitute that is
    no flower, or a repeat: (last distinct flower, flowers visited, repeated)."""
    seen = [start]
    while True:
        s = pointers.get(seen[-1])
        if s is None or s not in pointers:
            return seen[-1], len(seen), False
        if s in seen:
            return seen[-1], len(seen), True
        seen.append(s)


@st.composite
def substitute_graphs(draw):
    """Flowers f0..fn-1 as a long tail into a cycle, plus random extra pointers,
    self-substitutes and substitutes that are no flower."""
    n = draw(st.integers(1, 40))
    cycle = draw(st.integers(0, min(n, 8)))
    pointers = {}
    for i in range(n):
        if i < n - cycle:
            pointers[f"f{i}"] = f"f{i + 1}" if i + 1 < n else None
        else:
            pointers[f"f{i}"] = f"f{n - cycle + (i - (n - cycle) + 1) % cycle}"
    for name in draw(st.lists(st.sampled_from(sorted(pointers)), max_size=6)):
        pointers[name] = draw(st.one_of(st.none(), st.just(name), st.just("ghost"), st.sampled_from(sorted(pointers))))
    return pointers


LONG_TAIL_INTO_CYCLE = {**{f"t{i}": f"t{i + 1}" for i in range(30)}, "t30": "c0", "c0": "c1", "c1": "c2", "c2": "c0"}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(pointers=substitute_graphs())
@example(pointers=LONG_TAIL_INTO_CYCLE)
def test_substitute_chains_equal_walks(spark, pointers):
    flores = spark.createDataFrame(sorted(pointers.items()), "nombre_flor string, flor_sustituta string")
    got = {r.nombre_flor: (r.end_flor, r.length, r.cycles) for r in substitute_chains(flores).collect()}
    assert got == {k: _walk(pointers, k) for k in pointers}


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.one_of(st.none(), st.sampled_from(["x", "y"]))), max_size=14))
def test_two_sided_share_equals_counting(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    got = ordered(two_sided_share(df, "a", "b").select("a", "b", "cnt", "total_a", "total_b").collect())
    pairs = {(a, b) for a, b in rows if a is not None and b is not None}
    want = ordered(
        (
            a,
            b,
            sum(1 for r in rows if r == (a, b)),
            sum(1 for ra, _ in rows if ra == a),
            sum(1 for _, rb in rows if rb == b),
        )
        for a, b in pairs
    )
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3"]), st.one_of(st.none(), st.sampled_from(["p", "q"]))), max_size=12))
def test_single_valued_groups_equal_set_check(spark, rows):
    df = spark.createDataFrame(rows, "k string, v string")
    got = ordered(single_valued_groups(df, "k", "v", "value", "n").collect())
    want = []
    for k in {k for k, _ in rows}:
        values = {v for rk, v in rows if rk == k and v is not None}
        if len(values) == 1:
            want.append((k, values.pop(), sum(1 for rk, _ in rows if rk == k)))
    assert got == ordered(want)


@SETTINGS
@given(
    left=st.lists(keys, max_size=6),
    right=st.lists(st.tuples(keys, st.one_of(st.none(), st.sampled_from(["x", "y", "z"])), st.one_of(st.none(), st.integers(0, 3))), max_size=10),
)
def test_all_matches_join_in_first_seen_order(spark, left, right):
    ldf = spark.createDataFrame([(i, k) for i, k in enumerate(left)], "lid int, k string")
    rdf = spark.createDataFrame(right, "k string, v string, o int")
    got = {r.lid: r.vs for r in lookup_all(ldf, rdf, "k", "v", ["o"], "vs").collect()}
    for lid, k in enumerate(left):
        first = {}
        for rk, v, o in right:
            if k is not None and rk == k and v is not None:
                pos = (o is None, o if o is not None else 0)
                first[v] = min(first.get(v, pos), pos)
        ordered_values = [v for v, _ in sorted(first.items(), key=lambda item: (item[1], item[0]))]
        assert got[lid] == ("; ".join(ordered_values) if ordered_values else None)
