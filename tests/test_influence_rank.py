"""Influence scores against the solution of their linear equations."""

from __future__ import annotations

import numpy as np
import pytest

from linkmart.plans.graph_queries import influence_edges, influence_rank
from linkmart.sources.tables import read_table


def solve(edges, damping=0.85):
    names = sorted({name for edge in edges for name in edge})
    place = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for a, b in edges:
        passed[place[b], place[a]] = 1
    leaving = passed.sum(axis=0)
    passed = np.where(leaving > 0, passed / np.maximum(leaving, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - damping * passed, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, scores))


def check(edges_df):
    edges = [tuple(r) for r in edges_df.collect()]
    got = influence_rank(edges_df).collect()
    want = solve(edges)
    assert {r.entity: r.score for r in got} == pytest.approx(want, rel=1e-4)
    assert sum(r.score for r in got) == pytest.approx(1)
    assert all(r.influenced == sum(b == r.entity for _, b in edges) for r in got)


def test_loops_rings_and_stars(spark):
    edges = "ab cc de ed fg gh hf if ji jf zz 1x 2x 3x 4x 5x x1"
    check(spark.createDataFrame([tuple(e) for e in edges.split()], "entity string, ancestor string"))


def test_graph_of_the_tables(spark, sf01):
    check(influence_edges(read_table(spark, sf01, "triples")))


def test_no_edges(spark):
    assert influence_rank(spark.createDataFrame([], "entity string, ancestor string")).isEmpty()
