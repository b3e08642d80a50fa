"""Whitening against numpy's dense eigenvectors. All vectors are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from linkmart.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, n int, place string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, i, "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("dim,count", [(1, 4), (5, 16), (40, 6), (150, 8)])
def test_eigenpairs_of_close_values(dim, count):
    rng = np.random.default_rng(dim)
    data = rng.standard_normal((5 * dim, dim)) * np.linspace(1, 1.5, dim)
    matrix = data.T @ data / len(data)
    values, vectors = wh.leading_eigenpairs(lambda m: matrix @ m, dim, count)
    want = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert values == pytest.approx(want, rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


@pytest.mark.parametrize("diagonal", [[0.0] * 9, [1.0] * 9, [5.0] * 3 + [0.0] * 30])
def test_eigenpairs_of_repeated_values(diagonal):
    values, _ = wh.leading_eigenpairs(lambda m: np.diag(diagonal) @ m, len(diagonal), 4)
    assert values == pytest.approx(sorted(diagonal, reverse=True)[:4], abs=1e-12)


def test_minres_solves_each_column():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((12, 12)))[0]
    matrix = turn @ np.diag([-3, -2, -1, 1, 2, 3] * 2) @ turn.T
    right = np.column_stack([rng.standard_normal((12, 3)), np.zeros(12)])
    assert matrix @ wh.minres(lambda m: matrix @ m, right, 6) == pytest.approx(right, abs=1e-10)


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 20)) * np.linspace(1, 4, 20) + 3).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 3, [math.nan] * 20, [None] + [1.0] * 19, [math.inf] * 20, good[0], good[0]]
    got = wh.whitened_components(table(spark, odd + good), "vec_id", "embedding", 6).collect()
    x = np.floor(np.array(good, np.float64) * 64).astype(int) + 1_000_000
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    rows = defaultdict(dict)
    for r in got:
        rows[r.vec_id][r.component] = r
    assert sorted(rows) == list(range(6, 308)) and {len(v) for v in rows.values()} == {6}
    whitened = np.array([[rows[i + 8][k].whitened for k in range(1, 7)] for i in range(300)])
    want = (x - sums / n) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    assert np.abs(whitened) == pytest.approx(np.abs(want), abs=1e-8)
    first = rows[8][1]
    assert first.n == n and first.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[0], sums))
    assert first.explained == pytest.approx(values[-1] / values.sum()) and first.identity_error < 1e-10
    assert rows[6][2][4:] == rows[8][2][4:]


def test_tables_without_variation(spark):
    assert wh.whitened_components(table(spark, []), "vec_id", "embedding").count() == 0
    assert wh.whitened_components(table(spark, [None, []]), "vec_id", "embedding").count() == 0
    assert wh.whitened_components(table(spark, [[1.0, 2.0]] * 5), "vec_id", "embedding").count() == 0
    line = wh.whitened_components(table(spark, [[1.0, 2.0], [2.0, 2.0], [2.0, 2.0]]), "vec_id", "embedding").collect()
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([1, 1, 1]) and line[0].component == 1
    huge = wh.whitened_components(table(spark, [[1e38, 0.0], [-1e38, 1.0]]), "vec_id", "embedding").collect()
    assert len(huge) == 2 and huge[0].deviation is None
