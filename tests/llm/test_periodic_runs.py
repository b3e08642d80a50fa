"""Periodic runs against a plain search over every start and period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from linkmart.llm import periodic_runs


def plain_runs(w: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and period of every run; of the periods of one stretch the smallest counts."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j - i >= q and j - i + q >= min_length:
                found.setdefault((i, j + q), q)
            i = max(j, i + 1) if j == i else j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def plain_collapse(w: list[str], runs) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(w) if i not in dropped)


def random_words(rng: random.Random) -> list[str]:
    kind = rng.randrange(4)
    words = [rng.choice("abc"[: 1 + rng.randrange(3)]) for _ in range(rng.randrange(90))]
    if kind == 1:
        words = words[:20] * rng.randrange(1, 6) + words[:7]
    if kind == 2:
        words = (words[:9] * 3 + ["x"]) * 3
    if kind == 3:
        bits = [bin(i).count("1") % 2 for i in range(128)]
        words = [f"w{b}" for b in bits] * 2
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(400)]
    for min_length in (2, 12):
        got = periodic_runs.runs_of_texts([" ".join(t) for t in texts], min_length)
        assert [[tuple(r) for r in g.tolist()] for g in got] == [plain_runs(t, min_length) for t in texts]


@pytest.mark.parametrize("step", [1, 7, 64])
def test_words_may_arrive_in_any_portions(step):
    rng = random.Random(step)
    for _ in range(25):
        words = random_words(rng)
        codes = np.array([hash(w) & 0xFFFFFFFF for w in words], np.uint64)
        catcher = periodic_runs.SquareCatcher(len(words) // 2)
        for i in range(0, len(codes), step):
            catcher.append(codes[i : i + step])
            assert [tuple(r) for r in catcher.runs().tolist()] == plain_runs(words[: i + step])


def test_one_word_very_often():
    (runs,) = periodic_runs.runs_of_texts(["a " * 300_000])
    assert runs.tolist() == [[0, 300_000, 1]]


def test_rows_with_odd_texts(spark):
    texts = [None, "", " \n\t", "one word", "go on " * 30 + "end", "go on " * 30 + "end", "é ü " * 12]
    docs = spark.createDataFrame([(i % 6, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periodic_runs.find_runs(docs.repartition(2))
    assert got.columns == ["doc_id", "text", "runs", "periodic"]
    for r in got.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        assert [tuple(x) for x in r.periodic.runs] == plain_runs(w)
        assert r.periodic.collapsed == plain_collapse(w, plain_runs(w))
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b " * 8 + "stop " + "c d e " * 8 + "halt " + "x " * 24
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.summarise_runs(periodic_runs.find_runs(docs)).collect()}
    assert tuple(got[1])[1:6] == (3, 17, 24, 3, 8000)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,16,2\n17,24,3\n42,24,1\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"a b stop c d e halt x").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2])[1:] == (0, None, None, None, None, nothing, nothing)
