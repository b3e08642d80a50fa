"""The quality classifier against a plain version and on labelled texts, all made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkmart.llm import quality_classifier as qc
from linkmart.llm.text import read_table


def made_up(n: int, seed: int = 0) -> list[tuple[int, str, int]]:
    """Plain sentences marked 1; shouted ones and ones with a repeated word marked 0."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice("aeioubdglmnrst") for _ in range(rng.randint(2, 7))) for _ in range(40)]
        bad = i % 4 == 0
        if bad:
            words = [w.upper() + "!!" for w in words] if i % 8 else words[:2] * 3 + [words[3]] * 30
        rows.append((i, " ".join(words), int(not bad)))
    return rows


def plain_features(text: str | None) -> int:
    """How many features a text has, counted word by word."""
    words = (text or "").split()
    runs = sum(max(len(w) + 3 - n, 0) for w in words for n in range(3, 6))
    # A run that begins with the blank before a word and ends with the one after it is counted once.
    return 1 + len(words) + max(len(words) - 1, 0) + runs


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["one two  two\nthree", None, "", "é", "a\tlonger text with ünicode 🙂 words", "one two  two\nthree"]
    bags = [[] for _ in texts]
    for buckets, text in qc.features(texts):
        for b, i in zip(buckets.tolist(), text.tolist(), strict=True):
            bags[i].append(b)
    alone = [sorted(b for found, _ in qc.features([t]) for b in found.tolist()) for t in texts]
    assert [sorted(b) for b in bags] == alone
    assert [len(b) for b in bags] == [plain_features(t) for t in texts]
    assert bags[0].count(qc.AGAIN) == 1 and bags[0] == bags[5]


def test_score_is_the_softmax_of_the_mean_vector():
    weights = np.random.default_rng(0).standard_normal(qc.BUCKETS)
    texts = ["some words here", "", None, "some words here"]
    want = []
    for t in texts:
        bag = np.concatenate([b for b, _ in qc.features([t])])
        want.append(1 / (1 + np.exp(-weights[bag].mean())))
    assert qc.scores(texts, weights) == pytest.approx(want)
    assert len(qc.scores([], weights)) == 0


def test_learns_from_labels_and_handles_odd_rows(spark):
    rows = made_up(400)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:300]] + [(1, None), (2, 7), (None, 1)], "doc_id long, mark int")
    docs = docs.union(docs.limit(1)).union(spark.createDataFrame([(None, None, None), (900, "", None)], docs.schema))
    sample = qc.sample_texts(docs, labels, "doc_id", "text", "mark")
    assert len(sample) == 300
    weights = qc.train(sample["text"].tolist(), sample["label"].tolist())
    got = docs.withColumn("found", qc.score_quality(docs, weights)).collect()
    assert len(got) == 403 and all(0 <= r.found <= 1 for r in got)
    new = {i: q for i, _, q in rows[300:]}
    right = [(r.found >= qc.GOOD) == new[r.doc_id] for r in got if r.doc_id in new]
    assert np.mean(right) > 0.95
    nothing = qc.train([], [])
    assert set(qc.scores(["any text", None], nothing)) == {0.5}
    assert docs.limit(0).withColumn("found", qc.score_quality(docs, weights)).count() == 0


def test_held_out_documents(spark, sf01):
    """Labels of documents that training never saw."""
    labels = read_table(spark, sf01, "labels").where(F.col("quality").isNotNull())
    got = qc.run_quality_classifier(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.9
