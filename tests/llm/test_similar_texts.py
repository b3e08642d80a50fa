"""Near copies and order fingerprints against plain versions, over texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from linkmart.llm import order_minhash, similarity_join


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def plain_classes(texts: list[str]) -> list[int]:
    """The class of every text, from comparing all pairs."""
    sets, classes = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    return classes


def edited_copies(count: int) -> list[str]:
    """Copies of one text with up to five words changed, so that many are near the limit."""
    draw = random.Random(5)
    texts = []
    for _ in range(count):
        words = [f"w{i}" for i in range(80)]
        for place in draw.sample(range(80), draw.randint(0, 5)):
            words[place] = f"x{draw.randint(0, 9999)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [300, 1500, 250_000])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, block):
    """However groups are cut: buckets in blocks, whole buckets, or all members together."""
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    texts = edited_copies(120) + [" ".join(f"v{j}" for j in range(4 * i, 4 * i + 60)) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in similarity_join.similar_documents(docs).collect()}
    want = plain_classes(texts)
    assert len(set(want)) > 20
    assert [got[i] for i in range(len(texts))] == want


def test_one_changed_word_changes_short_texts_alike(spark):
    """Three of ten runs change: 7 of 13 distinct runs are common, and (7 / 13) ** 2 of their pairs."""
    rows = []
    for k in range(200):
        words = [f"{k}-{i}" for i in range(12)]
        rows.append((" ".join(words), " ".join(words[:6] + ["changed"] + words[7:])))
    a, b = (order_minhash.signature(c) for c in ("a", "b"))
    docs = spark.createDataFrame(rows, "a string, b string")
    near = sorted(r[0] for r in docs.select(order_minhash.likeness(a, b)).collect())
    assert abs(sum(near) / len(near) - (7 / 13) ** 2) < 0.03
    assert near[10] > 0.1 and near[-10] < 0.55


def test_moved_halves_are_less_alike_than_their_runs(spark):
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(" ".join(words), " ".join(words[200:] + words[:200]))], "a string, b string")
    near = docs.select(order_minhash.likeness(order_minhash.signature("a"), order_minhash.signature("b"))).first()[0]
    assert 0.2 < near < 0.8


def test_each_id_is_followed_by_the_next_smaller(spark):
    """Also where ids are spread over the whole range of a long."""
    draw = random.Random(3)
    ids = sorted({draw.randint(-(2**63), 2**63 - 1) for _ in range(3000)})
    docs = spark.createDataFrame([(i,) for i in [*ids, *ids[:50], None]], "doc_id long").repartition(5)
    got = {r.id: r.next_id for r in order_minhash.following_ids(docs, "doc_id").collect()}
    assert got == {i: ids[k - 1] for k, i in enumerate(ids)}
