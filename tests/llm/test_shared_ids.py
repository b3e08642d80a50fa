"""Rows that share an id, lack one, or bring columns of the names that operators use. All made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from linkmart.llm import line_dedup, mixing, quality_rules, repeated_passages, similarity_join

WORDS = [f"w{i}" for i in range(200)]


def text(first: int, last: int) -> str:
    return " ".join(WORDS[first:last])


def test_one_copy_of_a_repeated_row_keeps_its_text(spark):
    rows = [(1, text(0, 40)), (1, text(0, 40)), (2, text(0, 40)), (3, text(100, 140)), (3, text(50, 90) + " " + text(100, 130))]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = Counter((r.doc_id, r.kept) for r in got)
    # Of the texts of id 3, the one that comes first in text order is the earlier one.
    assert kept == Counter([(1, text(0, 40)), (1, ""), (2, ""), (3, text(100, 140)), (3, text(50, 90))])


def test_lines_go_from_their_own_text_only(spark):
    rows = [(i, f"own {i}\nshared notice", f"s{i}") for i in range(12)] + [(5, "own\nprecious", "s5"), (None, "x\nshared notice", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns({"removed_lines": F.lit("a"), "removed_from": F.lit("b"), "n_lines_removed": F.lit(7)})
    got = line_dedup.drop_boilerplate(docs, min_sites=12)
    assert got.columns == docs.columns
    texts = Counter((r.doc_id, r.text) for r in got.collect())
    assert texts[5, "own\nprecious"] == 1 and texts[5, "own 5"] == 1 and texts[None, "x\nshared notice"] == 1


def test_each_text_of_an_id_has_its_links(spark):
    rows = [(1, text(0, 60)), (7, text(0, 60)), (7, text(100, 160)), (9, text(100, 161)), (12, text(61, 99)), (12, text(61, 99))]
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(1, 1): 1, (7, 1): 2, (9, 1): 1, (12, 12): 2})


def test_links_at_exactly_three_quarters(spark):
    """Sets of 21 and 28 shingles, the smaller within the larger; with one word more there is no link."""
    rows = [(1, text(0, 25)), (2, text(0, 32)), (3, text(100, 125)), (4, text(100, 133))]
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_mix_takes_whole_texts(spark):
    rows = [(i if i % 9 else None, "line\n" * (3 + i % 5), f"s{i % 3}", "size", "take") for i in range(300)]
    rows += [(1000 + i, "long " * 900, f"s{i}", "size", "take") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, take string")
    mixed = mixing.mix_documents(docs, pass_col="pass")
    assert mixed.columns == [*docs.columns, "pass"]
    got = mixed.collect()
    assert {r.text for r in got} <= {r[1] for r in rows} and any(r.doc_id is None for r in got)
    plan = mixing.plan_mix(docs).collect()
    taken = Counter()
    for r in got:
        taken[r.source] += len(r.text.split())
    targets = {r.target for r in plan}
    assert all(min(abs(n - t) for t in targets) <= 7 for n in taken.values())
    assert abs(sum(taken.values()) - sum(r.taken for r in plan)) <= 3 * 7


def test_other_scripts_are_not_judged_by_stop_words(spark):
    clean = "Сегодня утром мы пошли в старый парк и долго смотрели на тихую реку под мостом"
    nonsense = "blorf quizzle wump dratch fendle gorp hixel jandor klim lopper mindle norp"
    docs = spark.createDataFrame([(1, clean), (2, nonsense)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.measure_quality(docs).collect()} == {1: True, 2: False}
