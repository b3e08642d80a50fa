"""Each corpus operator against a plain version, over small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkmart.llm.components import connected_components
from linkmart.llm import (
    language_id,
    line_dedup,
    mixing,
    order_minhash,
    personal_data,
    piece_encoding,
    quality_rules,
    repeated_passages,
    similarity_join,
    web_archive,
)
from linkmart.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"
BASE = [f"word{i}" for i in range(60)]
TEXTS = [
    " ".join(BASE),
    " ".join(BASE),
    " ".join(BASE[:30] + ["changed"] + BASE[31:]),
    "intro " + " ".join(BASE[10:40]) + " outro",
    "the end " * 30,
    "short text",
    "",
    None,
    "\n\n \t",
    "x" * 5000 + " " + "é▁ \n" * 40,
]


def rows(spark, texts=TEXTS):
    data = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(spark):
    for r in quality_rules.measure_quality(rows(spark)).collect():
        w = words(TEXTS[r.doc_id])
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in (TEXTS[r.doc_id] or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_repeated_passages(spark):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        w, covered = words(text), set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            covered |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(rows(spark)).collect()}
    assert got == want


@pytest.mark.parametrize("id_col", ["doc_id", "id"])
def test_repeated_passages_shuffle_texts_once(spark, id_col):
    docs = rows(spark).select(F.col("doc_id").alias(id_col), "text")
    cleaned = repeated_passages.remove_repeats(docs, id_col)
    assert len(cleaned.collect()) == len(TEXTS)
    plan = cleaned._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1


def test_similar_documents(spark):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(rows(spark)).collect()}
    assert [got[i][1] for i in range(len(TEXTS))] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9]
    assert got[0][0] == 56 and got[5][0] == 1 and got[7][0] == 0


def test_order_fingerprints(spark):
    got = {r.doc_id: r for r in order_minhash.compare_with_edits(rows(spark)).collect()}
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[i - 1][:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[1].fingerprint != got[2].fingerprint
    assert got[1].near_next == 1 and got[3].near_next < 1


def test_personal_data(spark):
    # Numbers, addresses and the credential are made up for the test.
    text = 'é a.b@c.de 1.2.3.400 10.0.0.1 card 4111 1111 1111 1111 +1 (222) 333-4444 token = "0123456789abcdef0123456789abcdef"'
    docs = rows(spark, [text, None, "plain words"])
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifier(docs))
    got = {r.doc_id: r.asDict() for r in found.collect()}
    values = {k: [text[s.start : s.end] for s in v] for k, v in got[0].items() if k != "doc_id"}
    assert values["email"] == ["a.b@c.de"] and values["ip"] == ["10.0.0.1"]
    assert values["card"] == ["4111 1111 1111 1111"] and values["phone"] == ["+1 (222) 333-4444"]
    assert not any(v for k, v in got[1].items() if k != "doc_id")
    assert not any(v for k, v in got[2].items() if k != "doc_id")


def test_line_dedup_keeps_first(spark):
    data = [(i, f"own line {i}\nshared notice", "en", f"s{i}", 0, "", 0) for i in range(6)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(data, SCHEMA), min_sites=6).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"own line {i}" + "\nshared notice" * (i == 0) for i in range(6)}
    kept = line_dedup.drop_boilerplate(spark.createDataFrame(data, SCHEMA), min_sites=7).collect()
    assert all(r.n_lines_removed == 0 for r in kept)


def test_mix_meets_targets(spark):
    data = [(i, "w " * (5 + i % 7), "en", f"s{i % 4}", 0, "", 0) for i in range(200)]
    got = mixing.plan_mix(spark.createDataFrame(data, SCHEMA)).join(rows(spark).limit(0).select("doc_id"), "doc_id", "left_anti")
    per = got.withColumn("s", F.col("doc_id") % 4).groupBy("s").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")
    ).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.taken <= 2 * r.size for r in per)
    assert sum(r.target for r in per) == pytest.approx(1.5 * sum(r.size for r in per))


def test_large_sources_are_dealt_whole(spark):
    targets = spark.createDataFrame([("a", 1e9), ("b", 2e9), (None, 5e4)], "source string, target double")
    dealt = {}
    for q in mixing.shard_quotas(targets, 3, 0).orderBy("shard").collect():
        dealt.setdefault(q["source"], []).append((q["first"], q["last"]))
    assert {source: blocks[-1][1] + 1 for source, blocks in dealt.items()} == {"a": 100_000, "b": 200_000, None: 5}
    for blocks in dealt.values():
        assert [first for first, _ in blocks] == [0, *[last + 1 for _, last in blocks[:-1]]]


def test_pieces_decode(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    vocabulary = piece_encoding.Vocabulary.load(model)
    got = {r.doc_id: r for r in piece_encoding.encode_pieces(rows(spark), vocabulary).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].lossless and (got[i].pieces is None) == (text is None)
        if text:
            assert piece_encoding.decode(got[i].pieces, vocabulary) == text


def test_each_occurrence_draws_its_own_pieces(spark):
    vocabulary = piece_encoding.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))
    docs = rows(spark, ["international " * 2000]).withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
    first, second = (r.pieces for r in piece_encoding.encode_pieces(docs, vocabulary, pass_col="pass").collect())
    assert first != second
    cuts = "|".join(vocabulary.bytes_of[i].decode() for i in first).split(" ")
    assert len(set(cuts)) > 20


def test_mix_names_passes(spark):
    data = [(i, "w " * 9, "en", f"s{i % 4}", 0, "", 0) for i in range(200)]
    docs = spark.createDataFrame(data, SCHEMA).drop("id", "size")
    got = mixing.mix_documents(docs, pass_col="pass").select("doc_id", "pass").collect()
    assert len(set(got)) == len(got) and {r["pass"] for r in got} == {0, 1}


def test_archives_round_trip(spark):
    long = "é" * 70_000
    data = [(1, "http://a", long), (2, "http://b", long), (3, None, None), (4, "http://d", "x"), (5, "http://e", "x")]
    path = run_dir(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame(data, "page_id long, url string, html string"), path, "page_id", "url", "html")
    got = {r.id: r for r in web_archive.read_archives(spark, path).collect()}
    assert bytes(got[1].payload).decode() == long and got[2].refers_to == 1 and got[2].n_bytes == 140_000
    assert [got[i].type for i in (1, 2, 3, 4, 5)] == ["response", "revisit", "response", "response", "response"]
    assert got[3].n_bytes == 0 and all(r.complete for r in got.values())


def test_archives_of_other_writers(spark):
    """Records without page ids; the pages and the server's headers are made up for the test."""
    def record(kind, name, block, **more):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{name}>", **more, "Content-Length": len(block)}
        return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"\r\n{block}\r\n\r\n").encode()

    head = "HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n"
    origin = {"WARC-Segment-Origin-ID": "<urn:uuid:b>", "WARC-Segment-Number": 2, "WARC-Segment-Total-Length": len(head) + 5}
    data = [
        record("warcinfo", "i", "software: none"),
        record("request", "q", "GET / HTTP/1.1\r\n\r\n"),
        record("response", "a", head + "first"),
        record("response", "b", head + "se", **{"WARC-Segment-Number": 1}),
        record("continuation", "c", "con", **origin),
    ]
    path = run_dir(spark, "foreign-archive")
    os.makedirs(folder := path.removeprefix("file:"), exist_ok=True)
    with open(f"{folder}/a.warc.gz", "wb") as out:
        out.write(b"".join(map(gzip.compress, data)))
    got = web_archive.read_archives(spark, path).collect()
    assert sorted(bytes(r.payload) for r in got) == [b"first", b"secon"] and all(r.complete for r in got)


def test_archives_keep_repeated_ids_apart(spark):
    data = [(1, "http://a", "x" * 70_000), (1, "http://b", "y" * 70_000)]
    path = run_dir(spark, "repeated-archive")
    web_archive.write_archives(spark.createDataFrame(data, "id long, url string, html string").coalesce(1), path, "id", "url", "html")
    got = web_archive.read_archives(spark, path).collect()
    assert [r.id for r in got] == [1, 1] and all(r.complete for r in got)


def test_language(spark):
    english, french = "the cat and the dog went to the house of the king ", "le chat et le chien sont dans la maison du roi "
    data = [(i, (english, french)[i % 2] * 5, ("en", "fr")[i % 2], "s", 0, "", 0) for i in range(20)]
    docs = spark.createDataFrame(data, SCHEMA)
    dictionaries = language_id.train_dictionaries(docs, "doc_id", "text", "lang")
    new = spark.createDataFrame([(1, "the dog of the king"), (2, "la maison du chien"), (3, None), (4, "12 !")], "k int, text string")
    got = {r.k: r.language for r in language_id.identify_language(new, dictionaries).collect()}
    assert [got[k].lang for k in (1, 2, 3, 4)] == ["en", "fr", "und", "und"]


def test_empty_tables(spark):
    none = rows(spark).limit(0)
    assert quality_rules.measure_quality(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert similarity_join.similar_documents(none).count() == 0
    assert order_minhash.compare_with_edits(none).count() == 0
    assert line_dedup.drop_boilerplate(none).count() == 0
    assert mixing.plan_mix(none).count() == 0
    assert language_id.identify_language(none, {}).count() == 0
    assert personal_data.find_personal_data(none, personal_data.train_span_classifier(none)).count() == 0


@pytest.mark.parametrize("last_edges", [0, 5, 10**6])
def test_components_join_chains_stars_and_loops(spark, last_edges):
    chain = [(i, i + 1) for i in range(12)]
    star = [(40, i) for i in range(30, 40)]
    edges = spark.createDataFrame([*chain, *chain, *star, (50, 50)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges, last_edges).collect()}
    assert found == dict.fromkeys(range(13), 0) | dict.fromkeys(range(30, 41), 30)
