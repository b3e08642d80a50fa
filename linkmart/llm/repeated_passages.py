"""Remove passages that stand earlier in the corpus: seed and extend.

A passage counts from ``WINDOW`` words on. In every window the least hash of its ``SEED``-word
runs is its anchor, so equal windows have equal anchors, and neighbouring windows mostly share
one. An anchor is extended both ways over the windows that share it; that stretch is a row of
the join, keyed by anchor and content. A stretch whose content stands earlier is repeated as a
whole. Only where an anchor has several contents, at the ends of repeats, are windows compared
one by one. Together the repeated windows cover the maximal repeats.

Copies within a slice of a task are settled there, so a passage on a third of all documents
sends one row per slice. Texts are removed only where they stand again: the first place stays.

Defined results: NULL or empty texts have no words; texts shorter than a window are kept whole;
rows without an id are kept whole. Rows that share an id count as one document with their texts laid
end to end, so the first of two equal rows keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmart.llm.hashing import BASE, mix, powers, run_hashes, signed, slices, word_hashes
from linkmart.llm.text import or_empty, read_table, words
from linkmart.session import shared_dir

WINDOW, SEED = 20, 6
#: Runs in a window; no more windows than this share an anchor.
SEEDS = WINDOW - SEED + 1
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
ROWS = "anchor long, content long, id long, start int, n int, settled boolean"


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark all but the first of equal rows as settled; they need no partner, only spreading."""
    order = np.lexsort((rows["start"], rows["id"], rows["content"], rows["anchor"]))
    rows = rows.iloc[order].reset_index(drop=True)
    again = rows.duplicated(["anchor", "content"]).to_numpy()
    spread = signed(mix(rows["id"].to_numpy().astype(np.uint64) * BASE + rows["start"].to_numpy().astype(np.uint64)))
    rows.loc[again, "anchor"] = spread[again]
    return rows.assign(settled=again)


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        texts, ids, ahead = docs["text"].tolist(), docs["id"].to_numpy(), docs["ahead"].to_numpy()
        for part in slices(texts):
            words, offsets = word_hashes(texts[part])
            if len(words) < WINDOW:
                continue
            runs = run_hashes(words, SEED)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(words) - WINDOW + 1]
            starts = np.flatnonzero(np.arange(len(doc)) + WINDOW <= offsets[doc + 1])
            anchors = np.lib.stride_tricks.sliding_window_view(runs, SEEDS).argmin(axis=1)[starts] + starts
            if not len(starts):
                continue
            new = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(doc[starts]) != 0)]))
            n = np.diff(np.append(new, len(starts)))
            first = starts[new]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)])
            content = (sums[first + n + WINDOW - 1] - sums[first]) * powers(INVERSE, len(words))[first]
            yield _settle(pd.DataFrame({
                "anchor": signed(runs[anchors[new]]), "content": signed(mix(content + n.astype(np.uint64))),
                "id": ids[part][doc[first]], "start": first - offsets[doc[first]] + ahead[part][doc[first]], "n": n,
            }))


def _own(spans: np.ndarray, ahead: int, n_words: int) -> np.ndarray:
    """The spans of a document that lie in one of its texts, counted from that text's first word.

    A span holds start and count in one number; ``ahead`` is the number of words in the texts before."""
    spans = np.asarray(spans, np.int64) - 32 * ahead
    return spans[(spans >= 0) & (spans < 32 * n_words)]


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each window of the stretches in ``open``."""
    for docs in batches:
        texts = docs["text"].tolist()
        for part in slices(texts):
            words, offsets = word_hashes(texts[part])
            ahead = docs["ahead"].to_numpy()[part]
            marks = [_own(*each) for each in zip(docs["open"].iloc[part], ahead, np.diff(offsets), strict=True)]
            flat = np.concatenate(marks)
            n = flat % 32
            at = np.repeat(flat // 32, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            doc = np.repeat(np.repeat(np.arange(len(marks)), [len(m) for m in marks]), n)
            runs = run_hashes(words, WINDOW)[at + offsets[doc]]
            ends = run_hashes(words, SEED)[at + offsets[doc]]
            yield _settle(pd.DataFrame({
                "anchor": signed(runs), "content": signed(ends), "id": docs["id"].to_numpy()[part][doc],
                "start": at + ahead[doc], "n": 1,
            }))


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        rows = []
        for text, spans, ahead in zip(docs["text"], docs["spans"], docs["ahead"], strict=True):
            words = (text or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int32)
            if spans is not None and len(spans := _own(spans, ahead, len(words))):
                np.add.at(edges, spans // 32, 1)
                np.add.at(edges, np.minimum(spans // 32 + spans % 32 + WINDOW - 1, len(words)), -1)
                words_left = [w for w, covered in zip(words, np.cumsum(edges).tolist(), strict=False) if not covered]
            else:
                words_left = words
            rows.append((len(words), len(words) - len(words_left), b" ".join(words_left).decode()))
        out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
        yield out.assign(id=docs["id"])


def _later(rows: DataFrame) -> DataFrame:
    """Rows with ``again``: settled, or after an equal row; and ``mixed``: the anchor has other contents."""
    rows = rows.repartition("anchor")
    order = Window.partitionBy("anchor", "content").orderBy("id", "start")
    whole = Window.partitionBy("anchor")
    return rows.select(
        "id",
        (F.col("start").cast("long") * 32 + F.col("n")).alias("span"),
        (F.col("settled") | (F.row_number().over(order) > 1)).alias("again"),
        (F.min("content").over(whole) != F.max("content").over(whole)).alias("mixed"),
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``n_removed``, and ``kept``: the words left, joined by spaces."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Both joins below read the same rows, so that Spark shuffles the texts once. The rows without an id
    # stand first in the last union: Spark keeps the column names of its first part as they are, and the
    # texts of the two joins would differ by a renamed column.
    texts = rows.where("id is not null")
    if texts.groupBy("id").count().where("count > 1").isEmpty():
        texts = texts.withColumn("ahead", F.lit(0))
    else:
        before = Window.partitionBy("id").orderBy("text").rowsBetween(Window.unboundedPreceding, -1)
        ahead = F.sum(F.size(words(or_empty("text"))) + 1).over(before)
        texts = texts.withColumn("ahead", F.coalesce(ahead, F.lit(0)).cast("int"))
    stretches = texts.mapInPandas(_stretches, ROWS)
    marks = _later(stretches).where("again or mixed").checkpoint()
    open_ = marks.where("not again").groupBy("id").agg(F.collect_list("span").alias("open"))
    windows = _later(texts.join(open_, "id").mapInPandas(_windows, ROWS)).where("again")
    spans = marks.where("again").select("id", "span").union(windows.select("id", "span"))
    spans = spans.groupBy("id").agg(F.collect_list("span").alias("spans"))
    marked = texts.join(spans, "id", "left").select("id", "text", "ahead", "spans")
    unnamed = rows.where("id is null").select("*", F.lit(0).alias("ahead"), F.lit(None).cast("array<bigint>").alias("spans"))
    done = unnamed.union(marked).mapInPandas(_kept, "id long, n_words long, n_removed long, kept string")
    return done.withColumnRenamed("id", id_col)


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
