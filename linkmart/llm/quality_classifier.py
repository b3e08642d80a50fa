"""Text quality learned from labels: averaged subword vectors under a softmax.

A text's features are its words, its pairs of neighbouring words, and the runs of 3 to 5 characters
within a word and its borders. A word that follows itself is one feature, whichever word it is. Each feature is hashed to one of ``BUCKETS`` learned vectors; the
average over the whole text feeds a softmax over the labels. Numpy trains vectors and output weights
together by stochastic gradient descent, one text at a time, on at most ``SAMPLE_ROWS`` labelled
texts of at most ``SAMPLE_CHARS`` characters. Scoring reads every text in full: as the average is
linear, tasks only need one number per bucket.

Defined results: every text also has one feature of its own for its end, so NULL and empty texts get
the score learned for texts of hardly any words. Without usable labels every score is 0.5. Repeated
rows get equal scores. Rows whose label is neither 0 nor 1 are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.hashing import BASE, run_hashes, slices, word_hashes
from linkmart.llm.text import read_table

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
VECTOR_SIZE, RATE = 8, 1.0
#: Steps of the gradient descent, at most ``MOST_EPOCHS`` passes over the sample.
STEPS, MOST_EPOCHS = 12_000, 20
SAMPLE_ROWS, SAMPLE_CHARS = 4_000, 20_000
#: Least and greatest length of a run of characters.
SHORTEST, LONGEST = 3, 5
#: Least score of a text that counts as good.
GOOD = 0.7
END, AGAIN = 0, 1


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * BASE) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Several lists of buckets, each with the index of the text that every bucket comes from."""
    yield np.full(len(texts), END, np.int32), np.arange(len(texts))
    words, offsets = word_hashes(texts)
    of_word = np.repeat(np.arange(len(texts)), np.diff(offsets))
    yield _buckets(words), of_word
    pairs = np.where(words[1:] == words[:-1], AGAIN, _buckets(run_hashes(words, 2)))
    together = of_word[1:] == of_word[:-1]
    yield pairs[together], of_word[1:][together]
    # One blank before each text and after the last; every blank is written alike.
    chars = np.frombuffer((" " + " ".join(t or "" for t in texts) + " ").encode("utf-32-le"), "<u4")
    blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
    of_char = np.repeat(np.arange(len(texts) + 1), [*(len(t or "") + 1 for t in texts), 1])
    codes = np.where(blank, np.uint64(32), chars.astype(np.uint64))
    inside = ~blank
    run, whole = codes[:-1] * BASE + codes[1:], inside[1:]
    for n in range(SHORTEST, LONGEST + 1):
        run = run[:-1] * BASE + codes[n - 1 :]
        start = np.flatnonzero(whole[:-1])
        yield _buckets(run[start]), of_char[start + 1]
        whole = whole[:-1] & inside[n - 1 :]


def train(texts: Sequence[str], labels: Sequence[int], seed: int = 1) -> np.ndarray:
    """What each bucket adds to the log-odds of label 1, where the text's average is taken."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / VECTOR_SIZE, 1 / VECTOR_SIZE, (BUCKETS, VECTOR_SIZE)).astype(np.float32)
    output = np.zeros((VECTOR_SIZE, 2), np.float32)
    bags = []
    for text in texts:
        bucket, times = np.unique(np.concatenate([b for b, _ in features([text])]), return_counts=True)
        bags.append((bucket, (times / times.sum()).astype(np.float32)))
    epochs = min(-(-STEPS // max(len(bags), 1)), MOST_EPOCHS)
    steps, total = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            bucket, share = bags[i]
            mean = share @ vectors[bucket]
            odds = np.exp(mean @ output - (mean @ output).max())
            miss = odds / odds.sum()
            miss[labels[i]] -= 1
            miss *= RATE * (1 - steps / total)
            change = output @ miss
            output -= np.outer(mean, miss)
            vectors[bucket] -= np.outer(share, change)
            steps += 1
    return vectors @ (output[:, 1] - output[:, 0])


def scores(texts: Sequence[str | None], weights: np.ndarray) -> np.ndarray:
    """The softmax's share of label 1 for each text."""
    found = []
    for part in slices(texts):
        chosen = texts[part]
        total, count = np.zeros(len(chosen)), np.zeros(len(chosen))
        for bucket, text in features(chosen):
            total += np.bincount(text, weights[bucket], len(chosen))
            count += np.bincount(text, minlength=len(chosen))
        found.append(1 / (1 + np.exp(-total / count)))
    return np.concatenate([np.zeros(0), *found])


def sample_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> pd.DataFrame:
    """At most ``SAMPLE_ROWS`` labelled texts, the same on every run: the smallest id hashes."""
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    chosen = usable.distinct().orderBy(F.xxhash64(id_col), id_col, "label").limit(SAMPLE_ROWS)
    texts = docs.select(id_col, F.col(text_col).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    # Should an id stand on several rows, one of its texts is enough.
    found = texts.join(F.broadcast(chosen), id_col).groupBy(id_col, "label").agg(F.min("text").alias("text"))
    return found.toPandas().sort_values([id_col, "label"])


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> Column:
    """A column with the score of each whole text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scores(texts.tolist(), shared.value))

    return score(text_col)


def held_out(id_col: str) -> Column:
    """Whether a row is kept away from training: a quarter of the ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def run_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out("doc_id"))
    sample = sample_texts(docs, labels, "doc_id", "text", "quality")
    weights = train(sample["text"].tolist(), sample["label"].tolist())
    scored = docs.withColumn("score", score_quality(docs, weights))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
