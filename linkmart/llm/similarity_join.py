"""Join documents whose sets of word shingles overlap: a T-occurrence search.

Two sets with a Jaccard similarity of ``t`` share at least ``t / (1 + t)`` of their joint size.
Given a query set, its shingles' inverted lists over the candidates are searched for those
that occur that often. The longest lists are put aside; the short ones are merged, and only
candidates that the long ones could still lift over the bound are looked up in them.

Candidates come from buckets of min-hashes: a linked pair shares none of its ``BANDS`` with a
chance below one in a million. Equal sets are one candidate. Within a bucket all members are
first searched for with the least one as query, which joins most groups of copies at once. Where
members are then still in different classes, they are searched with each other: buckets that share
members as one group or each by itself, whichever is less work, and very large ones in blocks.

Defined results: NULL or empty texts have no shingles and a class of their own; texts of fewer
words than a shingle are one shingle; words are compared in lower case (A-Z). Rows that repeat
an id are one document if their texts are equal, else they share a class. Rows without an id
are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.components import connected_components
from linkmart.llm.hashing import mix, run_hashes, signed, slices, word_hashes
from linkmart.llm.text import read_table
from linkmart.session import shared_dir

SHINGLE, PERCENT = 5, 75
BANDS, BAND_ROWS = 51, 5
FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
#: Weight of a binary look-up against a step of the merge, in choosing how many lists are long.
PROBE_COST = 0.02
#: Shingles that are searched as one block, 8 bytes each; larger buckets are searched in parts.
BLOCK = 250_000


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for part in slices(texts):
        words, offsets = word_hashes(texts[part], lower=True)
        runs = run_hashes(words, SHINGLE)
        for first, end in zip(offsets[:-1], offsets[1:], strict=True):
            if end - first >= SHINGLE:
                yield np.unique(runs[first : end - SHINGLE + 1])
            else:
                yield run_hashes(words[first:end], end - first) if end > first else words[:0]


def _bands(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(FACTORS), np.uint64(2**64 - 1))
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i : i + 2048, None] * FACTORS).min(axis=0), out=least)
    rows = mix(least).reshape(BANDS, BAND_ROWS)
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        rows = []
        for shingles in shingle_sets(docs["text"].tolist()):
            both = [np.add.reduce(mix(shingles + np.uint64(k))) if len(shingles) else np.uint64(0) for k in (1, 2)]
            rows.append((len(shingles), *signed(both).tolist(), signed(_bands(shingles)) if len(shingles) else None))
        yield pd.DataFrame(rows, columns=["n", "key1", "key2", "bands"]).assign(id=docs["id"].to_numpy())


def _with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        yield pd.DataFrame({"id": docs["id"], "shingles": [s.tobytes() for s in shingle_sets(docs["text"].tolist())]})


class InvertedLists:
    """Per shingle of a collection of sets, the places of the sets that hold it, in order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.places = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.starts = np.unique(shingles[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(shingles))

    def search(self, query: np.ndarray, percent: int = PERCENT) -> np.ndarray:
        """Places of the sets that are at least ``percent`` similar to ``query``."""
        needed = -(-percent * (len(query) + self.sizes) // (100 + percent))
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        lengths = self.ends[at] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        bound = int(needed.min())
        if len(at) < bound:
            return at[:0]
        n_long = min(int(bound / (PROBE_COST * np.log2(lengths.max() + 2) + 1)), bound - 1)
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        n = self.ends[short] - self.starts[short]
        merged = self.places[np.repeat(self.starts[short] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        counts = np.bincount(merged, minlength=len(self.sizes))
        left = np.flatnonzero((counts > 0) & (counts + n_long >= needed))
        for k in long if len(left) else ():
            held = self.places[self.starts[k] : self.ends[k]]
            counts[left] += held[np.minimum(np.searchsorted(held, left), len(held) - 1)] == left
        return left[counts[left] >= needed[left]]


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for a, group in rows.groupby("a", sort=False):
            lists = InvertedLists([np.frombuffer(s, np.uint64) for s in group["shingles"]])
            found = lists.search(np.frombuffer(group["query"].iloc[0], np.uint64))
            yield pd.DataFrame({"a": a, "b": group["b"].to_numpy()[found]})


def _search_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the classes of two blocks, or within one if there is only that.

    Classes count as one from their first link on, so there are fewer links than classes.
    """
    blocks = [part.reset_index(drop=True) for _, part in rows.groupby("block")]
    if len(blocks) == 1 and rows["low"].iloc[0] != rows["high"].iloc[0]:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    queries, indexed = blocks[0], blocks[-1]
    lists = InvertedLists([np.frombuffer(s, np.uint64) for s in indexed["shingles"]])
    classes, places = np.unique(np.concatenate([queries["class"], indexed["class"]]), return_inverse=True)
    own, theirs, joined = places[: len(queries)], places[len(queries) :], np.arange(len(classes))
    ids, out = indexed["id"].to_numpy(), []
    for query, shingles, at in zip(queries["id"].tolist(), queries["shingles"], own, strict=True):
        found = lists.search(np.frombuffer(shingles, np.uint64))
        others, first = np.unique(joined[theirs[found]], return_index=True)
        new = others != joined[at]
        if new.any():
            out += [(query, b) for b in ids[found[first[new]]].tolist()]
            joined[np.isin(joined, others)] = joined[at]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a`` the query, ``b`` the candidate) that are similar."""
    with_b = pairs.join(sets.withColumnRenamed("id", "b"), "b")
    queries = sets.select(F.col("id").alias("a"), F.col("shingles").alias("query"))
    return with_b.join(queries, "a").select("a", "b", "query", "shingles").mapInPandas(_search, "a long, b long")


def _search_units(member: DataFrame, sizes: DataFrame) -> DataFrame:
    """``whole, unit, id, class, blocks``: what is searched together, and in how many blocks.

    Buckets that share members form a group. It is a unit, so its sets are read once, if it fits
    in a block or its buckets would take more work one by one. Else each bucket is a unit: groups
    grow together as documents are added, but buckets don't. Of buckets with the same members one
    is enough.
    """
    blocks = lambda n: F.greatest(F.ceil(F.col(n) / BLOCK), F.lit(1)).cast("int").alias("blocks")
    least = member.groupBy("band").agg(F.min("id").alias("b"))
    groups = connected_components(member.join(least, "band").select(F.col("id").alias("a"), "b"))
    groups = groups.withColumnRenamed("node", "id").join(sizes, "id")
    member = member.join(groups, "id").checkpoint()

    buckets = member.groupBy("component", "band").agg(
        F.expr("bit_xor(xxhash64(id))").alias("members"), F.count("*").alias("count"), F.sum("n").alias("size")
    )
    buckets = buckets.groupBy("component", "members", "count").agg(F.min(F.struct("band", "size")).alias("one"))
    buckets = buckets.select("component", "one.*")
    work = buckets.groupBy("component").agg(F.sum(F.col("size") * F.col("size")).alias("work"))
    totals = groups.groupBy("component").agg(F.sum("n").alias("total")).join(work, "component")
    totals = totals.withColumn("whole", (F.col("total") <= BLOCK) | (F.col("total") * F.col("total") <= F.col("work")))
    totals = totals.checkpoint()

    groups = member.select("component", "id", "class").distinct().join(totals.where("whole"), "component")
    parts = buckets.join(totals.where("not whole"), "component").select("band", "size", "whole")
    return groups.select("whole", F.col("component").alias("unit"), "id", "class", blocks("total")).union(
        member.join(parts, "band").select("whole", "band", "id", "class", blocks("size"))
    )


def _linked_across(member: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members (``band, id, class``) that share a bucket but no class.

    A unit's members are dealt into its blocks, and each pair of blocks is searched by one task,
    so neither a task nor the number of rows grows with the pairs of a unit.
    """
    rows = _search_units(member, sets.select("id", (F.length("shingles") / 8).alias("n")))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).join(sets, "id")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("whole", "unit", "id", "class", "block", "shingles",
                       F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return rows.groupBy("whole", "unit", "low", "high").applyInPandas(_search_block, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``, the least id reachable by links."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    if texts.groupBy("id").count().where("count > 1").isEmpty():
        found = _classes(texts)
    else:
        # Each text is a node of its own; then the classes that an id stands in are joined.
        nodes = texts.select("id", "text", F.xxhash64("id", "text").alias("node"))
        classes = _classes(nodes.select(F.col("node").alias("id"), "text")).distinct().withColumnRenamed("id", "node")
        placed = nodes.select("id", "node").join(classes, "node").checkpoint()
        least = placed.groupBy("id").agg(F.min("component_id").alias("b"))
        joined = connected_components(placed.join(least, "id").select(F.col("component_id").alias("a"), "b"))
        placed = placed.join(joined.withColumnRenamed("node", "component_id"), "component_id", "left")
        placed = placed.withColumn("class", F.coalesce("component", "component_id"))
        names = placed.groupBy("class").agg(F.min("id").alias("component_id"))
        found = placed.drop("component_id").join(names, "class").select("id", "n_shingles", "component_id")
    return found.withColumnRenamed("id", id_col)


def _classes(texts: DataFrame) -> DataFrame:
    """``id, n_shingles, component_id`` of texts with ids of their own."""
    sketches = texts.mapInPandas(_sketches, "n long, key1 long, key2 long, bands array<long>, id long").checkpoint()
    some = sketches.where("n > 0")
    first = some.groupBy("key1", "key2").agg(F.min("id").alias("first"))
    equal = some.join(first, ["key1", "key2"]).select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b")

    chosen = some.join(first.select("key1", "key2", F.col("first").alias("id")), ["key1", "key2", "id"])
    entries = chosen.select("id", F.explode("bands").alias("band")).distinct()
    buckets = entries.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    shared = entries.join(buckets.drop("n"), "band").checkpoint()
    wanted = shared.select("id").distinct()
    sets = texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInPandas(_with_shingles, "id long, shingles binary").checkpoint()

    pairs = shared.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    links = _linked(pairs, sets).checkpoint()
    classes = connected_components(links)
    member = shared.join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("class")
    )
    mixed = member.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    member = member.join(mixed.select("band"), "band").checkpoint()
    known = classes.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    joined = connected_components(known.union(_linked_across(member, sets)).union(equal))
    return (
        sketches.join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def run_similarity_join(spark: SparkSession, root: str) -> DataFrame:
    return similar_documents(read_table(spark, root, "documents"))
