"""Connected components of a graph, by contracting it round after round."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that one task takes in at the end; 16 bytes each.
LAST_EDGES = 500_000


def _hooks(edges: DataFrame, by_id: bool) -> DataFrame:
    """``node, to``: each node's first neighbour, itself included, by id or by the hash of the id."""
    ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
    if by_id:
        first = F.least(F.min("e.b"), F.col("node"))
    else:
        order = lambda c: F.struct(F.xxhash64(c).alias("hash"), c.alias("id"))
        first = F.least(F.min(order(F.col("e.b"))), order(F.col("node")))["id"]
    return ends.groupBy(F.col("e.a").alias("node")).agg(first.alias("to"))


def _roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node, to``: the least node that each node reaches over the edges of all batches."""
    up: dict[int, int] = {}

    def root(x: int) -> int:
        while (above := up.setdefault(x, x)) != x:
            up[x] = up[above]
            x = up[x]
        return x

    for edges in batches:
        for a, b in zip(edges["a"].tolist(), edges["b"].tolist(), strict=True):
            low, high = sorted((root(a), root(b)))
            up[high] = low
    yield pd.DataFrame({"node": list(up), "to": [root(x) for x in up]}, dtype="int64")


def connected_components(edges: DataFrame, last_edges: int = LAST_EDGES) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component is its least node.

    In every round each node hooks onto its first neighbour and edges move to where their ends
    hook, until at most ``last_edges`` are left, which one task joins up. The first round orders
    nodes by id, so stars around a least node end there; the others order them by hash, which
    halves long chains. Each round is cut off by a checkpoint, so a lost executor repeats one
    round at most.
    """
    edge = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).alias("e")
    edges = edges.where("a <> b").select(edge).select("e.*").distinct().checkpoint()
    rounds = []
    while edges.count() > last_edges:
        hooks = _hooks(edges, by_id=not rounds)
        rounds.append(hooks)
        moved = edges.join(hooks.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        moved = moved.join(hooks.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        moved = moved.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b"))
        edges = moved.select(edge).select("e.*").distinct().checkpoint()
    roots = edges.coalesce(1).mapInPandas(_roots, "node long, to long").checkpoint()
    if not rounds:
        return roots.withColumnRenamed("to", "component")
    for hooks in reversed(rounds):
        after = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = hooks.join(after, "to", "left").select("node", F.coalesce("root", "to").alias("to")).checkpoint()
    least = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(least, "to").select("node", "component")
