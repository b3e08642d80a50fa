"""Periodic runs of words: stretches in which a phrase repeats back to back, found as words arrive.

A *run* is a stretch of consecutive words that has smallest period ``q`` (words ``q`` apart are
equal), is at least two periods and ``MIN_LENGTH`` words long, and that no neighbouring word
extends. Menus, lists that were pasted twice and output of a stuck generator are such runs.

:class:`SquareCatcher` finds them online. Completed blocks of 1, 2, 4, ... words each watch for
their own text to come back two to four block lengths later. Each appended word takes part in two
such comparisons per block size. A block that comes back is compared further to both sides, which
tells whether a square (the same words twice) stands there; squares of one period that overlap are
one run. A comparison that reaches the last word goes on with the words appended next.

Defined results: a NULL, empty or blank text has no runs and collapses to the empty text. Repeated
rows get equal results. A text of ``n`` words needs about ``8 * n * log2(n)`` bytes in its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmart.llm.hashing import BASE, mix, slices, word_hashes

#: Least length of a run, in words.
MIN_LENGTH = 12
#: Words appended at a time.
APPENDED_WORDS = 1 << 16

RUNS = pa.struct(
    [
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


class SquareCatcher:
    """Runs of a growing sequence of word hashes, with periods up to ``max_period``."""

    def __init__(self, max_period: int, min_length: int = MIN_LENGTH):
        self.min_length = min_length
        self.n = 0
        # Row k holds a fingerprint of the 2**k words from each place on.
        self.prints = np.zeros((max(max_period // 2, 1).bit_length(), 1024), np.uint64)
        # Stretches [first, last) of places whose word comes again ``period`` words later.
        self.open = np.zeros((0, 3), np.int64)
        self.closed: list[np.ndarray] = []

    def append(self, words: np.ndarray) -> None:
        """Take the next words and advance every comparison over them."""
        old, self.n = self.n, self.n + len(words)
        if self.n > self.prints.shape[1]:
            grown = np.zeros((len(self.prints), 2 * self.n), np.uint64)
            grown[:, :old] = self.prints[:, :old]
            self.prints = grown
        self.prints[0, old : self.n] = words
        found = [self.open]
        for k in range(len(self.prints)):
            size = 1 << k
            first, last = max(0, old - size + 1), self.n - size + 1
            if last <= first:
                break
            if k:
                left, right = self.prints[k - 1, first:last], self.prints[k - 1, first + size // 2 : last + size // 2]
                self.prints[k, first:last] = mix(left * BASE + right)
            found += [self._returned_blocks(k, back, first, last) for back in ((1, 2, 3) if k == 0 else (2, 3))]
        self._settle(np.concatenate(found))

    def _returned_blocks(self, k: int, back: int, first: int, last: int) -> np.ndarray:
        """Blocks equal to the words that start in ``[first, last)``, ``back`` to ``back + 1`` sizes later.

        Neighbouring blocks that return at the same distance belong to one stretch: the first stands for it.
        """
        size = 1 << k
        start = max(first - size, back * size)
        places = np.arange(start, last)
        blocks = (places // size - back) * size
        same = self.prints[k, start:last] == self.prints[k, blocks]
        again = np.zeros_like(same)
        again[size:] = same[:-size]
        hit = np.flatnonzero(same & ~again & (places >= first))
        return np.stack([blocks[hit], blocks[hit] + size, places[hit] - blocks[hit]], axis=1)

    def _settle(self, found: np.ndarray) -> None:
        """Extend stretches both ways; keep those that end, if they are squares, and go on with the others."""
        if not len(found):
            return
        first, last, period = found.T
        first, last = self._back(first, period), self._forth(last, period)
        found = np.unique(np.stack([first, last, period], axis=1), axis=0)
        first, last, period = found.T
        at_end = last + period == self.n
        self.open = found[at_end]
        self.closed.append(found[~at_end & self._long_enough(found)])

    def _long_enough(self, found: np.ndarray) -> np.ndarray:
        first, last, period = found.T
        return (last - first >= period) & (last - first + period >= self.min_length)

    def _forth(self, last: np.ndarray, period: np.ndarray) -> np.ndarray:
        last = last.copy()
        for k in reversed(range(len(self.prints))):
            size, going = 1 << k, np.arange(len(last))
            while len(going):
                going = going[last[going] + period[going] + size <= self.n]
                here = last[going]
                going = going[self.prints[k, here] == self.prints[k, here + period[going]]]
                last[going] += size
        return last

    def _back(self, first: np.ndarray, period: np.ndarray) -> np.ndarray:
        first = first.copy()
        for k in reversed(range(len(self.prints))):
            size, going = 1 << k, np.arange(len(first))
            while len(going):
                going = going[first[going] >= size]
                here = first[going] - size
                going = going[self.prints[k, here] == self.prints[k, here + period[going]]]
                first[going] -= size
        return first

    def runs(self) -> np.ndarray:
        """Start, length and smallest period of each run so far, by start and period."""
        found = np.concatenate([self.open[self._long_enough(self.open)], *self.closed])
        first, last, period = found.T
        end = last + period
        # A run is also found under multiples of its period; the smallest comes first here.
        order = np.lexsort((period, end, first))
        first, end, period = first[order], end[order], period[order]
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (end[1:] != end[:-1])
        rows = np.stack([first, end - first, period], axis=1)[new]
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def runs_of_texts(texts: list[str | None], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """The runs of each text. The texts form one sequence, with a word of its own after each text,
    which no run crosses."""
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    marks = mix(np.arange(len(texts), dtype=np.uint64) ^ BASE)
    sequence = np.insert(words, offsets[1:], marks)
    starts = offsets[:-1] + np.arange(len(texts))
    catcher = SquareCatcher(int(counts.max(initial=0)) // 2, min_length)
    for i in range(0, len(sequence), APPENDED_WORDS):
        catcher.append(sequence[i : i + APPENDED_WORDS])
    runs = catcher.runs()
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(sequence)))
    runs[:, 0] -= np.repeat(starts, np.diff(bounds))
    return [runs[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def collapse(text: str | None, runs: np.ndarray) -> str:
    """The words of ``text``, without those that stand in a run after its first period."""
    # Without an argument, bytes are split at exactly the blanks that separate words.
    words = (text or "").encode().split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """The rows of ``docs`` with a struct column ``periodic``, which replaces one of that name.

    ``runs`` lists start, length and period of every run by start, then period, in words from 0;
    ``collapsed`` is the text with each run cut to its first period, words joined by one space.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def periodic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            found = [r for part in slices(texts) for r in runs_of_texts(texts[part], min_length)]
            ends = np.cumsum([0, *map(len, found)])
            rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
            items = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(RUNS[0].type.value_type))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)
            collapsed = pa.array(map(collapse, texts, found), pa.string())
            yield pa.StructArray.from_arrays([lists, collapsed], fields=list(RUNS))

    return docs.withColumn("periodic", periodic(F.col(text_col)))


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of :func:`find_runs`: the number of runs, the longest one (ties: smallest start,
    then period; NULL without runs), and checksums of all runs and of the collapsed text."""
    runs = F.col("periodic.runs")
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r.length).alias("rank"), r.start, r.period)))
    length, period = -longest.rank, longest.period
    lines = F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return found.select(
        id_col,
        F.size(runs).cast("long").alias("n_runs"),
        longest.start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed"), 256).alias("collapsed_sha256"),
    )
