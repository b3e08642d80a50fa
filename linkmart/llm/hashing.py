"""Hashes of words and of runs of words, over many texts at once in numpy.

All arithmetic is modulo 2**64. Words are those of ``text.WORD``; positions refer to the
words of all texts laid end to end, and ``offsets`` says where each text begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: Characters of text handled at a time.
SLICE_CHARS = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = np.where(BLANK, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * BASE))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base)]), dtype=np.uint64)[:n]


def word_hashes(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the offset of each text's first word, with the total last."""
    raw = [(t or "").encode() + b"\n" for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([0, *map(len, raw)])
    if lower:
        data = LOWER[data]
    blank = BLANK[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)
    values = BYTES[data[starts[0] :]] * powers(BASE, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, ends)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words, by its first word."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for j in range(n if len(total) else 0):
        total = total * BASE + words[j : j + len(total)]
    return mix(total)


def slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of about ``chars`` characters, which bound the memory in use."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def signed(x: np.ndarray | Iterable[int]) -> np.ndarray:
    """The same bits as Spark's signed longs."""
    return np.asarray(x, np.uint64).view(np.int64)
