"""Encode texts in SentencePiece pieces with seeded merge dropout, and decode them.

A word's characters are merged along the vocabulary's merge order from an agenda of adjacent
pairs: the first pair in that order is merged next. Each merge is skipped with the dropout rate
as its chance, and a skipped pair leaves the agenda. A hash of the seed, the row's id, text and
pass, the word's place in the text and the number of the merge decides, so every occurrence of a
word draws its own cuts and the same seed always gives the same ones.

Numpy works on all words of many texts side by side, one merge of each at a time. Words of more
than ``LONG`` characters, such as text without spaces, are merged one by one from a heap. Decoding
returns the text exactly: characters outside the vocabulary, and the space mark itself, are
encoded as bytes.

Defined results: NULL texts have NULL ids, empty texts none. Texts are encoded whole. Equal
texts with equal ids get equal cuts, unless a column tells their passes apart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.hashing import BASE, mix, slices
from linkmart.llm.text import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
DROPOUT = 0.1
#: Merge order of a pair that is not to be merged.
NEVER = 1 << 30
#: Characters of the longest words that are merged side by side.
LONG = 64
#: Characters whose words are merged at a time, which takes about 90 bytes for each.
BLOCK_CHARS = 250_000
PLACE = (1 << 32) - 1


@dataclass(frozen=True)
class Vocabulary:
    """``bytes_of``: what each id decodes to; ``ids``: the id of each piece, in merge order.

    While words are merged, a piece is known by its place in that order: ``chars`` has that of each
    single character, -1 without one; ``slots`` and ``merged`` are a hash table from two adjacent
    pieces to their union.
    """

    byte_ids: np.ndarray
    bytes_of: list[bytes]
    ids: np.ndarray
    chars: np.ndarray
    slots: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids = np.array(sorted(plain, key=lambda i: (-model.get_score(i), i)), np.int32)
        pieces = {model.id_to_piece(i): place for place, i in enumerate(ids.tolist())}
        decoded = [b""] * size
        chars = np.full(0x110000, -1, np.int32)
        pairs = {}
        for piece, i in pieces.items():
            decoded[ids[i]] = piece.replace(SPACE, " ").encode()
            if len(piece) == 1:
                chars[ord(" " if piece == SPACE else piece)] = i
            for k in range(1, len(piece)):
                if piece[:k] in pieces and piece[k:] in pieces:
                    pairs[pieces[piece[:k]] << 32 | pieces[piece[k:]]] = i
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        for b, i in enumerate(byte_ids):
            decoded[i] = bytes([b])
        slots = np.full(1 << (4 * len(pairs) + 1).bit_length(), -1, np.int64)
        merged = np.full(len(slots), NEVER, np.int64)
        keys = np.array(list(pairs), np.int64)
        for key, i, at in zip(pairs, pairs.values(), _slot(keys, len(slots)).tolist()):
            while slots[at] != -1:
                at = (at + 1) % len(slots)
            slots[at], merged[at] = key, i
        return cls(byte_ids, decoded, ids, chars, slots, merged)

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The union of each pair, ``NEVER`` if it is no piece."""
        key = left.astype(np.int64) << 32 | right
        at = _slot(key, len(self.slots))
        found = self.slots[at]
        waiting = np.flatnonzero((found != key) & (found != -1))
        while len(waiting):
            at[waiting] = (at[waiting] + 1) % len(self.slots)
            found = self.slots[at[waiting]]
            waiting = waiting[(found != key[waiting]) & (found != -1)]
        return np.where((left >= 0) & (right >= 0), self.merged[at], NEVER)


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.view(np.uint64) * BASE) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def skipped(words: np.ndarray, number: np.ndarray | int, dropout: float) -> np.ndarray:
    """Whether the merge of that number is skipped, for words given by their hashes."""
    draw = mix(words + (np.atleast_1d(number).astype(np.uint64) + np.uint64(1)) * BASE) >> np.uint64(11)
    return draw < np.uint64(dropout * 2**53)


def merge_long(ids: np.ndarray, word: np.uint64, vocabulary: Vocabulary, dropout: float) -> np.ndarray:
    """The pieces of one word after its merges, -2 where a character became part of the piece before it."""
    n = len(ids)
    orders = vocabulary.union(ids[:-1], ids[1:])
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    found, current = ids.tolist(), [*orders.tolist(), NEVER]
    agenda = [(order, i) for i, order in enumerate(current) if order < NEVER]
    heapify(agenda)
    draws: list[bool] = []
    number = 0
    union = lambda i, j: int(vocabulary.union(np.array([found[i]]), np.array([found[j]]))[0])
    while agenda:
        order, i = heappop(agenda)
        if current[i] != order:
            continue
        if number == len(draws):
            draws += skipped(word, np.arange(number, number + 1024), dropout).tolist()
        number += 1
        if draws[number - 1]:
            current[i] = NEVER
            continue
        gone = after[i]
        found[i], found[gone], current[gone] = order, -2, NEVER
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        current[i] = union(i, after[i]) if after[i] < n else NEVER
        touched = [i]
        if before[i] >= 0:
            current[before[i]] = union(before[i], i)
            touched.append(before[i])
        for k in touched:
            if current[k] < NEVER:
                heappush(agenda, (current[k], k))
    return np.array(found, np.int32)


def merge_words(ids: np.ndarray, starts: np.ndarray, words: np.ndarray, vocabulary: Vocabulary, dropout: float) -> np.ndarray:
    """As :func:`merge_long` for all words at once, which begin at ``starts``; one merge of each per round."""
    n = len(ids)
    if not n:
        return ids
    ids = ids.copy()
    before, after = np.arange(-1, n - 1), np.arange(1, n + 1)
    before[starts] = -1
    after[np.append(starts[1:], n) - 1] = n
    # Order and place of each pair in one number, so the least one is the first in the agenda.
    agenda = np.full(n, NEVER << 32)
    inner = np.flatnonzero(after < n)
    agenda[inner] = vocabulary.union(ids[inner], ids[inner + 1]) << 32 | inner
    slot, held, number = np.arange(n), np.arange(n), 0
    while len(starts):
        best = np.minimum.reduceat(agenda, starts)
        going = best < NEVER << 32
        if 4 * np.count_nonzero(going) < 3 * len(going):
            # Words that are done leave the agenda.
            sizes = np.diff(np.append(starts, len(agenda)))
            stay = np.repeat(going, sizes)
            agenda, held, sizes = agenda[stay], held[stay], sizes[going]
            slot[held] = np.arange(len(held))
            starts, words, best = np.cumsum(sizes) - sizes, words[going], best[going]
            going = np.ones(len(best), bool)
        skip = skipped(words, number, dropout)
        number += 1
        agenda[slot[best[going & skip] & PLACE]] = NEVER << 32
        chosen = best[going & ~skip]
        at = chosen & PLACE
        gone = after[at]
        ids[at], ids[gone] = chosen >> 32, -2
        agenda[slot[gone]] = NEVER << 32
        following = after[at] = after[gone]
        inside = following < n
        before[following[inside]] = at[inside]
        order = np.full(len(at), NEVER)
        order[inside] = vocabulary.union(ids[at[inside]], ids[following[inside]])
        agenda[slot[at]] = order << 32 | at
        at = at[before[at] >= 0]
        left = before[at]
        agenda[slot[left]] = vocabulary.union(ids[left], ids[at]) << 32 | left
    return ids


def encode(texts: list[str | None], keys: np.ndarray, vocabulary: Vocabulary, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and how many each has. ``keys`` decide the skipped merges."""
    sizes = np.array([len(t) + 1 if t else 0 for t in texts])
    chars = np.frombuffer("".join(f" {t}" for t in texts if t).encode("utf-32-le"), "<u4")
    if not len(chars):
        return np.zeros(0, np.int32), sizes
    # A word begins with the spaces before it; line breaks and tabs stand alone.
    space, alone = chars == 32, (chars == 9) | (chars == 10)
    begins = alone.copy()
    begins[1:] |= alone[:-1] | (space[1:] & ~space[:-1])
    text_starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    begins[text_starts] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(starts, len(chars)))
    text = np.repeat(np.arange(len(texts)), sizes)[starts]
    first = np.searchsorted(starts, np.cumsum(sizes) - sizes)
    words = mix(keys[text] ^ mix((np.arange(len(starts)) - first[text]).astype(np.uint64) + BASE))

    ids = vocabulary.chars[chars]
    short = lengths <= LONG
    apart = np.repeat(short, lengths)
    merged, words_of_short = ids[apart], words[short]
    offsets = np.append(0, np.cumsum(lengths[short]))
    cuts = np.searchsorted(offsets, np.arange(0, len(merged), BLOCK_CHARS)).tolist()
    for first, end in pairwise([*cuts, len(words_of_short)]):
        part = slice(offsets[first], offsets[end])
        inner = offsets[first:end] - offsets[first]
        merged[part] = merge_words(merged[part], inner, words_of_short[first:end], vocabulary, dropout)
    ids[apart] = merged
    for k in np.flatnonzero(~short):
        part = slice(starts[k], starts[k] + lengths[k])
        ids[part] = merge_long(ids[part], words[k], vocabulary, dropout)

    left = ids != -2
    unknown = np.flatnonzero(ids == -1)
    spelt = chars[unknown]
    n_bytes = 1 + (spelt > 0x7F).astype(int) + (spelt > 0x7FF) + (spelt > 0xFFFF)
    width = left.astype(np.int64)
    width[unknown] = n_bytes
    out = np.repeat(ids, width)
    spelt_out = out == -1
    out = vocabulary.ids[out]
    out[spelt_out] = vocabulary.byte_ids[np.frombuffer(spelt.tobytes().decode("utf-32-le").encode(), np.uint8)]
    counts = np.zeros(len(texts), np.int64)
    counts[sizes > 0] = np.add.reduceat(width, text_starts)
    return out, counts


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    return b"".join(map(vocabulary.bytes_of.__getitem__, ids)).decode()[1:]


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    dropout: float = DROPOUT,
    pass_col: str | None = None,
) -> DataFrame:
    """Per row: its id, ``pieces`` (ids), and ``lossless``: whether they decode to the text.

    ``pass_col`` tells apart rows that repeat a text, so that each draws its own cuts. The vocabulary
    is a broadcast value, which a worker process holds across its tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            keys = batch["key"].to_numpy().view(np.uint64)
            for part in slices(texts, BLOCK_CHARS):
                chosen = texts[part]
                ids, counts = encode(chosen, keys[part], known, dropout)
                ends = np.cumsum(counts)
                each = zip(chosen, (ends - counts).tolist(), ends.tolist(), strict=True)
                same = [not t or decode(ids[a:b].tolist(), known) == t for t, a, b in each]
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                pieces = pa.ListArray.from_arrays(offsets, pa.array(ids), mask=pa.array([t is None for t in chosen]))
                yield pa.RecordBatch.from_arrays([batch["id"][part], pieces, pa.array(same)], ["id", "pieces", "lossless"])

    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in (id_col, text_col, pass_col) if c])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), key.alias("key"))
    return rows.mapInArrow(encoded, "id long, pieces array<int>, lossless boolean").withColumnRenamed("id", id_col)


def run_piece_encoding(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """``doc_id, pieces, lossless, n_pieces`` of every document; ``model`` is a model file."""
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode_pieces(read_table(spark, root, "documents"), vocabulary).withColumn("n_pieces", F.size("pieces"))
