"""Piece encoding against a plain merge loop and the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
import sentencepiece

from linkmart.llm import piece_encoding as pe
from linkmart.llm.hashing import mix

TEXTS = [
    "The international  committee\n\tmeets  again tomorrow. ",
    "x" * 70 + "internationalisation" * 12,
    "这是一个没有空格的句子" * 15,
    "▁ not a space, 🙂 nor \u0000 this",
    "   leading and trailing   ",
    "",
    None,
    "a",
]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pe.MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary(model):
    return pe.Vocabulary.load(model)


def plain_merges(ids: list[int], draws: list[bool], vocabulary) -> list[int]:
    """Merge the first pair in merge order, or strike it off when its draw says so, until none is left."""
    pair = lambda a, b: int(vocabulary.union(np.array([a]), np.array([b]))[0])
    agenda = [pair(a, b) for a, b in zip(ids, ids[1:])]
    for skip in draws:
        if not agenda or min(agenda) == pe.NEVER:
            return ids
        i = agenda.index(min(agenda))
        if skip:
            agenda[i] = pe.NEVER
            continue
        ids = [*ids[:i], agenda[i], *ids[i + 2 :]]
        agenda = [*agenda[:i], *agenda[i + 1 :]]
        if i:
            agenda[i - 1] = pair(ids[i - 1], ids[i])
        if i < len(agenda):
            agenda[i] = pair(ids[i], ids[i + 1])
    raise AssertionError("more merges than draws")


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6, 1.0])
def test_both_ways_to_merge_equal_the_plain_loop(vocabulary, dropout):
    rng = random.Random(3)
    words = ["".join(rng.choice("internatiol▁e é这") for _ in range(rng.randint(1, 40))) for _ in range(150)]
    chars = [vocabulary.chars[[ord(c) for c in w]] for w in words]
    keys = mix(np.arange(1, len(words) + 1, dtype=np.uint64))
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    together = pe.merge_words(np.concatenate(chars), starts, keys, vocabulary, dropout)
    for ids, start, key in zip(chars, starts, keys):
        want = plain_merges(ids.tolist(), pe.skipped(key, np.arange(200), dropout).tolist(), vocabulary)
        for got in (together[start : start + len(ids)], pe.merge_long(ids, key, vocabulary, dropout)):
            assert [i for i in got.tolist() if i != -2] == want


def test_without_dropout_pieces_are_those_of_the_tokenizer(model, vocabulary):
    texts = [t for t in TEXTS if t and "▁" not in t and "\t" not in t]
    ids, counts = pe.encode(texts, np.zeros(len(texts), np.uint64), vocabulary, 0.0)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model)
    assert ids.tolist() == [i for t in texts for i in tokenizer.encode(t)] and counts.sum() == len(ids)


@pytest.mark.parametrize("dropout", [0.0, 0.1, 1.0])
def test_every_text_decodes(vocabulary, dropout):
    keys = mix(np.arange(len(TEXTS), dtype=np.uint64))
    ids, counts = pe.encode(TEXTS, keys, vocabulary, dropout)
    ends = np.cumsum(counts)
    assert [pe.decode(ids[a:b].tolist(), vocabulary) for a, b in zip(ends - counts, ends)] == [t or "" for t in TEXTS]
    for i, text in enumerate(TEXTS):
        alone, _ = pe.encode([text], keys[i : i + 1], vocabulary, dropout)
        assert alone.tolist() == ids[ends[i] - counts[i] : ends[i]].tolist()


def test_merges_are_skipped_at_the_given_rate():
    draws = pe.skipped(mix(np.arange(1, 2001, dtype=np.uint64))[:, None], np.arange(50), 0.1)
    assert draws.mean() == pytest.approx(0.1, abs=0.005) and draws.mean(axis=0) == pytest.approx(0.1, abs=0.03)


def test_a_long_text_without_spaces(vocabulary):
    text = "internationalisation" * 10_000
    ids, _ = pe.encode([text], np.ones(1, np.uint64), vocabulary, 0.1)
    assert pe.decode(ids.tolist(), vocabulary) == text and len(ids) < len(text) / 2


def test_memory_in_use_stays_small_on_a_long_text(vocabulary):
    text = "The international committee meets again tomorrow. " * 40_000
    tracemalloc.start()
    pe.encode([text], np.ones(1, np.uint64), vocabulary, 0.1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * len(text)


def test_pieces_do_not_depend_on_the_blocks(vocabulary, monkeypatch):
    keys = mix(np.arange(len(TEXTS), dtype=np.uint64))
    want = pe.encode(TEXTS, keys, vocabulary, 0.1)
    for chars in (1, 7, 50):
        monkeypatch.setattr(pe, "BLOCK_CHARS", chars)
        assert [x.tolist() for x in pe.encode(TEXTS, keys, vocabulary, 0.1)] == [x.tolist() for x in want]
