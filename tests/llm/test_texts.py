"""Tests for task-local word and character n-gram processing. All texts are synthetic."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tarnworks.llm.backtracking import BacktrackingEncoder
from tarnworks.llm.texts import character_ngrams

WORDS = ["banana", "", "a", "ananas", "é😀é😀", "x" * 40]
NGRAM_ORDERS = (2, 3, 5)


def count_word_ngrams(words):
    batches = character_ngrams(pa.array(words, pa.string()), NGRAM_ORDERS)
    return Counter(zip(*(np.concatenate(column).tolist() for column in zip(*batches))))


def test_hashes_match_only_for_equal_ngrams():
    padded_words = [f" {word} " for word in WORDS if word]
    expected = Counter(
        word[start : start + n]
        for word in padded_words
        for n in NGRAM_ORDERS
        for start in range(len(word) - n + 1)
    )
    actual = Counter(
        ngram_hash for _, ngram_hash in count_word_ngrams(WORDS).elements()
    )
    assert sorted(actual.values()) == sorted(expected.values())
    assert not count_word_ngrams([]) and not count_word_ngrams([""])


@pytest.mark.parametrize("starts", [1, 3, 16])
def test_batches_are_bounded_and_preserve_ngrams_at_boundaries(monkeypatch, starts):
    single_batch_counts = count_word_ngrams(WORDS)
    monkeypatch.setattr("tarnworks.llm.texts.NGRAM_STARTS_AT_ONCE", starts)
    assert count_word_ngrams(WORDS) == single_batch_counts
    assert max(
        len(hashes) for _, hashes in character_ngrams(pa.array(WORDS), NGRAM_ORDERS)
    ) <= starts * len(NGRAM_ORDERS)


def test_encoding_long_word_stores_one_match_per_position():
    encoder = BacktrackingEncoder(["a"], [("a" * 2**power,) * 2 for power in range(5)])
    tracemalloc.start()
    token_ids = encoder.encode("a" * 32_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [encoder.tokens[token_id] for token_id in token_ids] == [
        "a" * 32
    ] * 1000 and peak_bytes < 50 * 32_000
