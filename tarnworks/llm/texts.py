"""Utilities for processing text batches within a task: size-bounded slicing, tokenization and character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from tarnworks.llm.columns import as_text
from tarnworks.session import ship_package

SLICE_BYTES = 1 << 20
NGRAM_STARTS_AT_ONCE = 1 << 20

# 2 ** 64 divided by the golden ratio, the standard odd multiplier for bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to size-bounded slices of a text column, treating nulls as empty strings. Texts are never split."""
    return map_slices(as_text(text), func, result_type)


def map_slices(
    column: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to :func:`bounded_slices` of a string or array column, without a shuffle.

    ``func`` is broadcast, so any model bound to it is loaded once per worker. Its serialized size must be bounded.
    """
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(result_type)
    def per_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch):
                yield broadcast_func.value(batch[row_slice])

    return per_slice(column)


def bounded_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split strings or integer arrays into slices of at most ``max_bytes``, not counting each slice's first value."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(values)])
        if stop > start
    ]


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches of at most ``max_rows`` rows and about ``max_bytes`` of ``text``."""
    buffer, num_bytes, num_rows = [], 0, 0
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], min(max_bytes, SLICE_BYTES)):
            for start in range(row_slice.start, row_slice.stop, max_rows):
                chunk = batch[start : min(start + max_rows, row_slice.stop)]
                if buffer and (
                    num_bytes >= max_bytes or num_rows + len(chunk) > max_rows
                ):
                    yield pa.concat_batches(buffer)
                    buffer, num_bytes, num_rows = [], 0, 0
                buffer.append(chunk)
                num_bytes = num_bytes + chunk["text"].nbytes
                num_rows = num_rows + len(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets of the text boundaries."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying ``data``. Inverse of :func:`texts_to_bytes`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype("i4"), data))],
    )


def build_translation_table(separators: Iterable[int]) -> np.ndarray:
    """Build a byte lookup table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[list(separators)] = ord(" ")
    return table


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(words),
    )


def combine_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of its next word."""
    mixed = (prefix_hashes ^ (prefix_hashes >> 29)) * HASH_MULTIPLIER + word_hashes
    return (mixed ^ (mixed >> 32)) * HASH_MULTIPLIER


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    num_empty_before = np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    return words.filter(is_non_empty), np.diff(offsets - num_empty_before)


@dataclass(frozen=True)
class EncodedWords:
    """Words of a text batch, dictionary-encoded as ``codes`` into a ``vocabulary`` so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)

    def owners(self) -> np.ndarray:
        """Return the text index of each entry in ``codes``."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one per vocabulary entry) over the words of each text."""
        return np.bincount(self.owners(), word_values[self.codes], len(self.per_text))

    def sum_ngrams(
        self, word_indices: np.ndarray, ngram_values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``ngram_values`` (one per vocabulary n-gram, 1 by default) over the n-grams of each text's words."""
        return self.sum_by_text(
            np.bincount(word_indices, ngram_values, len(self.vocabulary))
        )

    def sum_by_word(self, text_values: np.ndarray) -> np.ndarray:
        """Sum ``text_values`` (one per text) over the occurrences of each vocabulary entry."""
        return np.bincount(
            self.codes, np.repeat(text_values, self.per_text), len(self.vocabulary)
        )


def character_ngrams(
    words: pa.Array, orders: Collection[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and 64-bit hash of every character n-gram, padding non-empty words with a space on each side.

    Results are yielded in one or more chunks of bounded size, regardless of the number or length of the words.
    """
    lengths = pc.utf8_length(words).to_numpy()
    padded_words = pc.binary_join_element_wise("", words.filter(lengths > 0), "", " ")
    joined_text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(padded_words)], padded_words),
        pa.scalar("", padded_words.type),
    )[0].as_py()
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), np.where(lengths > 0, lengths + 2, 0)
    )
    for start in range(0, max(len(joined_text), 1), NGRAM_STARTS_AT_ONCE):
        window = slice(start, start + NGRAM_STARTS_AT_ONCE + max(orders) - 1)
        yield _leading_ngrams(
            np.frombuffer(joined_text[window].encode("utf-32-le"), "<u4"),
            word_indices[window],
            orders,
        )


def _leading_ngrams(
    code_points: np.ndarray, word_indices: np.ndarray, orders: Collection[int]
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams within one word that start at the first ``NGRAM_STARTS_AT_ONCE`` of some code points."""
    ngram_word_indices, ngram_hashes = [], []
    hashes = np.zeros(len(code_points), np.uint64)
    for order in range(1, max(orders) + 1):
        end_positions = slice(order - 1, order - 1 + NGRAM_STARTS_AT_ONCE)
        hashes = (
            hashes[: len(code_points[end_positions])] + code_points[end_positions] + 1
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
        if order in orders:
            within_word = word_indices[: len(hashes)] == word_indices[end_positions]
            ngram_word_indices.append(word_indices[end_positions][within_word])
            ngram_hashes.append(hashes[within_word])
    return np.concatenate(ngram_word_indices), np.concatenate(ngram_hashes)
