"""Tokenization and grid partitioning of words and bigrams.

A word's key is its 64-bit hash. Purely to save space, a common word's key is instead its index in the list of
common-word hashes. The key assigns each word to one of ``side`` stripes. A bigram belongs to the cell whose row is its
context's stripe and whose column is its dish's stripe, where the dish is the next word. Each cell therefore needs only
two stripes, and even the most frequent word's bigrams are spread across a whole row and a whole column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when
from xxhash import xxh3_64_intdigest

from tarnworks.llm.packets import Router, coalesce_arrays
from tarnworks.llm.texts import EncodedWords, bounded_slices

END_TOKEN = b""
BLOCK_BYTES = 12 << 20
ENTRIES_PER_MERGE = 1 << 20


class PacketKind(IntEnum):
    """Packet payload types, in the order a task receives them.

    A word's position is its index in its stripe's sorted keys, and a pair id combines the positions of a bigram's
    two words. Both are delta-encoded.
    """

    CONTEXT_WORDS = auto()  # keys, counts
    DISH_WORDS = auto()  # same, for a cell's column
    CONTEXT_TOTALS = auto()  # positions, table counts in each word's restaurant
    DISH_TOTALS = (
        auto()
    )  # positions, each word's customer count and then its table count in the parent restaurant
    CONTEXT_NEEDS = (
        auto()
    )  # positions of the words a cell resamples; step holds the requesting cell
    DISH_NEEDS = auto()  # same, for that cell's column
    CONTEXT_FACTORS = (
        auto()
    )  # those words' factors in a sweep's rates, as float64 bit patterns
    DISH_FACTORS = auto()  # same, for the column; sums holds the column's length
    SINGLE_PAIRS = auto()  # pair ids
    REPEATED_PAIRS = auto()  # pair ids, counts
    COUNTS = auto()  # bigrams encoded by PairRouter, with their counts
    TOKENS = (
        auto()
    )  # bigrams encoded by PairRouter, with the digests and sizes of their texts
    SCORES = auto()  # digests and sizes of texts, then sums over their tokens


@dataclass(frozen=True)
class TokenBlock:
    """The tokens of several texts, dictionary-encoded against the sorted keys in ``words``.

    A text's tokens are its ASCII-lowercased words followed by an end token, which is the empty word. The end token
    is also the context of a text's first token.
    """

    words: np.ndarray
    dishes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, common: np.ndarray) -> TokenBlock:
        chunks = [
            EncodedWords.of(pc.ascii_lower(texts[rows]))
            for rows in bounded_slices(texts)
        ]
        hashes = [
            word_hashes(
                [*chunk.vocabulary.cast(pa.binary()).to_numpy(False), END_TOKEN]
            )
            for chunk in chunks
        ]
        distinct_hashes, hash_indices = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        words, key_indices = np.unique(
            word_keys(distinct_hashes, common), return_inverse=True
        )
        code_maps = np.split(
            key_indices[hash_indices].astype(np.int32),
            np.cumsum([len(chunk) for chunk in hashes]),
        )
        dishes = [
            code_map[np.insert(chunk.codes, np.cumsum(chunk.per_text), -1)]
            for chunk, code_map in zip(chunks, code_maps)
        ]
        return cls(
            words,
            np.concatenate(dishes),
            np.concatenate([chunk.per_text for chunk in chunks]) + 1,
        )

    @property
    def contexts(self) -> np.ndarray:
        return np.roll(self.dishes, 1)


class PairRouter(Router):
    """Routes context keys, dish keys and payload columns to a lane (subpartition) of their cell.

    A cell has one lane for each task that shares its work, and the first payload column selects the lane. A packet
    holds the dictionary-encoded contexts (distinct keys, then codes), the same for dishes, and the run-length-encoded
    payload columns (run lengths, then values).
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: PacketKind,
        side: int,
        lanes_per_cell: np.ndarray | int = 1,
    ):
        lane_offsets = np.append(0, np.broadcast_to(lanes_per_cell, side**2).cumsum())
        super().__init__(kind, int(lane_offsets[-1]))
        self.side = side
        self.first_lanes = spark.sparkContext.broadcast(lane_offsets)

    def cell_of(self, lane: int) -> int:
        return int(np.searchsorted(self.first_lanes.value, lane, side="right")) - 1

    def place_of(
        self, contexts: np.ndarray, dishes: np.ndarray, *payload: np.ndarray
    ) -> np.ndarray:
        cells = contexts % self.side * self.side + dishes % self.side
        lane_offsets = self.first_lanes.value
        return lane_offsets[cells] + payload[0] % np.diff(lane_offsets)[cells]

    def encode(
        self, contexts: np.ndarray, dishes: np.ndarray, *payload: np.ndarray
    ) -> list[np.ndarray]:
        is_run_boundary = np.logical_or.reduce(
            [column[1:] != column[:-1] for column in payload]
        )
        run_starts = np.append(0, np.flatnonzero(is_run_boundary) + 1)
        encoded_words = [
            *np.unique(contexts, return_inverse=True),
            *np.unique(dishes, return_inverse=True),
        ]
        return [
            *encoded_words,
            np.diff(run_starts, append=len(dishes)),
            *(column[run_starts] for column in payload),
        ]

    def decode(self, *arrays: np.ndarray) -> list[np.ndarray]:
        contexts, context_codes, dishes, dish_codes, run_lengths, *payload = arrays
        return [
            contexts[context_codes],
            dishes[dish_codes],
            *(np.repeat(column, run_lengths) for column in payload),
        ]


def blocks(
    batches: Iterator[pa.RecordBatch], common: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, TokenBlock]]:
    """Split batches into size-bounded slices, and yield each slice with its tokenized ``text`` column."""
    for batch in batches:
        num_slices = batch["text"].nbytes // BLOCK_BYTES + 1
        for rows in bounded_slices(
            batch["text"], batch["text"].nbytes // num_slices + 1
        ):
            yield batch[rows], TokenBlock.of(batch["text"][rows], common)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def word_keys(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    positions = find(common, hashes)
    return np.where(positions < len(common), positions, hashes)


def replicate_to_cells(stripes: DataFrame, side: int) -> DataFrame:
    """Replicate each stripe's context packets to every cell in its row, and its dish packets to its column."""
    stripe = col("place")
    other_stripe = col("other")
    is_row = col("kind").isin(
        int(PacketKind.CONTEXT_WORDS), int(PacketKind.CONTEXT_TOTALS)
    )
    cell = when(is_row, stripe * side + other_stripe).otherwise(
        other_stripe * side + stripe
    )
    replicas = stripes.withColumn("other", explode(sequence(lit(0), lit(side - 1))))
    return replicas.withColumn("place", cell).drop("other")


def sum_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their sums from a stream of (keys, values). Keys must be non-negative."""
    keys = np.zeros(0, np.int64)
    totals = np.zeros(0, np.int64)
    for chunk_keys, chunk_values in coalesce_arrays(chunks, ENTRIES_PER_MERGE):
        keys = np.concatenate([keys, chunk_keys])
        totals = np.concatenate([totals, chunk_values])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys = keys[group_starts]
        totals = np.add.reduceat(totals[order], group_starts)
    return keys, totals


def find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the position of each value in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    positions = np.searchsorted(keys, values)
    present = positions < len(keys)
    present[present] = keys[positions[present]] == values[present]
    return np.where(present, positions, len(keys))
