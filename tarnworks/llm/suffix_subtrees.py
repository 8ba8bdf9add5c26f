"""Frequent phrase counting with a word-level suffix tree built as independent subtrees, as in ERA (Mansour et al.).

Each word starts a suffix, which is truncated at the maximum phrase length or the end of its clause. The tree is
partitioned vertically: a scan counts the suffixes under each one-word prefix, prefixes that exceed the per-task budget
are extended by one word and rescanned, and the rest are bin-packed into groups that fit the budget. One task then
builds each group's subtree, and a phrase's count is the sum of the leaf counts below its node.

Prefixes are counted in a bounded table of hash slots, which is used only to plan the groups. The subtrees store the
actual words, so hash collisions do not affect phrase counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tarnworks.llm.packets import group_by_destination
from tarnworks.llm.texts import (
    EncodedWords,
    build_translation_table,
    combine_hashes,
    bytes_to_texts,
    hash_words,
    rebatch,
    texts_to_bytes,
)
from tarnworks.session import ship_package

# Phrases never span these punctuation marks or line breaks.
CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
CLAUSE_BYTE_TABLE = build_translation_table(CLAUSE_DELIMITERS)
IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(CLAUSE_DELIMITERS))

PORTION_BYTES, PORTION_ROWS = 6 << 20, 1 << 18
TEXT_BYTES_PER_WORD = 6
SLOTS_PER_GROUP = 64
FEWEST_SLOTS = 1 << 12
MOST_SLOTS = 1 << 22
MIN_GROUP_SIZE = 1 << 16
PREFIX_EXTENDED = -1
PAYLOAD_SCHEMA = "group int, corpus string, words binary, totals binary"
COUNT_SCHEMA = "corpus string, phrase string, words int, count long"


def count_phrases(
    texts_df: DataFrame, max_words: int, min_count: int, budget: int
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a corpus.

    Returns the columns ``corpus``, ``phrase``, ``words`` (phrase length) and ``count``. ``texts_df`` must have non-null
    ``corpus`` and ``text`` columns, and is scanned once per prefix length plus two more times. Each task holds about
    ``budget`` suffixes. The count of the empty phrase (the root node) is the total word count of its corpus.
    """
    ship_package(texts_df.sparkSession)
    plan = plan_partition(texts_df, max_words, budget)
    broadcast_plan = texts_df.sparkSession.sparkContext.broadcast(plan)
    payloads_df = texts_df.mapInArrow(
        partial(_partition_suffixes, broadcast_plan), PAYLOAD_SCHEMA
    )
    partitioned_df = payloads_df.repartitionById(
        max(plan.groups, 1), "group"
    ).sortWithinPartitions("group", "corpus")
    nodes_df = partitioned_df.mapInArrow(
        partial(_count_subtree_phrases, broadcast_plan, min_count, budget), COUNT_SCHEMA
    )
    counts_df = nodes_df.groupBy("corpus", "phrase", "words").agg(
        F.sum("count").alias("count")
    )
    return counts_df.filter(col("count") >= min_count)


@dataclass(frozen=True)
class Suffixes:
    """Truncated suffixes stored as ``codes`` into a ``vocabulary``, one row per depth, padded with empty words."""

    corpora: pa.Array
    corpus_codes: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, depth: int) -> Suffixes:
        data, text_offsets = texts_to_bytes(batch["text"])
        clause_offsets = np.sort(
            np.concatenate([text_offsets, np.flatnonzero(IS_CLAUSE_DELIMITER[data])])
        )
        words = EncodedWords.of(bytes_to_texts(CLAUSE_BYTE_TABLE[data], clause_offsets))
        remaining_words = np.repeat(
            np.cumsum(words.per_text), words.per_text
        ) - np.arange(len(words.codes))
        codes = np.full((depth, len(words.codes)), len(words.vocabulary), np.int32)
        for shift, row in enumerate(codes):
            shifted_codes = words.codes[shift:]
            np.copyto(
                row[: len(shifted_codes)],
                shifted_codes,
                where=remaining_words[: len(shifted_codes)] > shift,
            )

        corpora = batch["corpus"].dictionary_encode()
        clause_text_indices = (
            text_offsets[:-1].searchsorted(clause_offsets[:-1], "right") - 1
        )
        corpus_codes = np.repeat(
            corpora.indices.to_numpy()[clause_text_indices], words.per_text
        )
        return cls(
            corpora.dictionary,
            corpus_codes,
            pa.concat_arrays([words.vocabulary, pa.array([""])]),
            codes,
        )


@dataclass(frozen=True)
class VerticalPartition:
    """For each prefix length, maps every hash slot to a group, or to ``PREFIX_EXTENDED`` if it needs a longer prefix."""

    depth: int
    slots: int
    levels: tuple[np.ndarray, ...] = ()
    groups_up_to_level: tuple[int, ...] = ()

    @property
    def groups(self) -> int:
        return max(self.groups_up_to_level, default=0)

    @property
    def is_complete(self) -> bool:
        return bool(self.levels) and not (self.levels[-1] == PREFIX_EXTENDED).any()

    def prefix_words(self, group: int) -> int:
        return int(np.searchsorted(self.groups_up_to_level, group, "right")) + 1

    def with_level(self, slot_counts: np.ndarray, capacity: int) -> VerticalPartition:
        """Return a new plan with the slots of the next prefix length bin-packed into groups, largest first.

        At maximum depth, a slot over capacity gets its own group. Its suffixes are mostly duplicates, so it has few leaves.
        """
        needs_extension = (slot_counts > capacity) & (len(self.levels) + 1 < self.depth)
        level = np.where(needs_extension, PREFIX_EXTENDED, 0).astype(np.int32)
        pending_slots = np.flatnonzero(~needs_extension & (slot_counts > 0))
        num_groups, remaining_capacity = self.groups, 0
        for slot in pending_slots[
            np.argsort(-slot_counts[pending_slots], kind="stable")
        ]:
            if slot_counts[slot] > remaining_capacity:
                num_groups = num_groups + 1
                remaining_capacity = capacity
            level[slot], remaining_capacity = (
                num_groups - 1,
                remaining_capacity - slot_counts[slot],
            )
        return VerticalPartition(
            self.depth,
            self.slots,
            (*self.levels, level),
            (*self.groups_up_to_level, num_groups),
        )

    def route(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and, for unassigned suffixes, the hash slot at the next prefix length."""
        word_hashes = hash_words(suffixes.vocabulary)
        prefix_hashes = hash_words(suffixes.corpora)[suffixes.corpus_codes]
        groups = np.full(len(prefix_hashes), PREFIX_EXTENDED, np.int32)
        unassigned = np.arange(len(prefix_hashes))
        for codes, level in zip(suffixes.codes, [*self.levels, None]):
            prefix_hashes = combine_hashes(
                prefix_hashes, word_hashes[codes[unassigned]]
            )
            if level is not None:
                groups[unassigned] = level_groups = level[self._slots_of(prefix_hashes)]
                unassigned = unassigned[level_groups == PREFIX_EXTENDED]
                prefix_hashes = prefix_hashes[level_groups == PREFIX_EXTENDED]
        return groups, self._slots_of(prefix_hashes)

    def _slots_of(self, prefix_hashes: np.ndarray) -> np.ndarray:
        return ((prefix_hashes >> 32) * np.uint64(self.slots) >> 32).view(np.int64)


def plan_partition(texts_df: DataFrame, depth: int, budget: int) -> VerticalPartition:
    """Plan groups of at most ``budget`` suffixes, using smaller groups if cores would otherwise be idle.

    One value per slot is collected and broadcast. A corpus too large for ``MOST_SLOTS`` gets larger groups instead.
    """
    sc = texts_df.sparkSession.sparkContext
    estimated_words = (
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_WORD
    capacity = max(
        min(budget, max(estimated_words // sc.defaultParallelism, MIN_GROUP_SIZE)),
        2 * estimated_words // MOST_SLOTS,
    )
    plan = VerticalPartition(
        depth,
        min(
            max(SLOTS_PER_GROUP * estimated_words // capacity, FEWEST_SLOTS), MOST_SLOTS
        ),
    )
    while not plan.is_complete:
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_prefixes, sc.broadcast(plan)), "slot long, load long"
        )
        totals = (
            partial_counts_df.groupBy("slot").agg(F.sum("load").alias("load")).toArrow()
        )
        slot_counts = np.zeros(plan.slots, np.int64)
        slot_counts[totals["slot"].to_numpy()] = totals["load"].to_numpy()
        plan = plan.with_level(slot_counts, capacity)
    return plan


class Subtree:
    """A suffix subtree stored as sorted, distinct leaves.

    ``totals`` holds each leaf's count and ``forks`` the length of its longest common prefix (LCP) with the previous
    leaf. The ``words`` input has one array per chunk in depth-major order: the first word of every suffix, then the
    second, and so on.
    """

    def __init__(self, words: list[pa.Array], totals: list[np.ndarray], depth: int):
        encoded = pa.chunked_array(words).dictionary_encode()
        self.vocabulary = encoded.chunks[-1].dictionary
        codes = np.hstack(
            [chunk.indices.to_numpy().reshape(depth, -1) for chunk in encoded.chunks]
        )
        order = _lexicographic_order(codes, len(self.vocabulary))
        codes = codes[:, order]
        lcp_lengths = np.zeros(len(order), np.int32)
        lcp_lengths[1:] = np.logical_and.accumulate(codes[:, 1:] == codes[:, :-1]).sum(
            axis=0
        )
        leaf_indices = np.flatnonzero(lcp_lengths < depth)
        self.codes = codes[:, leaf_indices]
        self.forks = lcp_lengths[leaf_indices]
        self.totals = np.add.reduceat(np.concatenate(totals)[order], leaf_indices)

    @classmethod
    def grow(
        cls, chunks: Iterable[tuple[pa.Array, np.ndarray]], depth: int, budget: int
    ) -> Subtree:
        """Build a subtree incrementally, merging duplicates every ``budget`` suffixes so hot ones use no extra memory."""
        words, totals, num_pending = [], [], 0
        for chunk_words, chunk_totals in chunks:
            if num_pending > budget:
                tree = cls(words, totals, depth)
                words = [tree.vocabulary.take(tree.codes.ravel())]
                totals = [tree.totals]
                num_pending = 0
            words.append(chunk_words)
            totals.append(chunk_totals)
            num_pending += len(chunk_totals)
        return cls(words, totals, depth)

    def nodes(self, depth: int, min_count: int) -> tuple[pa.Array, np.ndarray]:
        """Return the phrases at ``depth`` that occur at least ``min_count`` times, and their counts."""
        if depth == 0:
            return pa.array([""]), self.totals.sum(keepdims=True)
        first_leaves = np.flatnonzero(self.forks < depth)
        counts = np.add.reduceat(self.totals, first_leaves)
        is_padding = (
            self.codes[depth - 1, first_leaves] == self.vocabulary.index("").as_py()
        )
        keep_mask = (counts >= min_count) & ~is_padding
        words = (
            self.vocabulary.take(codes)
            for codes in self.codes[:depth, first_leaves[keep_mask]]
        )
        return pc.binary_join_element_wise(*words, " "), counts[keep_mask]


def _lexicographic_order(codes: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Return the indices that sort the columns lexicographically, packing as many words as fit into each sort key."""
    bits_per_word = vocabulary_size.bit_length()
    sort_keys = []
    for depth, row in enumerate(codes):
        sort_keys.append(
            sort_keys.pop() << bits_per_word | row
            if depth % (63 // bits_per_word)
            else row.astype(np.int64)
        )
    return np.lexsort(sort_keys[::-1])


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[Suffixes]:
    return (
        Suffixes.of(batch, depth)
        for batch in rebatch(batches, PORTION_BYTES, PORTION_ROWS)
    )


def _count_prefixes(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    plan = shared.value
    slot_counts = np.zeros(plan.slots, np.int64)
    for suffixes in _extract_suffixes(batches, len(plan.levels) + 1):
        slot_counts += np.bincount(plan.route(suffixes)[1], minlength=len(slot_counts))
    yield pa.record_batch(
        {"slot": np.flatnonzero(slot_counts), "load": slot_counts[slot_counts > 0]}
    )


def _partition_suffixes(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct suffixes and their counts as one compressed payload per group and corpus."""
    plan = shared.value
    for suffixes in _extract_suffixes(batches, plan.depth):
        routing_keys = (
            plan.route(suffixes)[0].astype(np.int64) * len(suffixes.corpora)
            + suffixes.corpus_codes
        )
        suffix_table = pa.table(
            {
                "address": routing_keys,
                **{str(depth): row for depth, row in enumerate(suffixes.codes)},
            }
        )
        suffix_counts = suffix_table.group_by(
            suffix_table.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        codes = np.array(
            [suffix_counts[name].to_numpy() for name in suffix_table.column_names[1:]]
        )
        totals = suffix_counts["count_all"].to_numpy().astype("<i8")
        payloads = []
        for routing_key, row_indices in group_by_destination(
            suffix_counts["address"].to_numpy()
        ):
            words = suffixes.vocabulary.take(codes[:, row_indices].ravel())
            joined_words = pc.binary_join(
                pa.ListArray.from_arrays([0, len(words)], words), " "
            )[0].as_buffer()
            group, corpus_code = divmod(routing_key, len(suffixes.corpora))
            compressed = (
                zstandard.compress(data, 1)
                for data in (joined_words, totals[row_indices].tobytes())
            )
            payloads.append(
                (np.int32(group), suffixes.corpora[corpus_code].as_py(), *compressed)
            )
        if payloads:
            yield pa.record_batch(
                list(zip(*payloads)), names=["group", "corpus", "words", "totals"]
            )


def _count_subtree_phrases(
    shared: Broadcast, min_count: int, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the subtree for each group and corpus, and yield its phrase counts.

    Phrases shorter than the group's prefix length also have leaves in other groups, so their partial counts are
    emitted regardless of ``min_count``.
    """
    plan = shared.value
    payloads = (payload for batch in batches for payload in batch.to_pylist())
    for (group, corpus), group_payloads in groupby(
        payloads, itemgetter("group", "corpus")
    ):
        tree = Subtree.grow(map(_decode_payload, group_payloads), plan.depth, budget)
        for depth in range(plan.depth + 1):
            phrases, counts = tree.nodes(
                depth, min_count if depth >= plan.prefix_words(group) else 1
            )
            columns = [
                pa.repeat(corpus, len(counts)),
                phrases,
                np.full(len(counts), depth, np.int32),
                counts,
            ]
            yield pa.record_batch(columns, names=["corpus", "phrase", "words", "count"])


def _decode_payload(parcel: dict) -> tuple[pa.Array, np.ndarray]:
    words = (
        pc.split_pattern(pa.array([zstandard.decompress(parcel["words"])]), b" ")
        .flatten()
        .view(pa.string())
    )
    return words, np.frombuffer(zstandard.decompress(parcel["totals"]), "<i8")
