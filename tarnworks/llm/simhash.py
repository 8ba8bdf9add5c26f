"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and exact search in vantage-point trees.

Fingerprints are deduplicated first. The top levels of a tree, built from a sample, partition them into shards of
bounded size regardless of skew. Each fingerprint is assigned to one shard (as a resident) and is also sent as a query
(a visitor) to any later shard whose boundary it is close to. Each shard builds its own subtree, searches it with both
residents and visitors, and emits only the edges needed to connect its components rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from tarnworks.llm.columns import document_key
from tarnworks.llm.packets import (
    Packet,
    coalesce_arrays,
    reduce_packets,
    map_to_packets,
    split_at_kind,
)
from tarnworks.llm.texts import map_texts, split_words
from tarnworks.llm.vantage_trees import VantageTree
from tarnworks.operators.components import connected_components, merge_roots
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.operators.matrices import chunk_slices
from tarnworks.operators.sampling import collect_sample
from tarnworks.session import ship_package
from tarnworks.workspace import scratch_table_with_count, scratch_table

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 19
LEAF_SIZE = 96
SAMPLES_PER_SHARD = 32
# Caps the collected sample at 32 MB. Past this limit (68 billion texts at the default shard size), shards get larger.
MAX_SHARDS = 1 << 17
MIN_SHARD_SIZE = 1024
SEARCHES_PER_BATCH = 1 << 19
RESIDENTS, VISITORS = range(2)
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprints of ``shingle_words``-word shingles match if their Hamming distance is at most ``max_distance``.

    A task holds up to about ``shard_size`` fingerprints, or fewer to keep all cores busy. This doesn't affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 1 << 19


def simhash(
    text: Column | str, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in the XXH64 hash of more than half of the shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. Each shingle is ``shingle_words`` words joined by
    spaces, and repeated shingles all count. A shorter text is one shingle. A null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its ``fingerprint`` in hexadecimal, and ``component_id``, the smallest id in its group.

    A group is a connected component of matching fingerprints. Blank texts are matched like any others. Duplicate rows
    are preserved. Rows with a null id are grouped too, but are ignored when choosing the ``component_id``.
    """
    members_df = _assign_groups(documents, config, id_column, text_column)
    labeled_df = keyed_join(
        members_df,
        members_df.groupBy("group").agg(F.min("key.id").alias("component_id")),
        ["group"],
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return labeled_df.select(
        col("key.id").alias(id_column),
        hex_fingerprint.alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per :func:`find_near_duplicates` group: one with the smallest id, nulls last."""
    members_df = _assign_groups(documents, config, id_column, text_column)
    key_counts_df = members_df.groupBy("group", "key").agg(F.count("*").alias("copies"))
    canonical_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    with_canonical_df = keyed_join(
        key_counts_df,
        members_df.groupBy("group").agg(canonical_key.alias("first")),
        ["group"],
    )
    is_canonical = col("key") == col("first")
    duplicate_keys_df = materialize_for_join(
        with_canonical_df.filter(~is_canonical | (col("copies") > 1)).select(
            "key", is_canonical.alias("stays")
        )
    )

    key = document_key(documents, id_column, text_column)
    unique_df = documents.join(
        duplicate_keys_df, key == duplicate_keys_df["key"], "left_anti"
    )
    repeated_keys_df = duplicate_keys_df.filter("stays")
    if repeated_keys_df.isEmpty():
        return unique_df
    repeated_rows_df = documents.join(
        repeated_keys_df, key == repeated_keys_df["key"], "left_semi"
    )
    return unique_df.union(repeated_rows_df.dropDuplicates([id_column, text_column]))


def find_hamming_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) between ``fingerprint`` values that give the same components as all matching pairs.

    The driver collects only ``SAMPLES_PER_SHARD`` fingerprints for each of at most ``MAX_SHARDS`` shards, which bounds
    the size of the broadcast tree.
    """
    sc = fingerprints.sparkSession.sparkContext
    ship_package(fingerprints.sparkSession)
    distinct_df, count = scratch_table_with_count(
        fingerprints.select("fingerprint").distinct()
    )
    num_shards = max(
        math.ceil(count / config.shard_size),
        min(sc.defaultParallelism, count // MIN_SHARD_SIZE),
        1,
    )
    sample = collect_sample(
        distinct_df,
        count,
        SAMPLES_PER_SHARD * min(num_shards, MAX_SHARDS),
        ["fingerprint"],
    )
    broadcast_tree = sc.broadcast(
        VantageTree(_unsigned_fingerprints(sample), SAMPLES_PER_SHARD)
    )
    routed_df = map_to_packets(
        distinct_df,
        lambda batches: _route_fingerprints(
            broadcast_tree.value, config.max_distance, batches
        ),
    )
    return reduce_packets(
        routed_df,
        partial(_find_shard_edges, config.max_distance),
        "a long, b long",
        tasks=broadcast_tree.value.leaves,
    )


def _assign_groups(
    documents: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, the smallest fingerprint in its connected component."""
    key = document_key(documents, id_column, text_column)
    fingerprint = simhash(documents[text_column], config.shingle_words)
    members_df = scratch_table(
        documents.select(key.alias("key"), fingerprint.alias("fingerprint"))
    )
    roots_df = connected_components(find_hamming_edges(members_df, config)).toDF(
        "fingerprint", "root"
    )
    return keyed_join(members_df, roots_df, ["fingerprint"], "left").withColumn(
        "group", coalesce("root", "fingerprint")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type)
    )
    joined_bytes = joined[0].as_buffer().to_pybytes()
    word_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(words).to_numpy() + 1)]
    )

    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    skipped_words = np.cumsum(word_counts - shingle_counts) - (
        word_counts - shingle_counts
    )
    first_words = np.arange(len(text_indices)) + skipped_words[text_indices]

    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    for chunk in chunk_slices(len(text_indices), SHINGLES_PER_BATCH):
        word_idx = first_words[chunk]
        text_idx = text_indices[chunk]
        spans = zip(
            word_offsets[word_idx].tolist(),
            (word_offsets[word_idx + widths[text_idx]] - 1).tolist(),
        )
        hashes = np.fromiter(
            (
                xxh64_intdigest(joined_bytes[start:stop], HASH_SEED)
                for start, stop in spans
            ),
            "<u8",
        )
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                text_idx * 256 + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_idx] += byte_counts.reshape(-1, 256) @ BYTE_TO_BITS
    majority_bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _route_fingerprints(
    routing_tree: VantageTree, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Packet]:
    for (points,) in coalesce_arrays(
        ([_unsigned_fingerprints(batch)] for batch in batches), SEARCHES_PER_BATCH
    ):
        search_starts = np.zeros(len(points), np.int64)
        for shard, indices, _ in routing_tree.visit(points, reach=0):
            search_starts[indices] = shard.stop
            yield Packet.of(shard.number, RESIDENTS, points[indices], step=shard.level)
        for shard, indices, gaps in routing_tree.visit(
            points, reach, starts=search_starts
        ):
            yield Packet.of(shard.number, VISITORS, points[indices], gaps)


def _find_shard_edges(
    reach: int, _: int, mail: Iterator[Packet]
) -> Iterator[pa.RecordBatch]:
    local_packets, query_packets = split_at_kind(mail, VISITORS)
    points = np.concatenate([packet.arrays()[0] for packet in local_packets]).view(
        np.uint64
    )
    tree = VantageTree(points, LEAF_SIZE, level=local_packets[0].step)
    signed_points = tree.points.view(np.int64)
    positions = np.arange(len(tree.points))

    roots = positions.copy()
    for a, b in coalesce_arrays(
        tree.matches(tree.points, reach, starts=positions + 1), SEARCHES_PER_BATCH
    ):
        merge_roots(roots, a, b)
    yield pa.record_batch(
        {
            "a": signed_points[roots != positions],
            "b": signed_points[roots[roots != positions]],
        }
    )

    for queries, gaps in coalesce_arrays(
        map(Packet.arrays, query_packets), SEARCHES_PER_BATCH
    ):
        for a, b in coalesce_arrays(
            tree.matches(queries.view(np.uint64), reach, gaps.view(np.uint64)),
            SEARCHES_PER_BATCH,
        ):
            query_idx, root_idx = np.divmod(
                np.unique(a * len(roots) + roots[b]), len(roots)
            )
            yield pa.record_batch(
                {"a": queries[query_idx], "b": signed_points[root_idx]}
            )
