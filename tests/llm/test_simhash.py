"""Test SimHash fingerprints, vantage-point trees and near-duplicate groups against brute-force references."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tarnworks.llm.jobs import near_duplicate_groups
from tarnworks.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from tarnworks.llm.vantage_trees import VantageTree
from tarnworks.operators.components import connected_components
from tarnworks.sources.inputs import scan
from tarnworks.operators.sampling import collect_sample
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, collect_rows, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_connected_components(points, max_distance):
    """Label each point with the lowest index in its component, linking points within the given Hamming distance."""
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    labels = np.arange(len(points))
    while (
        (
            min_labels := np.where(adjacency, labels, len(points)).min(
                axis=1, initial=len(points)
            )
        )
        < labels
    ).any():
        labels = min_labels
    return labels


def reference_simhash_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_connected_components(np.array(fingerprints, np.uint64), 4)
    return [
        (doc_id, f"{value:016x}", rows[label][0])
        for (doc_id, _), value, label in zip(rows, fingerprints, labels)
    ]


def make_clustered_points(seed):
    """Generate unique 64-bit points: scattered pairs, a dense cluster and a long chain of neighbors."""
    rng = random.Random(seed)

    def flip_random_bits(point, num_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    points = [rng.getrandbits(64) for _ in range(500)]
    points += [flip_random_bits(point, rng.randint(1, 6)) for point in points]
    points += [flip_random_bits(points[0], rng.randint(0, 4)) for _ in range(700)] + [
        0,
        2**64 - 1,
    ]
    for _ in range(60):
        points.append(flip_random_bits(points[-1], 4))
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("reach", [0, 1, 4, 7])
def test_tree_radius_search_matches_brute_force(reach):
    tree = VantageTree(make_clustered_points(1), leaf_size=3)
    queries = make_clustered_points(1)[::3] ^ np.uint64(reach > 0)
    actual_pairs = {
        pair for batch in tree.matches(queries, reach) for pair in zip(*batch)
    }
    assert actual_pairs == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ tree.points) <= reach))
    )


def test_tree_prunes_most_candidates_on_large_input():
    points = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    visits = VantageTree(points, leaf_size=16).visit(points[:200], 4)
    assert sum(
        (leaf.stop - leaf.start) * len(queries) for leaf, queries, _ in visits
    ) < 0.07 * 200 * len(points)


@pytest.mark.parametrize("shard_size", [150, 100_000])
def test_shards_lose_no_link_and_pass_on_few(spark, shard_size):
    signed = np.sort(make_clustered_points(2).view(np.int64))
    fingerprints_df = table(
        spark, [(value,) for value in signed.tolist()], "fingerprint long", partitions=3
    )
    edges_df = find_hamming_edges(fingerprints_df, SimHashConfig(shard_size=shard_size))
    roots = signed[reference_connected_components(signed.view(np.uint64), 4)]
    assert_same_rows(
        connected_components(edges_df),
        [(a, b) for a, b in zip(signed.tolist(), roots.tolist()) if a != b],
    )
    assert edges_df.count() < 5 * len(signed)


def test_max_shards_caps_sample_size(spark, monkeypatch):
    sample_sizes = []

    def collect_sample_spy(rows, count, size, columns):
        sample_sizes.append(size)
        return collect_sample(rows, count, size, columns)

    monkeypatch.setattr("tarnworks.llm.simhash.MAX_SHARDS", 2)
    monkeypatch.setattr("tarnworks.llm.simhash.collect_sample", collect_sample_spy)
    test_shards_lose_no_link_and_pass_on_few(spark, shard_size=10)
    assert sample_sizes == [64]


def make_edge_case_rows():
    long_text = random_text(random.Random(1), 500_000)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one\n",
        "É",
        "é",
        "a\x00b\xa0c",
        "a b c d",
        "A\x0bB\x0cC\rD",
        "x " * 9,
    ]
    rows = [
        *enumerate([*texts, "a b c d e"], start=10),
        (3, long_text),
        (2, f"{long_text} and more"),
    ]
    return [*rows, (2, "other"), (None, "one"), (None, "only")]


def test_find_near_duplicates_handles_edge_cases(spark):
    rows = make_edge_case_rows() + [(13, "One")]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows, partitions=3)),
        reference_simhash_groups(rows),
    )
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents_df = documents(
        spark, make_edge_case_rows() + [(13, "One"), (None, "only")], partitions=3
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (10, 13, 15, 16, 17, 18, 20, 21, 2, 2, None)],
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_job_matches_brute_force(spark, source):
    rows = collect_rows(scan(spark, source, "documents", ["doc_id", "text"]))
    assert_same_rows(
        near_duplicate_groups(spark, source), reference_simhash_groups(rows)
    )
