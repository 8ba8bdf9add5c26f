"""Test collision-counting nearest neighbor search against brute-force results."""

import math

import numpy as np
import pytest

from tarnworks.llm.collision_search import (
    CollisionIndex,
    SearchPlan,
    find_nearest_neighbors,
)
from tarnworks.llm.jobs import embedding_neighbors
from tarnworks.sources.inputs import scan
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, final_plan, collect_rows, table


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )


def check_and_compute_recall(neighbors_df, vectors, k):
    """Validate the cosine scores and ranking, and return recall against the exact nearest neighbors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits, neighbors_by_query = 0, {}
    for query_id, _, neighbor_id, score in sorted(collect_rows(neighbors_df)):
        assert neighbor_id != query_id and score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[neighbor_id], abs=1e-12
        )
        neighbors_by_query.setdefault(query_id, []).append((-score, neighbor_id))
    for query_id, top_k in neighbors_by_query.items():
        assert len(top_k) == k and top_k == sorted(top_k)
        hits += len(
            {neighbor_id for _, neighbor_id in top_k}
            & set(np.argsort(-unit_vectors @ unit_vectors[query_id])[: k + 1])
        )
    assert list(neighbors_by_query) == list(range(0, len(vectors), 50))
    return hits / k / len(neighbors_by_query)


@pytest.mark.parametrize("dimensions", [3, 16, 200])
def test_recall_across_shards_and_blocks(spark, dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, dimensions)) * rng.uniform(0.1, 10, size=(3000, 1))
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    neighbors_df = find_nearest_neighbors(
        embeddings_df.filter("vec_id % 50 = 0"),
        embeddings_df,
        5,
        SearchPlan(shard_rows=1100, block_queries=25),
    )
    assert check_and_compute_recall(neighbors_df, vectors, 5) >= 0.9


def test_search_prunes_most_candidates_before_verification():
    vectors = np.random.default_rng(1).normal(size=(16_000, 64))
    index = CollisionIndex(np.arange(len(vectors)), vectors, SearchPlan())
    assert (
        sum(len(ids) for _, ids, _ in index.search(vectors[:20], 5, np.arange(20)))
        == 100
    )
    verified_without_floors = index.verified
    assert verified_without_floors < 0.25 * 20 * len(vectors)
    list(index.search(vectors[:20], 5, np.arange(20), floors=np.full(20, 0.55)))
    assert index.verified - verified_without_floors < verified_without_floors / 4


def test_breaks_ties_by_smallest_id_among_duplicate_vectors(spark):
    embeddings_df = embeddings(
        spark, [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(900, 0, -1)]
    )
    neighbors_df = find_nearest_neighbors(
        embeddings_df.filter("vec_id = 2"), embeddings_df, 3, SearchPlan(shard_rows=200)
    )
    assert_same_rows(neighbors_df, [(2, 1, 1, 1.0), (2, 2, 3, 1.0), (2, 3, 4, 1.0)])


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [1.0, 1.0]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    )
    neighbors_df = find_nearest_neighbors(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), embeddings_df, 5
    )
    assert_same_rows(neighbors_df, [(0, 1, 2, math.sqrt(0.5)), (0, 2, 1, -1.0)])
    assert find_nearest_neighbors(embeddings_df, embeddings(spark, []), 5).isEmpty()
    assert find_nearest_neighbors(embeddings(spark, []), embeddings_df, 5).isEmpty()


def test_deduplicates_id_pairs_without_extra_shuffle(spark):
    queries_df = embeddings(
        spark, [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 0.0, 1.0])]
    )
    embeddings_df = embeddings(
        spark, [(1, [3.0, 4.0]), (2, [-1.0, 0.0]), (2, [0.0, 4.0, 3.0])]
    )
    neighbors_df = find_nearest_neighbors(
        queries_df, embeddings_df, 5, SearchPlan(shard_rows=2, block_queries=2)
    )
    assert_same_rows(neighbors_df, [(0, 1, 1, 0.8), (0, 2, 2, 0.6)])
    assert "Aggregate" not in final_plan(neighbors_df)


def test_job_meets_recall_target(spark, large_source):
    rows = sorted(
        collect_rows(scan(spark, large_source, "embeddings", ["vec_id", "embedding"]))
    )
    neighbors_df = embedding_neighbors(spark, large_source)
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        check_and_compute_recall(
            neighbors_df, np.array([vector for _, vector in rows]), 5
        )
        >= 0.95
    )
