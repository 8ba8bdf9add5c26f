"""Tests for the k-nearest-neighbor graph against brute-force search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tarnworks.operators import neighbor_graph as descent
from tarnworks.plans.forum.topics import question_neighbor_graph
from tests.support import collect_rows, run_sql, table
from tests.test_forum import embedding
from tests.test_vectors import as_table, make_clustered_vectors

POINT_SCHEMA = "id bigint, vector array<double>"


def compute_recall(edges, ids, vectors, k):
    index_by_id = {point_id: index for index, point_id in enumerate(ids)}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert sorted(edge[:2] for edge in edges) == [
        (point_id, rank) for point_id in sorted(ids) for rank in range(1, k + 1)
    ]
    assert len(
        {(point_id, neighbor_id) for point_id, _, neighbor_id, _ in edges}
    ) == len(edges)
    assert all(
        abs(score - scores[index_by_id[point_id], index_by_id[neighbor_id]]) < 2e-6
        for point_id, _, neighbor_id, score in edges
    )
    kth_best = np.sort(scores)[:, -k]
    return np.mean(
        [
            score >= kth_best[index_by_id[point_id]] - 2e-6
            for point_id, _, _, score in edges
        ]
    )


def test_question_neighbor_graph_has_high_recall(spark, large_source):
    texts = "SELECT id, title || ' ' || body AS text FROM qa_questions WHERE regexp_matches(text, '[A-Za-z0-9]')"
    ids, texts = zip(*collect_rows(run_sql(texts, large_source)))
    edges = collect_rows(question_neighbor_graph(spark, large_source))
    assert (
        compute_recall(edges, ids, np.array([embedding(text) for text in texts]), 10)
        >= 0.9
    )


def test_candidate_group_size_is_bounded_with_many_duplicate_vectors(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(1500, 12))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_dfs = []
    get_candidates = descent._neighborly_guests
    monkeypatch.setattr(
        descent,
        "_neighborly_guests",
        lambda *args: candidate_dfs.append(get_candidates(*args)) or candidate_dfs[-1],
    )
    edges = collect_rows(
        descent.build_knn_graph(
            table(spark, list(enumerate(vectors.tolist())), POINT_SCHEMA), 5, kept=15
        )
    )
    assert compute_recall(edges, range(1500), vectors, 5) >= 0.9
    assert (
        max(
            count
            for df in candidate_dfs
            for _, count in df.groupBy("host").count().collect()
        )
        == 2 * 15
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_points_form_complete_graph(spark, count):
    edges = descent.build_knn_graph(
        table(spark, [(n, [1.0, float(n)]) for n in range(count)], POINT_SCHEMA), 5
    )
    expected = [(a, b) for a in range(count) for b in range(count) if a != b]
    assert sorted(collect_rows(edges.select("id", "neighbor_id"))) == expected


def test_large_table_converges_in_one_iteration_with_high_recall(spark, monkeypatch):
    vectors = make_clustered_vectors(9000, 0.7, clusters=60)
    iterations = []
    get_candidates = descent._neighborly_guests
    monkeypatch.setattr(
        descent,
        "_neighborly_guests",
        lambda *args: iterations.append(args) or get_candidates(*args),
    )
    edges = np.array(
        sorted(collect_rows(descent.build_knn_graph(as_table(spark, vectors), 10)))
    ).reshape(9000, 10, 4)
    assert len(iterations) == 1
    neighbor_ids = edges[:, :, 2].astype(int)
    scores = edges[:, :, 3]
    assert (
        np.abs(np.einsum("ij,ikj->ik", vectors, vectors[neighbor_ids]) - scores).max()
        < 2e-6
    )
    tenth_best = np.sort(vectors[::20] @ vectors.T)[:, -11]
    assert np.mean(scores[::20] >= tenth_best[:, None] - 2e-6) >= 0.99


def test_skewed_cells_are_split_without_dropping_points(spark, monkeypatch):
    monkeypatch.setattr(descent, "MAX_RANDOM_START", 0)
    monkeypatch.setattr(descent, "ROOM_GUESTS", 200)
    vectors = make_clustered_vectors(1500, 0.7)
    vectors[::3] = vectors[0]
    points = as_table(spark, vectors)
    group_sizes = (
        descent._assign_probe_cells(points, 1500, 20).groupBy("cell", "room").count()
    )
    assert max(size for *_, size in group_sizes.collect()) < 260
    edges = collect_rows(descent.build_knn_graph(points, 5))
    assert compute_recall(edges, range(1500), vectors, 5) >= 0.95


def test_duplicate_rows_in_group_do_not_create_self_loops():
    group = pa.table({"id": [7, 3, 7], "vector": [[1.0, 0.0], [0.6, 0.8], [1.0, 0.0]]})
    assert descent._find_group_neighbors(group, 5).to_pydict() == {
        "id": [3, 7],
        "others": [[7], [3]],
        "scores": [[0.6]] * 2,
    }
    assert descent._find_group_neighbors(group[:1], 5).to_pydict() == {
        "id": [7],
        "others": [[]],
        "scores": [[]],
    }


def test_candidate_partition_count_scales_with_point_count(spark, monkeypatch, capsys):
    materialize = descent.scratch_table
    monkeypatch.setattr(descent, "GUESTS_PER_TASK", 100)
    monkeypatch.setattr(descent, "task_count", lambda _: 2)
    monkeypatch.setattr(
        descent,
        "scratch_table",
        lambda df, **options: df.explain() or materialize(df, **options),
    )
    vectors = make_clustered_vectors(30, 1)
    assert (
        compute_recall(
            collect_rows(descent.build_knn_graph(as_table(spark, vectors), 10)),
            range(30),
            vectors,
            10,
        )
        == 1
    )
    assert set(
        re.findall(r"hashpartitioning\(host#\d+L, (\d+)\)", capsys.readouterr().out)
    ) == {"12"}
