"""Test nearest-neighbor search, projections and 2D layouts against brute-force NumPy references."""

import re

import numpy as np
import pytest
from tarnworks.operators.layout import compute_2d_layout
from tarnworks.operators.projection import with_principal_components
from tests.support import assert_same_rows, collect_rows, table


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_clustered_vectors(count, cluster_std, seed=0, clusters=12):
    rng = np.random.default_rng(seed)
    centers = np.random.default_rng(99).normal(size=(clusters, 16))
    return unit(
        centers[rng.integers(clusters, size=count)]
        + cluster_std * rng.normal(size=(count, 16))
    )


def as_table(spark, matrix, id_col="id"):
    return table(
        spark,
        list(enumerate(matrix.tolist())),
        f"{id_col} bigint, vector array<double>",
        3,
    )


def brute_force_knn(queries, index, k, skip_self=False, decimals=6):
    scores = np.round(queries @ index.T, decimals)
    if skip_self:
        np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, axis=1, kind="stable")[
        :, : min(k, len(index) - skip_self)
    ]
    return [
        (q, rank, int(i), float(scores[q, i]))
        for q, row in enumerate(top_k)
        for rank, i in enumerate(row, start=1)
    ]


def brute_force_2d_neighbors(coords, k=10):
    distances = np.linalg.norm(coords[:, None] - coords[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    return {
        (i, int(j)) for i, row in enumerate(np.argsort(distances)[:, :k]) for j in row
    }


def test_principal_components_match_numpy_svd(spark):
    points = np.vstack([make_clustered_vectors(200, 1), np.zeros((1, 16))])
    centered = points - points.mean(axis=0)
    components = np.linalg.svd(centered)[2][:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    projected_df = with_principal_components(as_table(spark, points), "place").select(
        "id", "place"
    )
    assert_same_rows(projected_df, enumerate((centered @ components.T).tolist()))


def test_2d_layout_has_higher_neighbor_recall_than_pca(spark):
    points = make_clustered_vectors(1200, 0.5, clusters=40)
    with_duplicates_df = as_table(
        spark, np.vstack([points, np.repeat(points[:1], 600, axis=0)])
    )
    layout_coords = np.array(
        sorted(collect_rows(compute_2d_layout(with_duplicates_df)))
    )[:, 1:]
    assert (
        np.isfinite(layout_coords).all()
        and (layout_coords[1200:] == layout_coords[0]).all()
    )

    true_neighbors = {
        (q, i) for q, _, i, _ in brute_force_knn(points, points, 10, skip_self=True)
    }
    pca_coords = (
        points
        @ np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[2][:2].T
    )
    layout_recall, pca_recall = (
        len(brute_force_2d_neighbors(coords) & true_neighbors) / len(true_neighbors)
        for coords in (layout_coords[:1200], pca_coords)
    )
    assert layout_recall > 0.5 and layout_recall > 3 * pca_recall
