"""Compute a 2D layout of vectors that keeps nearest neighbors close together.

Positions are initialized with PCA. t-SNE forces then attract each point to its nearest neighbors and repel it
from all other points, with the repulsion estimated by negative sampling. Points are partitioned into blocks of
similar vectors. In each pass, a task optimizes one block for many small steps while all other points stay fixed;
a join then gives every block the updated positions of its neighbors in other blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tarnworks.operators.cells import fit_centers, with_cell
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.neighbor_graph import build_knn_graph
from tarnworks.operators.projection import with_principal_components
from tarnworks.operators.sampling import collect_sample
from tarnworks.operators.upserts import latest_per_key
from tarnworks.workspace import (
    scratch_table_with_count,
    truncate_lineage,
    scratch_table,
)

BLOCK_POINTS = 8_000
MIN_BLOCKS = 4
STEPS_PER_PASS = 80

# Number of points sampled to approximate the repulsion from outside a block.
NEGATIVE_SAMPLE_POOL_SIZE = 1024
NEGATIVE_SAMPLES_PER_STEP = 8
REPULSION_STRENGTH = 250.0

# Forces of this magnitude or more are clipped to a full step. The step size decays from 1 to 0 over all passes.
FULL_STEP_FORCE = 2.0


def compute_2d_layout(
    points: DataFrame, num_neighbors: int = 10, num_passes: int = 5
) -> DataFrame:
    """Return ``id``, ``x`` and ``y`` for each of the ``points`` (unique ``id``, unit-length ``vector``).

    Identical vectors are deduplicated and share one position, so many duplicates don't crowd out the other points.
    """
    points = scratch_table(points.select("id", "vector"))
    distinct = latest_per_key(
        points.select(xxhash64("vector").alias("id"), "vector"), ["id"], [col("vector")]
    )
    positions = _optimize_layout(distinct, num_neighbors, num_passes).withColumnRenamed(
        "id", "digest"
    )
    return keyed_join(
        points.select("id", xxhash64("vector").alias("digest")), positions, ["digest"]
    ).drop("digest")


def _optimize_layout(
    points: DataFrame, num_neighbors: int, num_passes: int
) -> DataFrame:
    points, count = scratch_table_with_count(points)
    projected = with_principal_components(points, "start")
    # Unit vectors project into the unit disc. The forces act at a distance of about 1, so scale the coordinates up.
    coordinates = [
        (col("start")[axis] * 3 * count**0.25).alias(name)
        for axis, name in enumerate("xy")
    ]
    if count <= 2:
        return projected.select("id", *coordinates)

    clustered = with_cell(projected, fit_centers(points, count))
    clustered = truncate_lineage(clustered.select("id", *coordinates, "cell"))
    partitioned = clustered.repartitionByRange(_block_count(count), "cell", "id")
    positions = truncate_lineage(
        partitioned.select("id", spark_partition_id().alias("block"), "x", "y")
    )
    graph = build_knn_graph(points, num_neighbors).join(positions, "id")
    graph = truncate_lineage(graph.select("block", "id", "rank", "neighbor_id"))

    step_sizes = np.linspace(1, 0, num_passes * STEPS_PER_PASS, endpoint=False).reshape(
        num_passes, STEPS_PER_PASS
    )
    for seed in range(num_passes):
        positions = truncate_lineage(
            _run_layout_pass(positions, graph, count, step_sizes[seed], seed)
        )
    return positions.drop("block")


def _run_layout_pass(
    positions: DataFrame,
    graph: DataFrame,
    num_points: int,
    step_sizes: np.ndarray,
    seed: int,
) -> DataFrame:
    negative_pool = collect_sample(
        positions,
        num_points,
        min(NEGATIVE_SAMPLE_POOL_SIZE, num_points // 2),
        ["id"],
        seed,
    )
    edges = keyed_join(
        graph,
        positions.select(col("id").alias("neighbor_id"), "x", "y"),
        ["neighbor_id"],
    )
    edges = edges.select(*(col(name).alias(f"pull_{name}") for name in edges.columns))

    def update_block(block: pa.Table, block_edges: pa.Table) -> pa.Table:
        return _optimize_block(
            block, block_edges, negative_pool, num_points, step_sizes, seed
        )

    grouped_positions, grouped_edges = (
        df.repartitionById(_block_count(num_points), block_col).groupBy(block_col)
        for df, block_col in ((positions, "block"), (edges, "pull_block"))
    )
    return grouped_positions.cogroup(grouped_edges).applyInArrow(
        update_block, positions.schema.toNullable()
    )


def _block_count(num_points: int) -> int:
    return max(MIN_BLOCKS, math.ceil(num_points / BLOCK_POINTS))


def _optimize_block(
    block: pa.Table,
    edges: pa.Table,
    negative_pool: pa.Table,
    num_points: int,
    step_sizes: np.ndarray,
    seed: int,
) -> pa.Table:
    """Optimize the positions of one block. Sorting and seeding keep the result deterministic across task retries."""
    block = block.sort_by("id")
    edges = edges.sort_by([("pull_id", "ascending"), ("pull_rank", "ascending")])
    size = block.num_rows
    rng = np.random.default_rng([seed, block["block"][0].as_py()])
    negatives = negative_pool.filter(
        pc.not_equal(negative_pool["block"], block["block"][0])
    )

    # Positions are complex numbers: the block's own points first, then the fixed neighbors and negative samples.
    tables = ((block, ""), (edges, "pull_"), (negatives, ""))
    coords = np.concatenate(
        [
            t[f"{prefix}x"].to_numpy() + 1j * t[f"{prefix}y"].to_numpy()
            for t, prefix in tables
        ]
    )
    src_idx = pc.index_in(edges["pull_id"], block["id"]).to_numpy()
    local_dst_idx = (
        pc.index_in(edges["pull_neighbor_id"], block["id"]).fill_null(-1).to_numpy()
    )
    dst_idx = np.where(
        local_dst_idx >= 0, local_dst_idx, size + np.arange(edges.num_rows)
    )
    edge_weights = 1 / np.sqrt(edges["pull_rank"].to_numpy())
    strata = [
        (0, size, size / num_points),
        (len(coords) - negatives.num_rows, len(coords), 1 - size / num_points),
    ]

    for step_size in step_sizes:
        deltas = coords[dst_idx] - coords[src_idx]
        attraction = deltas * (edge_weights * _similarity_kernel(deltas))
        forces = np.zeros_like(coords)
        np.add.at(forces, src_idx, attraction)
        np.subtract.at(forces, dst_idx, attraction)
        for start, stop, weight in strata:
            if start < stop:
                deltas = (
                    coords[:size]
                    - coords[
                        rng.integers(start, stop, (NEGATIVE_SAMPLES_PER_STEP, size))
                    ]
                )
                forces[:size] += (
                    REPULSION_STRENGTH
                    * weight
                    * (deltas * _similarity_kernel(deltas) ** 2).mean(axis=0)
                )
        coords[:size] += (
            step_size
            * forces[:size]
            / np.maximum(np.abs(forces[:size]), FULL_STEP_FORCE)
        )
    return pa.table(
        {
            "id": block["id"],
            "block": block["block"],
            "x": coords[:size].real,
            "y": coords[:size].imag,
        }
    )


def _similarity_kernel(deltas: np.ndarray) -> np.ndarray:
    """Evaluate the Student-t kernel, whose heavy tail lets dissimilar points move far apart at little cost."""
    return 1 / (1 + deltas.real**2 + deltas.imag**2)
