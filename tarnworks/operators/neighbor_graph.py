"""Build an approximate k-NN graph with NN-descent (Dong et al., 2011): a neighbor's neighbor is likely a neighbor too.

Neighbor lists are initialized by comparing points within groups. Each pass then runs a local join per point over its
nearest known neighbors and nearest reverse neighbors, and each member keeps any better neighbor found there. The size
of a local join is bounded, so the work per point and pass is independent of the number of points.

With random initialization, more points need more passes, and each pass shuffles every vector to dozens of local joins,
so it is used only for small tables. In larger ones, each point first probes its few nearest cells, which contain
nearly all of its neighbors. Only the cell centroids and sizes are broadcast.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tarnworks.concurrency import task_count
from tarnworks.functions.numbers import hash_bucket
from tarnworks.operators.cells import fit_centers, with_nearest_cells
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.matrices import (
    from_matrix,
    product_chunk_slices,
    take_matrix,
    to_matrix,
)
from tarnworks.session import ship_package
from tarnworks.workspace import scratch_table_with_count, scratch_table

logger = logging.getLogger(__name__)

MIN_CANDIDATES = 20
RANDOM_GROUPINGS = 2
CANDIDATES_PER_LOCAL_JOIN = 4
CANDIDATE_SCHEMA = "id bigint, other bigint, score double"

MAX_RANDOM_START = 8192
NUM_PROBES = 12
# A cell probed by more points than this is split into several hash buckets (the ``room`` column).
ROOM_GUESTS = 4096
GUESTS_PER_TASK = 400_000


def build_knn_graph(
    points: DataFrame, k: int, kept: int | None = None, tolerance: float = 0.03
) -> DataFrame:
    """Return ``id``, ``rank``, ``neighbor_id`` and ``score`` for each point's approximate ``k`` nearest neighbors.

    ``points`` has a unique integer ``id`` and a ``vector``; similarity is the dot product. Each point tracks ``kept``
    candidates, by default twice ``k``; more improve recall. Iteration stops once the fraction of candidates changed by
    a pass is at most ``tolerance``. Vectors are shuffled in single precision, and scores are rounded to six decimals.
    """
    ship_package(points.sparkSession)
    kept = max(kept or max(2 * k, MIN_CANDIDATES), k)
    points = points.select(col("id").cast("bigint"), col("vector").cast("array<float>"))
    points, count = scratch_table_with_count(points)
    empty_neighbors = array().cast(
        "array<struct<rank: int, other: bigint, score: double, fresh: boolean>>"
    )
    nodes = points.withColumn("nearest", empty_neighbors)
    tasks = _task_count(points, 2 * kept * count)
    if count <= MAX_RANDOM_START:
        nodes = _run_nn_descent_pass(
            nodes, _assign_random_groups(points, count, kept), kept, tasks, finds=kept
        )
    else:
        nodes = _merge_candidates(
            nodes, _find_cell_candidates(points, count, kept), kept
        )
    while (
        num_changed := nodes.select(inline("nearest")).filter("fresh").count()
    ) > tolerance * kept * count:
        logger.info("%d neighbors of %d points are new", num_changed, count)
        nodes = _run_nn_descent_pass(
            nodes,
            _neighborly_guests(nodes, kept),
            kept,
            tasks,
            CANDIDATES_PER_LOCAL_JOIN,
        )
    edges = nodes.select("id", inline(F.slice("nearest", 1, k)))
    return edges.select("id", "rank", col("other").alias("neighbor_id"), "score")


def _assign_random_groups(points: DataFrame, count: int, kept: int) -> DataFrame:
    num_groups = max(count // (2 * kept), 1)
    group_ids = (
        xxhash64(lit(seed), hash_bucket([lit(seed), "id"], num_groups))
        for seed in range(RANDOM_GROUPINGS)
    )
    return points.select(
        explode(array(*group_ids)).alias("host"), "id", lit(True).alias("fresh")
    )


def _find_cell_candidates(points: DataFrame, count: int, kept: int) -> DataFrame:
    """Return each point's top ``kept`` candidates across its buckets, shuffling one row per point and bucket."""
    num_tasks = _task_count(points, count * NUM_PROBES)
    buckets = (
        _assign_probe_cells(points, count, kept)
        .repartition(num_tasks, "cell", "room")
        .groupBy("cell", "room")
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _find_group_neighbors(bucket, kept)

    candidates = buckets.applyInArrow(
        search_bucket, "id bigint, others array<bigint>, scores array<double>"
    )
    per_bucket = collect_list(struct("others", "scores")).alias("rooms")
    combined = candidates.repartition(num_tasks, "id").groupBy("id").agg(per_bucket)
    combined = combined.select(
        "id", *(flatten(f"rooms.{name}").alias(name) for name in ("others", "scores"))
    )
    return combined.mapInArrow(partial(_select_top_candidates, kept), CANDIDATE_SCHEMA)


def _assign_probe_cells(points: DataFrame, count: int, kept: int) -> DataFrame:
    """Return one row per point and probed ``cell``, with the point's hash bucket within that cell as ``room``.

    All points also probe one extra cell, whose buckets are therefore random groups. This gives even outliers enough
    neighbors.
    """
    assigned = scratch_table(
        with_nearest_cells(
            points.dropna(subset="id"), fit_centers(points, count), NUM_PROBES
        )
    )
    probes = assigned.select(
        "id", "vector", explode(array_append("cells", -1)).alias("cell")
    )
    bucket_counts = probes.groupBy("cell").agg(
        ceil(F.count("*") / max(ROOM_GUESTS, 4 * kept)).alias("rooms")
    )
    bucket = hash_bucket(["cell", "id"], col("rooms")).alias("room")
    return probes.join(broadcast(bucket_counts), "cell").select(
        "cell", bucket, "id", "vector"
    )


def _find_group_neighbors(group: pa.Table, kept: int) -> pa.Table:
    """Return each point's top ``kept`` neighbors in a group. Sorting keeps tie-breaking stable across task retries."""
    ids, row_indices = np.unique(group["id"].to_numpy(), return_index=True)
    vectors = take_matrix(group["vector"], row_indices)
    num_neighbors = min(kept, len(ids) - 1)
    neighbor_ids = np.empty((len(ids), num_neighbors), np.int64)
    scores = np.empty((len(ids), num_neighbors))
    for chunk in product_chunk_slices(len(ids), len(ids)):
        distances = -vectors[chunk] @ vectors.T
        np.fill_diagonal(distances[:, chunk], np.inf)
        top_idx = np.argpartition(distances, num_neighbors, axis=1)[:, :num_neighbors]
        neighbor_ids[chunk], scores[chunk] = ids[top_idx], -np.take_along_axis(
            distances, top_idx, 1
        )
    return pa.table(
        {
            "id": ids,
            "others": from_matrix(neighbor_ids),
            "scores": from_matrix(np.round(scores, 6)),
        }
    )


def _select_top_candidates(
    kept: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each point's candidates (``others``), which may repeat across buckets, and yield the top ``kept``."""
    max_candidates = (NUM_PROBES + 1) * kept
    for points in (
        batch[chunk]
        for batch in batches
        for chunk in product_chunk_slices(len(batch), 8 * max_candidates)
    ):
        indices, valid = _padded_indices(points["others"])
        neighbor_ids, scores = (
            points[name].flatten().to_numpy()[indices] for name in ("others", "scores")
        )
        order = np.lexsort((neighbor_ids, ~valid))
        neighbor_ids, scores, valid = (
            np.take_along_axis(matrix, order, 1)
            for matrix in (neighbor_ids, scores, valid)
        )
        valid[:, 1:] &= neighbor_ids[:, 1:] != neighbor_ids[:, :-1]
        valid &= scores > -np.inf
        top_idx = np.argsort(np.where(valid, -scores, np.inf), kind="stable")[:, :kept]
        point_idx, rank_idx = np.nonzero(np.take_along_axis(valid, top_idx, 1))
        selected = point_idx, top_idx[point_idx, rank_idx]
        columns = [
            points["id"].take(point_idx),
            neighbor_ids[selected],
            scores[selected],
        ]
        yield pa.record_batch(columns, names=["id", "other", "score"])


def _task_count(points: DataFrame, num_rows: int) -> int:
    return max(task_count(points.sparkSession), math.ceil(num_rows / GUESTS_PER_TASK))


def _neighborly_guests(nodes: DataFrame, kept: int) -> DataFrame:
    """Return the members of each point's local join, keyed by ``host``: its neighbors and reverse neighbors.

    Only the nearest ``kept`` reverse neighbors of a hub are included. Each task applies this limit before the shuffle.
    """
    edges = nodes.select("id", inline("nearest"))
    reverse_rank = row_number().over(
        Window.partitionBy("other").orderBy(desc("score"), "id")
    )
    reverse_edges = (
        edges.withColumn("place", reverse_rank)
        .filter(col("place") <= kept)
        .select("other", "id", "fresh")
    )
    return (
        edges.select("id", "other", "fresh")
        .union(reverse_edges)
        .toDF("host", "id", "fresh")
    )


def _run_nn_descent_pass(
    nodes: DataFrame, members: DataFrame, kept: int, tasks: int, finds: int
) -> DataFrame:
    """Run one NN-descent pass and return the updated ``nodes``. Newly found neighbors are flagged as ``fresh``."""
    threshold = coalesce(get("nearest", kept - 1)["score"], lit(-np.inf)).alias(
        "to_beat"
    )
    joined = keyed_join(
        members,
        nodes.select("id", threshold, col("nearest.other").alias("known"), "vector"),
        ["id"],
    )
    sorted_members = sort_array(
        collect_list(struct("id", "fresh", "to_beat", "known", "vector"))
    )
    groups = (
        joined.repartition(tasks, "host")
        .groupBy("host")
        .agg(sorted_members.alias("guests"))
    )
    return _merge_candidates(
        nodes,
        groups.mapInArrow(partial(_run_local_joins, kept, finds), CANDIDATE_SCHEMA),
        kept,
    )


def _merge_candidates(nodes: DataFrame, candidates: DataFrame, kept: int) -> DataFrame:
    """Merge ``candidates`` into each node's existing neighbors and keep the top ``kept``."""
    existing = nodes.select("id", inline("nearest")).select(
        "id", "other", "score", lit(False).alias("fresh")
    )
    edges = existing.union(
        candidates.groupBy("id", "other").agg(F.max("score"), lit(True))
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy(
            desc("score"), "fresh", xxhash64("id", "other")
        )
    )
    top_edges = edges.withColumn("rank", rank).filter(col("rank") <= kept).groupBy("id")
    nearest = top_edges.agg(
        sort_array(collect_list(struct("rank", "other", "score", "fresh"))).alias(
            "found"
        )
    )
    merged = nodes.join(nearest, "id", "left").select(
        "id", "vector", coalesce("found", "nearest").alias("nearest")
    )
    return scratch_table(merged, release_shuffles=True)


def _run_local_joins(
    kept: int, finds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each group member's top ``finds`` candidates that aren't already its neighbors.

    Pairs in which neither member is ``fresh`` are skipped, because an earlier pass has compared them.
    """
    for groups in (
        batch["guests"][chunk]
        for batch in batches
        for chunk in product_chunk_slices(len(batch), 16 * kept**2)
    ):
        members, (indices, valid) = groups.flatten(), _padded_indices(groups)
        ids, is_new, thresholds = (
            members.field(name).to_numpy(False)[indices]
            for name in ("id", "fresh", "to_beat")
        )
        # Deduplicate members that are both a neighbor and a reverse neighbor.
        valid[:, :-1] &= ~(valid[:, 1:] & (ids[:, 1:] == ids[:, :-1]))
        vectors = to_matrix(members.field("vector"))[indices]
        scores = np.round(vectors @ vectors.swapaxes(1, 2), 6)

        eligible = (
            valid[:, :, None] & valid[:, None] & (is_new[:, :, None] | is_new[:, None])
        )
        eligible &= (scores > thresholds[:, :, None]) & (
            ids[:, :, None] != ids[:, None]
        )
        known_idx, known_mask = _padded_indices(members.field("known"))
        for known_ids, is_known in zip(
            members.field("known").flatten().to_numpy()[known_idx].T, known_mask.T
        ):
            eligible &= ~(
                is_known[indices][:, :, None]
                & (known_ids[indices][:, :, None] == ids[:, None])
            )
        top_idx = np.argsort(np.where(eligible, -scores, np.inf), kind="stable")[
            :, :, :finds
        ]
        group_idx, src_idx, rank_idx = np.nonzero(
            np.take_along_axis(eligible, top_idx, 2)
        )
        dst_idx = top_idx[group_idx, src_idx, rank_idx]
        columns = [
            ids[group_idx, src_idx],
            ids[group_idx, dst_idx],
            scores[group_idx, src_idx, dst_idx],
        ]
        yield pa.record_batch(columns, names=["id", "other", "score"])


def _padded_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded matrix of each list's indices into the flattened values, and a mask of the valid entries."""
    lengths = pc.list_value_length(lists).to_numpy()
    valid = np.arange(lengths.max()) < lengths[:, None]
    return (
        (lengths.cumsum() - lengths)[:, None] + np.arange(lengths.max())
    ) * valid, valid
