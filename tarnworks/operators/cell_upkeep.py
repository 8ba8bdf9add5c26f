"""Incremental maintenance of a vector index's stored cells, avoiding full rebuilds.

New vectors are assigned to the cell with the nearest stored centroid, and only shards with inserts or deletes are
rewritten. Existing centroids are not updated. Oversized cells and shards are split. Search reach (the fraction of cells
to probe) is remeasured only after a sizable fraction of the vectors has changed, so the amortized cost per change
doesn't grow with the index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from tarnworks.concurrency import run_concurrently
from tarnworks.functions.numbers import literal_array, deterministic_uniform
from tarnworks.operators import neighbors
from tarnworks.operators.cells import (
    CELLS_PER_REGION,
    SAMPLE_ROWS_PER_CENTER,
    cell_count,
    k_means,
    nearest_center,
    with_cell,
)
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.operators.matrices import from_matrix, to_matrix
from tarnworks.operators.recall import measure_reach, plan_probes, probes_within
from tarnworks.sources.store import NotPublished, Run, Store, rebalance_for_write
from tarnworks.sources.tables import create_summary_table
from tarnworks.workspace import scratch_table

CELL_SCHEMA = f"{neighbors.CELL_SCHEMA}, formed_size bigint, changes bigint"
CALIBRATION_SCHEMA = "k int, recall double, reach double"
# Split a cell that exceeds this multiple of the target size, provided it has also doubled since it was created.
OVERSIZED_CELL_FACTOR = 2
# Cap the cell count after splits at this multiple of a full rebuild's count, to bound the broadcast size.
MAX_CELL_COUNT_FACTOR = 3
# Fraction of the vectors that can be inserted or deleted before search reach is remeasured.
RECALIBRATION_THRESHOLD = 0.25


@dataclass
class CellMetadata:
    """The bounded-size cell metadata table, held as arrays indexed by cell ID."""

    center: np.ndarray
    radius: np.ndarray
    size: np.ndarray
    shard: np.ndarray
    formed_size: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> CellMetadata:
        other_columns = (
            table[name].to_numpy().copy() for name in table.column_names[2:]
        )
        return cls(to_matrix(table["center"]).copy(), *other_columns)

    def as_table(self) -> pa.Table:
        return pa.table(
            {
                "cell": np.arange(len(self.size)),
                **vars(self),
                "center": from_matrix(self.center),
            }
        )

    def recount(self, assignments: DataFrame, sign: int = 1) -> list[int]:
        """Update cell statistics from (``cell``, ``distance``) rows and return the affected cell IDs.

        ``sign`` is 1 for inserts and -1 for deletes.
        """
        cell_stats = (
            assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        )
        for cell, count, distance in cell_stats:
            self.size[cell] += sign * count
            self.changes[cell] += count
            self.radius[cell] = max(self.radius[cell], distance)
        return [cell for cell, _, _ in cell_stats]

    def parts_needed(self) -> np.ndarray:
        """Return the number of subcells to split each cell into, or 0 for cells that aren't oversized."""
        total = max(int(self.size.sum()), 1)
        target_size = total / cell_count(total, self.center.shape[1])
        is_oversized = (self.size > OVERSIZED_CELL_FACTOR * target_size) & (
            self.size >= 2 * self.formed_size
        )
        return (
            np.minimum(np.ceil(self.size / target_size), CELLS_PER_REGION).astype(int)
            * is_oversized
        )

    def are_worn_out(self) -> bool:
        total = int(self.size.sum())
        cells_after_splits = len(self.size) + self.parts_needed().sum()
        too_many_cells = cells_after_splits > MAX_CELL_COUNT_FACTOR * cell_count(
            total, self.center.shape[1]
        )
        return too_many_cells or 2 * total <= self.formed_size.sum()

    def divide(self, subcell_centroids: dict[int, np.ndarray]) -> dict[int, list[int]]:
        """Replace each given cell with one empty subcell per centroid, and return the subcell IDs by parent cell."""
        parents = list(range(len(self.size)))
        children_by_parent = {}
        for cell, centroids in subcell_centroids.items():
            children_by_parent[cell] = [
                cell,
                *range(len(parents), len(parents) + len(centroids) - 1),
            ]
            parents += [cell] * (len(centroids) - 1)
        for name, values in vars(self).items():
            setattr(self, name, values[parents])
        for cell, children in children_by_parent.items():
            self.center[children], self.changes[children[1:]] = (
                subcell_centroids[cell],
                0,
            )
            self.size[children] = self.radius[children] = 0
        return children_by_parent

    def divide_shards(self, shards: set[int]) -> None:
        """Split any of ``shards`` that exceed twice the target row count by moving cells to new shards."""
        for shard in sorted(shards):
            cell_ids = np.flatnonzero(self.shard == shard)
            if self.size[cell_ids].sum() > 2 * neighbors.SHARD_ROWS:
                shard_offsets = neighbors.pack_shards(
                    self.size[cell_ids], neighbors.SHARD_ROWS
                )
                self.shard[cell_ids] = np.where(
                    shard_offsets == 0, shard, self.shard.max() + shard_offsets
                )


class CellStore:
    """Manages the search tables of ``index``: sharded vectors, cell metadata, search reach and calibrations."""

    def __init__(self, index: str):
        self.index = index
        self.members = f"{index}_vectors"
        self.cells = f"{index}_cells"
        self.reach = f"{index}_reach"
        self.calibrations = f"{index}_calibrations"

    def are_current(self, store: Store) -> bool:
        return store.last_change(self.cells) >= store.last_change(
            self.index
        ) > 0 and store.exists(self.reach)

    def lay_out(self, run: Run) -> None:
        """Stage a full rebuild of the cells from all index records, including this run's changes."""
        members, cell_table = neighbors.divide_into_cells(
            run.read(self.index).select("id", "vector")
        )
        cell_table = cell_table.append_column("formed_size", cell_table["size"])
        cell_table = cell_table.append_column("changes", pa.repeat(0, len(cell_table)))
        run_concurrently(
            run.store.spark,
            lambda: run.replace(
                self.members, rebalance_for_write(members, "shard"), "shard"
            ),
            lambda: run.replace(
                self.cells, _cells_to_dataframe(run.store.spark, cell_table)
            ),
            lambda: run.replace(self.reach, measure_reach(members, cell_table)),
        )

    def revise(self, run: Run, inserts: DataFrame, deletes: DataFrame) -> None:
        """Stage an incremental update of the cells from inserted and deleted (``id``, ``vector``) rows.

        Falls back to a full rebuild only if the index was empty, has shrunk to half the size its cells were built
        for, or would exceed the cell count limit after splits.
        """
        store = run.store
        cell_table = self._described(run.store)
        if not cell_table.num_rows:
            return self.lay_out(run)
        cells = CellMetadata.of(cell_table)
        inserted, deleted = run_concurrently(
            store.spark,
            lambda: scratch_table(
                with_cell(inserts.select("id", "vector"), cells.center)
            ),
            lambda: self._locate(store, cells, deletes),
        )
        dirty_shards = set(
            cells.shard[cells.recount(inserted) + cells.recount(deleted, -1)].tolist()
        )
        if cells.are_worn_out():
            return self.lay_out(run)

        retained = keyed_join(
            self._in_shards(store, dirty_shards),
            deleted.select("id"),
            ["id"],
            "left_anti",
        )
        members = retained.drop("shard").unionByName(inserted.drop("distance"))
        cells_before = len(cells.size)
        if cells.parts_needed().any():
            members = _split_oversized_cells(scratch_table(members), cells)
        cells.divide_shards(dirty_shards)
        members = members.withColumn("shard", _lookup_by_cell(cells.shard).cast("int"))
        run.replace_partitions(
            self.members,
            rebalance_for_write(members, "shard"),
            "shard",
            emptied=sorted(dirty_shards),
        )
        if cells.changes.sum() > RECALIBRATION_THRESHOLD * cells.size.sum():
            run.replace(
                self.reach, measure_reach(run.read(self.members), cells.as_table())
            )
            cells.changes[:] = 0
        run.replace(self.cells, _cells_to_dataframe(store.spark, cells.as_table()))
        run.report(
            shards_rewritten=len(dirty_shards),
            cells_added=len(cells.size) - cells_before,
        )

    def calibrate(
        self, store: Store, queries: DataFrame, k: int, recall: float
    ) -> DataFrame:
        """Measure and publish the reach that representative ``queries`` need, often less than the default estimate."""
        cell_table = self._searchable(store)
        probes = neighbors.measure_probes(
            queries, store.read(self.members), cell_table, k, recall
        )
        other_calibrations = self._calibrated(store).filter(
            (col("k") != k) | (col("recall") != recall)
        )
        calibration = create_summary_table(
            store.spark, [(k, recall, probes / cell_table.num_rows)], CALIBRATION_SCHEMA
        )
        return store.replace(self.calibrations, other_calibrations.union(calibration))

    def search(
        self, store: Store, queries: DataFrame, k: int, recall: float | None
    ) -> DataFrame:
        """Return nearest neighbors as ``query_id``, ``rank``, ``id`` and ``score``, reading only the probed shards."""
        cell_table, probes = self._searchable(store), None
        if recall is not None:
            calibration = (
                self._calibrated(store)
                .filter((col("k") == k) & (col("recall") == recall))
                .first()
            )
            if calibration:
                probes = probes_within(calibration.reach, cell_table, k)
            else:
                probes = plan_probes(
                    store.read(self.reach).toArrow(), cell_table, k, recall
                )
        return neighbors.search_cells(
            queries, store.read(self.members), cell_table, k, recall, probes
        )

    def _searchable(self, store: Store) -> pa.Table:
        if not self.are_current(store):
            raise NotPublished(
                f"{self.index} at {store.location} has not been prepared for search"
            )
        return self._described(store)

    def _described(self, store: Store) -> pa.Table:
        return store.read(self.cells).toArrow().sort_by("cell")

    def _calibrated(self, store: Store) -> DataFrame:
        """Return the calibrations published since the reach was last measured."""
        if store.last_change(self.calibrations) > store.last_change(self.reach):
            return store.read(self.calibrations)
        return create_summary_table(store.spark, [], CALIBRATION_SCHEMA)

    def _in_shards(self, store: Store, shards: set[int]) -> DataFrame:
        return store.read_or_empty(
            self.members,
            store.live_writes(self.members)[0].columns,
            set(map(str, shards)),
        )

    def _locate(
        self, store: Store, cells: CellMetadata, deletes: DataFrame
    ) -> DataFrame:
        """Look up the stored ``cell`` of each ``id`` in ``deletes``.

        A vector is almost always in the shard of its nearest centroid. However, a later split of another cell may
        have added a closer centroid, in which case this falls back to scanning the IDs in all shards.
        """

        def find_in_shards(shards: np.ndarray) -> DataFrame:
            stored = self._in_shards(store, set(shards.tolist())).select(
                "id", "cell", lit(0.0).alias("distance")
            )
            return materialize_for_join(
                keyed_join(stored, expected.select("id"), ["id"], "left_semi")
            )

        expected = materialize_for_join(
            with_cell(deletes.select("id", "vector"), cells.center).select("id", "cell")
        )
        counts = dict(expected.groupBy("cell").count().collect())
        found = find_in_shards(cells.shard[list(counts)])
        return (
            found
            if found.count() == sum(counts.values())
            else find_in_shards(cells.shard)
        )


def _split_oversized_cells(members: DataFrame, cells: CellMetadata) -> DataFrame:
    """Split oversized ``cells`` and reassign their members. Each split is fitted in one task on a bounded sample."""
    subcell_counts = cells.parts_needed()
    is_oversized = _lookup_by_cell(subcell_counts) > 0
    candidates = members.filter(is_oversized).withColumns(
        {
            "parts": _lookup_by_cell(subcell_counts),
            "draw": deterministic_uniform(["id"], seed=0),
        }
    )
    sample = candidates.filter(
        col("draw") * _lookup_by_cell(cells.size)
        < col("parts") * SAMPLE_ROWS_PER_CENTER
    )
    fitted = (
        sample.groupBy("cell")
        .applyInArrow(_fit_subcell_centroids, "cell int, centers array<array<double>>")
        .collect()
    )
    children_by_parent = cells.divide(
        {cell: np.array(centroids) for cell, centroids in sorted(fitted)}
    )
    broadcast_splits = members.sparkSession.sparkContext.broadcast(
        (children_by_parent, cells.center)
    )

    @arrow_udf("struct<cell: int, distance: double>")
    def assign_subcell(parents: pa.Array, vectors: pa.Array) -> pa.Array:
        (subcell_ids, centroids), parents, matrix = (
            broadcast_splits.value,
            parents.to_numpy(),
            to_matrix(vectors),
        )
        assignments = parents.copy()
        for parent in np.unique(parents):
            mask = parents == parent
            candidate_ids = np.array(subcell_ids[parent])
            assignments[mask] = candidate_ids[
                nearest_center(matrix[mask], centroids[candidate_ids])
            ]
        distances = np.linalg.norm(matrix - centroids[assignments], axis=1)
        return pa.StructArray.from_arrays(
            [assignments, distances], ["cell", "distance"]
        )

    reassigned = members.filter(is_oversized).select(
        "id", "vector", assign_subcell("cell", "vector").alias("part")
    )
    reassigned = scratch_table(reassigned.select("id", "vector", "part.*"))
    cells.recount(reassigned)
    for children in children_by_parent.values():
        cells.formed_size[children] = cells.size[children]
    return members.filter(~is_oversized).unionByName(reassigned.drop("distance"))


def _fit_subcell_centroids(sample: pa.Table) -> pa.Table:
    centroids = k_means(
        to_matrix(sample.sort_by("draw")["vector"]), sample["parts"][0].as_py()
    )
    return pa.table({"cell": sample["cell"][:1], "centers": [centroids.tolist()]})


def _lookup_by_cell(values: np.ndarray) -> Column:
    return literal_array(values)[col("cell")]


def _cells_to_dataframe(spark: SparkSession, cell_table: pa.Table) -> DataFrame:
    return spark.createDataFrame(cell_table, CELL_SCHEMA).coalesce(1)
