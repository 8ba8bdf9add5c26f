"""Keyed upserts into stored tables, at a cost that scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tarnworks.functions.numbers import hash_bucket
from tarnworks.operators.joins import keyed_join
from tarnworks.sources.store import Run, Store, rebalance_for_write
from tarnworks.workspace import scratch_table_with_count, truncate_lineage

ROWS_PER_PARTITION_SETTING = "spark.tarnworks.rowsPerKeyedPartition"
ROWS_PER_PARTITION = 250_000
# The partition column's name is this prefix followed by the partition count.
PARTITION_PREFIX = "_part_of_"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return each key's first row by ``order_by``. Each task deduplicates its own rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with hash partitions of bounded size. An update reads and rewrites only the affected partitions.

    When the table outgrows its partitions, their count doubles, which takes one full rewrite. A missing table is
    created, and key matching is null-safe. ``locality`` is a SQL expression over the ``keys``: rows with the same
    value are co-located in one partition, which suits updates clustered by id range or hour.
    """

    name: str
    keys: Sequence[str]
    locality: str | None = None

    def around(self, store: Store, rows: DataFrame) -> DataFrame:
        """Read the partitions that the keys in ``rows`` map to. A missing table reads as empty, with the same schema."""
        num_partitions = self._partitions(store)
        return self._read(
            store,
            rows,
            self._touched(rows, num_partitions) if num_partitions > 1 else None,
        )

    def replace(self, run: Run, rows: DataFrame, expected_rows: int = 0) -> None:
        """Stage ``rows`` as a full overwrite. An unpartitioned write that turns out too large is repartitioned."""
        num_partitions = _required_partition_count(run, expected_rows)
        staged_df = run.replace(self.name, *self._laid_out(rows, num_partitions))
        if (
            num_partitions == 1
            and _required_partition_count(run, run.rows_written(self.name)) > 1
        ):
            self.replace(run, staged_df, run.rows_written(self.name))

    def append(self, run: Run, rows: DataFrame) -> None:
        """Stage ``rows`` as an append, without deduplicating by key."""
        if not run.store.exists(self.name) or self._outgrown(run):
            self.replace(
                run,
                self._read(run.store, rows, None).unionByName(rows),
                self._rows(run.store),
            )
        else:
            run.append(self.name, *self._laid_out(rows, self._partitions(run.store)))

    def upsert(
        self, run: Run, updates_df: DataFrame, removed: DataFrame | None = None
    ) -> int:
        """Stage an upsert of ``updates_df`` by key, and return the number of upserted rows.

        Stored rows whose keys appear in ``removed`` are deleted.
        """
        updates_df, count = scratch_table_with_count(updates_df)
        keys_df = updates_df.select(*self.keys)
        keys_df = (
            keys_df if removed is None else keys_df.union(removed.select(*self.keys))
        )

        def merge(stored_df: DataFrame) -> DataFrame:
            return keyed_join(
                stored_df, keys_df.distinct(), self.keys, "left_anti", nulls_match=True
            ).unionByName(updates_df)

        self._revise(run, updates_df, keys_df, merge)
        return count

    def add_totals(self, run: Run, increments_df: DataFrame) -> None:
        """Stage an update that adds ``increments_df`` to the stored totals by key.

        Every non-key column is summed. A sum is null if all of its inputs are null.
        """
        sums = [
            F.sum(f.name).cast(f.dataType).alias(f.name)
            for f in increments_df.schema
            if f.name not in self.keys
        ]
        if self._partitions(run.store) > 1:
            increments_df = truncate_lineage(increments_df)

        def merge(stored_df: DataFrame) -> DataFrame:
            return (
                stored_df.unionByName(increments_df)
                .groupBy(*self.keys)
                .agg(*sums)
                .select(*increments_df.columns)
            )

        self._revise(run, increments_df, increments_df, merge)

    def _revise(
        self,
        run: Run,
        template_df: DataFrame,
        keys_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        num_partitions = self._partitions(run.store)
        if num_partitions == 1 or self._outgrown(run):
            self.replace(
                run,
                merge(self._read(run.store, template_df, None)),
                self._rows(run.store),
            )
        else:
            partition_ids = self._touched(keys_df, num_partitions)
            merged_df = merge(self._read(run.store, template_df, partition_ids))
            run.replace_partitions(
                self.name,
                *self._laid_out(merged_df, num_partitions),
                emptied=partition_ids,
            )

    def _read(
        self, store: Store, template_df: DataFrame, partition_ids: list[int] | None
    ) -> DataFrame:
        return store.read_or_empty(
            self.name,
            template_df.schema,
            None if partition_ids is None else set(map(str, partition_ids)),
        )

    def _partitions(self, store: Store) -> int:
        column = (
            next((write.partition_by for write in store.live_writes(self.name)), None)
            or ""
        )
        return (
            int(column.removeprefix(PARTITION_PREFIX))
            if column.startswith(PARTITION_PREFIX)
            else 1
        )

    def _rows(self, store: Store) -> int:
        return sum(write.rows for write in store.live_writes(self.name))

    def _outgrown(self, run: Run) -> bool:
        return _required_partition_count(run, self._rows(run.store)) > self._partitions(
            run.store
        )

    def _partition(self, num_partitions: int) -> Column:
        return hash_bucket(
            [expr(self.locality)] if self.locality else self.keys, num_partitions
        )

    def _touched(self, rows: DataFrame, num_partitions: int) -> list[int]:
        return [
            partition_id
            for (partition_id,) in rows.select(self._partition(num_partitions))
            .distinct()
            .collect()
        ]

    def _laid_out(
        self, rows: DataFrame, num_partitions: int
    ) -> tuple[DataFrame, str | None]:
        if num_partitions == 1:
            return rebalance_for_write(rows), None
        column = f"{PARTITION_PREFIX}{num_partitions}"
        return (
            rebalance_for_write(
                rows.withColumn(column, self._partition(num_partitions)), column
            ),
            column,
        )


def _required_partition_count(run: Run, rows: int) -> int:
    """Return the smallest power of two that keeps partitions within the session's rows-per-partition limit."""
    max_rows = int(
        run.store.spark.conf.get(ROWS_PER_PARTITION_SETTING, str(ROWS_PER_PARTITION))
    )
    return 1 << (max(rows - 1, 0) // max_rows).bit_length()
