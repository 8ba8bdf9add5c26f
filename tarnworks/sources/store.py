"""Write-audit-publish (WAP) table store on plain Parquet.

A run writes each of its tables to a new directory, ``LOCATION/TABLE/_write=ID``, and then appends one entry to the
run log. Readers scan only the directories referenced by published entries. As a result, a run's tables are published
atomically, a failed run's output stays available for inspection, and every earlier version stays readable.
Data is never overwritten or deleted. The store assumes a single writer; concurrent readers are safe.

    store = Store(spark, "s3a://lake/trips")
    with store.run(job_id="2023-04") as run:
        staged_df = run.append("trips", trips_df)
        enforce(staged_df, [no_nulls("on_scene_datetime")])
    store.read("trips")
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from string import Formatter
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnworks.sources import filesystem
from tarnworks.sources.runlog import (
    APPEND,
    COMPACT,
    FAILED,
    LABELED,
    PUBLISHED,
    REPLACE,
    REPLACE_PARTITIONS,
    LogEntry,
    RunLog,
    TableWrite,
    live_after,
)
from tarnworks.sources.tables import SchemaMismatch, empty_table, require_same_columns
from tarnworks.workspace import new_scratch_path, write_and_count

logger = logging.getLogger(__name__)

# Two levels of 16-way compaction reduce about a day of five-minute appends to one directory.
APPENDS_PER_MERGE = 16
MAX_COMPACTION_LEVEL = 2


class NotPublished(LookupError):
    """Raised when the requested table or version has never been published."""


class Store:
    """Versioned tables at one location, which defaults to a new path in the shared scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_scratch_path(spark, "store")).rstrip("/")
        self.log = RunLog(spark, f"{self.location}/run-log")

    def run(
        self,
        job_id: str | None = None,
        run_id: int | None = None,
        author: str | None = None,
        message: str | None = None,
    ) -> Run:
        """Start a run. As a context manager, it publishes staged writes on success and logs a failure on error."""
        return Run(
            self,
            job_id or uuid.uuid4().hex,
            run_id,
            author or self.spark.sparkContext.sparkUser(),
            message,
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table with ``rows`` in a separate run and return the stored rows."""
        with self.run() as run:
            return run.replace(table, rows, partition_by)

    def label(self, label: str, version: int | None = None) -> None:
        """Label a version (the latest by default). An existing label is reassigned."""
        self._record(
            LABELED, version=self.resolve(version=version).version, label=label
        )

    def restore(
        self, table: str, version: int, message: str, author: str | None = None
    ) -> LogEntry:
        """Roll the table back by publishing a new version that references the old files. No data is copied."""
        first_write, *later_writes = self._require_writes(table, version)
        run = self.run(
            run_id=self.resolve(version=version).run_id, author=author, message=message
        )
        run.writes += [replace(first_write, mode=REPLACE), *later_writes]
        return run.publish()

    def compact(self, table: str) -> LogEntry:
        """Rewrite the table's current rows into one directory of well-sized files to speed up reads."""
        return self._rewrite(self._require_writes(table, None))

    def merge_appends(self, table: str) -> None:
        """Compact the latest appends once enough share a compaction level, to limit a stream's directory count."""
        for level in range(MAX_COMPACTION_LEVEL):
            latest = self.live_writes(table)[-APPENDS_PER_MERGE:]
            if [(write.mode, write.times_merged) for write in latest] == [
                (APPEND, level)
            ] * APPENDS_PER_MERGE:
                self._rewrite(latest, absorbs=len(latest), times_merged=level + 1)

    def find(
        self,
        version: int | None = None,
        run_id: int | None = None,
        job_id: str | None = None,
        label: str | None = None,
    ) -> LogEntry | None:
        """Return the latest published run matching all given filters, or ``None``. Failed runs never match."""
        if label is not None:
            labeled_version = self.log.summary().labels.get(label)
            if labeled_version is None or version not in (None, labeled_version):
                return None
            version = labeled_version
        filters = {
            "status": PUBLISHED,
            "version": version,
            "run_id": run_id,
            "job_id": job_id,
        }
        return self.log.newest(
            **{name: value for name, value in filters.items() if value is not None}
        )

    def resolve(self, **filters) -> LogEntry:
        """Like :meth:`find`, but raise :class:`NotPublished` if nothing matches."""
        entry = self.find(**filters)
        if entry is None:
            raise NotPublished(f"No published run at {self.location} matches {filters}")
        return entry

    def exists(self, table: str) -> bool:
        return bool(self.live_writes(table))

    def last_change(self, table: str) -> int:
        """Return the latest version that wrote to ``table``, ignoring compactions, or 0 if there is none."""
        return self.log.summary().changed.get(table, 0)

    def live_writes(self, table: str, version: int | None = None) -> list[TableWrite]:
        """Return the writes that make up the table at ``version`` (the latest by default), oldest first."""
        return self.log.summary(
            None if version is None else self.resolve(version=version).seq
        ).writes.get(table, [])

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default)."""
        return self._open(self._require_writes(table, version))

    def read_or_empty(
        self,
        table: str,
        schema: StructType,
        partitions: Collection[str | None] | None = None,
    ) -> DataFrame:
        """Read the table, or only ``partitions`` (values as strings). Return an empty DataFrame if it is missing."""
        writes = self.live_writes(table)
        return (
            self._open(writes, partitions)
            if writes
            else empty_table(self.spark, schema)
        )

    def read_or_compute(
        self, table: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table if it has been published here, otherwise compute it on demand. Intended for reports."""
        return self.read(table) if self.exists(table) else compute()

    def query(
        self,
        statement: str,
        version: int | None = None,
        parameters: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Run Spark SQL against one version, using ``{table}`` for tables and ``:name`` for bound parameters."""
        version = self.resolve(version=version).version
        table_names = {name for _, name, _, _ in Formatter().parse(statement) if name}
        tables = {table: self.read(table, version) for table in table_names}
        return self.spark.sql(statement, args=dict(parameters or {}), **tables)

    def inspect(self, entry: LogEntry, table: str) -> DataFrame:
        """Read the rows that one run wrote to ``table``, whether or not the run was published."""
        writes = [write for write in entry.writes if write.table == table]
        if not writes:
            raise LookupError(f"Run {entry.run_id} wrote nothing to {table}")
        return self._open(writes)

    def _record(self, status: str, **fields) -> LogEntry:
        summary = self.log.summary()
        if status == PUBLISHED:
            fields["version"] = summary.version + 1
        if status != LABELED and fields["run_id"] is None:
            fields["run_id"] = summary.last_run_id + 1
        return self.log.append(
            LogEntry(summary.seq + 1, status, datetime.now(UTC).isoformat(), **fields)
        )

    def _require_writes(self, table: str, version: int | None) -> list[TableWrite]:
        writes = self.live_writes(table, version)
        if not writes:
            raise NotPublished(f"{table} has not been published at {self.location}")
        return writes

    def _rewrite(self, writes: Sequence[TableWrite], **metadata) -> LogEntry:
        table = writes[0].table
        partition_by = writes[0].partition_by
        run = self.run(message=f"Compact {table}")
        run._stage(
            table,
            rebalance_for_write(self._scan(writes), partition_by),
            COMPACT,
            partition_by,
            **metadata,
        )
        return run.publish()

    def _open(
        self,
        writes: Sequence[TableWrite],
        partitions: Collection[str | None] | None = None,
    ) -> DataFrame:
        """Read ``writes``, dropping an underscore-prefixed partition column, which exists only for file layout."""
        df = self._scan(writes, partitions)
        partition_by = writes[0].partition_by or ""
        return df.drop(partition_by) if partition_by.startswith("_") else df

    def _scan(
        self,
        writes: Sequence[TableWrite],
        partitions: Collection[str | None] | None = None,
    ) -> DataFrame:
        base_path = f"{self.location}/{writes[0].table}"
        schema = writes[0].columns
        paths: list[str] = []
        for write in writes:
            selected = [
                name
                for name in write.partitions
                if partitions is None or _parse_partition_value(name) in partitions
            ]
            path = f"{base_path}/{write.folder}"
            paths += (
                [path]
                if write.whole and selected == write.partitions
                else [f"{path}/{x}" for x in selected]
            )
        if not paths:
            return empty_table(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return df.select(*(f"`{name}`" for name in schema.names))


@dataclass
class Run:
    """A set of table writes staged for atomic publishing. Each write returns the stored rows for auditing."""

    store: Store
    job_id: str
    run_id: int | None
    author: str
    message: str | None
    writes: list[TableWrite] = field(default_factory=list)
    metrics: dict[str, float | None] = field(default_factory=dict)
    stream: str | None = None

    def read(self, table: str) -> DataFrame:
        """Read the full table with this run's staged writes applied."""
        staged_writes = [write for write in self.writes if write.table == table]
        if not staged_writes:
            return self.store.read(table)
        return self.store._open(
            reduce(live_after, staged_writes, self.store.live_writes(table))
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Stage ``rows`` as a full replacement of the table."""
        return self._stage(table, rows, REPLACE, partition_by)

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Stage ``rows`` as an append, creating the table if it doesn't exist."""
        return self._stage(table, rows, APPEND, partition_by)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str,
        emptied: Collection[int] = (),
    ) -> DataFrame:
        """Stage ``rows`` as a dynamic partition overwrite that also clears the ``emptied`` partitions."""
        emptied_dirs = [f"{partition_by}={value}" for value in emptied]
        return self._stage(
            table, rows, REPLACE_PARTITIONS, partition_by, emptied=emptied_dirs
        )

    def materialize(
        self, table: str, rows: DataFrame, strategy: str | None
    ) -> DataFrame:
        """Stage ``rows`` using ``strategy``: ``"replace"``, ``"append"``, or ``None`` to skip the write."""
        if strategy not in (REPLACE, APPEND, None):
            raise ValueError(f"Unknown strategy: {strategy!r}")
        return rows if strategy is None else self._stage(table, rows, strategy, None)

    def rows_written(self, table: str) -> int:
        return sum(write.rows for write in self.writes if write.table == table)

    def partitions_written(self, table: str) -> set[str | None]:
        """Return the partition values, as strings, of the rows that this run has staged for ``table``."""
        return {
            _parse_partition_value(name)
            for write in self.writes
            if write.table == table
            for name in write.partitions
        }

    def report(self, **metrics: float | None) -> None:
        """Log metrics for this run and include them in its run log entry."""
        logger.info("%s: %s", self.store.location, metrics)
        self.metrics.update(metrics)

    def publish(self) -> LogEntry:
        entry = self._finish(PUBLISHED, self.message)
        table_names = ", ".join(sorted({write.table for write in self.writes}))
        logger.info(
            "Published %s as version %d at %s",
            table_names,
            entry.version,
            self.store.location,
        )
        return entry

    def fail(self, reason: str) -> LogEntry:
        logger.warning(
            "Run %s at %s failed: %s", self.job_id, self.store.location, reason
        )
        return self._finish(FAILED, reason)

    def conclude(self, audit_error: str) -> LogEntry:
        """Publish the run if ``audit_error`` is empty; otherwise fail it with that message."""
        return self.fail(audit_error) if audit_error else self.publish()

    def __enter__(self) -> Run:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None and self.writes:
            self.publish()
        elif isinstance(error, Exception):
            self.fail(describe_error(error))

    def _finish(self, status: str, message: str | None) -> LogEntry:
        return self.store._record(
            status,
            run_id=self.run_id,
            job_id=self.job_id,
            author=self.author,
            message=message,
            metrics=dict(self.metrics),
            writes=list(self.writes),
            stream=self.stream,
        )

    def _stage(
        self,
        table: str,
        rows: DataFrame,
        mode: str,
        partition_by: str | None,
        **metadata,
    ) -> DataFrame:
        live_writes = [] if mode == REPLACE else self.store.live_writes(table)
        if live_writes:
            require_same_columns(table, live_writes[0].columns, rows.schema)
            if live_writes[0].partition_by != partition_by:
                raise SchemaMismatch(
                    f"{table} is partitioned by {live_writes[0].partition_by}, not {partition_by}"
                )
        folder = f"_write={uuid.uuid4().hex}"
        path = f"{self.store.location}/{table}/{folder}"
        row_count = write_and_count(rows, path, partition_by)
        partitions = (
            filesystem.list_subfolders(self.store.spark, path) if partition_by else []
        )
        write = TableWrite(
            table,
            mode,
            folder,
            row_count,
            rows.schema.jsonValue(),
            partition_by,
            partitions,
            **metadata,
        )
        for superseded in [
            staged
            for staged in self.writes
            if staged.table == table and mode == REPLACE
        ]:
            self.writes.remove(superseded)
        self.writes.append(write)
        return self.store._open([write])


def rebalance_for_write(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Rebalance so that each partition is written as a few well-sized files, with large ones split across tasks."""
    return (
        rows.hint("rebalance", partition_by) if partition_by else rows.hint("rebalance")
    )


def _parse_partition_value(partition_dir: str) -> str | None:
    value = unquote(partition_dir.partition("=")[2])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def describe_error(error: BaseException) -> str:
    """Return the exception type and the first line of its message."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    summary = message.strip().partition("\n")[0]
    return f"{type(error).__name__}: {summary}"
