"""The run log: a directory of single-line JSON files recording each run's author, writes and publication status.

The accumulated state is checkpointed periodically. Opening a store reads one checkpoint and replays the entries after
it, regardless of log length. Older runs are looked up with Spark queries.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tarnworks.sources import filesystem
from tarnworks.sources.tables import empty_table

PUBLISHED = "published"
FAILED = "failed"
LABELED = "labeled"
REPLACE = "replace"
APPEND = "append"
REPLACE_PARTITIONS = "replace_partitions"
COMPACT = "compact"

CHECKPOINT_INTERVAL = 32

LOG_SCHEMA = (
    "seq bigint, status string, finished_at timestamp, version bigint, run_id bigint, job_id string, "
    "author string, label string, message string, metrics map<string, double>, "
    "writes array<struct<table: string, mode: string, folder: string, rows: bigint>>"
)


@dataclass(frozen=True)
class TableWrite:
    """A directory of Parquet files written by one run for one table. ``partitions`` lists its subdirectories.

    ``emptied`` lists additional partitions that the write clears. For a compaction, ``absorbs`` is the number of most
    recent writes it replaces, or 0 for all. ``whole`` is false once later writes overwrite some of its partitions.
    """

    table: str
    mode: str
    folder: str
    rows: int
    schema: dict
    partition_by: str | None
    partitions: list[str]
    emptied: list[str] = field(default_factory=list)
    absorbs: int = 0
    times_merged: int = 0
    whole: bool = True

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


@dataclass(frozen=True)
class LogEntry:
    """A run log entry. ``seq`` numbers all entries and ``version`` numbers the published ones, both starting at 1."""

    seq: int
    status: str
    finished_at: str
    version: int | None = None
    run_id: int | None = None
    job_id: str | None = None
    author: str | None = None
    label: str | None = None
    message: str | None = None
    metrics: dict[str, float | None] = field(default_factory=dict)
    writes: list[TableWrite] = field(default_factory=list)
    stream: str | None = None

    @classmethod
    def parse(cls, line: str) -> LogEntry:
        fields = json.loads(line)
        return cls(
            **{**fields, "writes": [TableWrite(**write) for write in fields["writes"]]}
        )


@dataclass(frozen=True)
class LogCheckpoint:
    """The state after replaying the first ``seq`` log entries.

    ``writes`` maps each table to its live writes, and ``changed`` to the version that last modified its rows.
    ``last_batch`` maps each stream to the job ID of its latest batch.
    """

    seq: int = 0
    version: int = 0
    last_run_id: int = 0
    labels: dict[str, int] = field(default_factory=dict)
    writes: dict[str, list[TableWrite]] = field(default_factory=dict)
    changed: dict[str, int] = field(default_factory=dict)
    last_batch: dict[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> LogCheckpoint:
        fields = json.loads(text)
        writes = {
            table: [TableWrite(**write) for write in live]
            for table, live in fields["writes"].items()
        }
        return cls(**{**fields, "writes": writes})

    def after(self, entry: LogEntry) -> LogCheckpoint:
        checkpoint = replace(
            self, seq=entry.seq, last_run_id=max(self.last_run_id, entry.run_id or 0)
        )
        if entry.status == LABELED:
            return replace(
                checkpoint, labels=self.labels | {entry.label: entry.version}
            )
        if entry.status == FAILED:
            return checkpoint
        writes = dict(self.writes)
        for write in entry.writes:
            writes[write.table] = live_after(writes.get(write.table, []), write)
        changed = self.changed | {
            write.table: entry.version
            for write in entry.writes
            if write.mode != COMPACT
        }
        last_batch = self.last_batch | (
            {entry.stream: entry.job_id} if entry.stream else {}
        )
        return replace(
            checkpoint,
            version=entry.version,
            writes=writes,
            changed=changed,
            last_batch=last_batch,
        )


def live_after(live: Sequence[TableWrite], write: TableWrite) -> list[TableWrite]:
    """Return a table's live writes after applying ``write``, oldest first.

    The ``rows`` count of a partially overwritten write is an estimate.
    """
    if write.mode == REPLACE:
        return [write]
    if write.mode == COMPACT:
        return [
            *live[: -write.absorbs],
            replace(write, mode=APPEND if write.absorbs else REPLACE),
        ]
    if write.mode == APPEND:
        return [*live, write]
    overwritten_partitions = {*write.partitions, *write.emptied}
    remaining_writes = []
    for existing in live:
        if live_partitions := [
            name for name in existing.partitions if name not in overwritten_partitions
        ]:
            live_fraction = len(live_partitions) / len(existing.partitions)
            is_intact = existing.whole and live_fraction == 1
            remaining_writes.append(
                replace(
                    existing,
                    partitions=live_partitions,
                    rows=round(existing.rows * live_fraction),
                    whole=is_intact,
                )
            )
    return [*remaining_writes, write]


def log_entry_path(folder: str, seq: int) -> str:
    return f"{folder}/{seq:010d}.json"


class RunLog:
    """Reads and appends to the run log in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.line = lru_cache(2 * CHECKPOINT_INTERVAL)(self._read_line)
        self._latest = LogCheckpoint()
        self._lock = threading.Lock()

    def summary(self, seq: int | None = None) -> LogCheckpoint:
        """Return the state as of entry ``seq``, or the latest state, including entries added by other processes."""
        if seq is not None:
            return self._advance(LogCheckpoint(), seq)
        with self._lock:
            self._latest = self._advance(
                self._latest, self._length(at_least=self._latest.seq)
            )
            return self._latest

    def latest(self) -> LogEntry:
        """Return the latest entry, regardless of status."""
        return self.line(self.summary().seq)

    def newest(self, **filters) -> LogEntry | None:
        """Return the latest entry whose fields match ``filters``, or ``None`` if there is no match."""
        last_seq = self.summary().seq
        for seq in range(last_seq, max(last_seq - CHECKPOINT_INTERVAL, 0), -1):
            if all(
                getattr(self.line(seq), name) == value
                for name, value in filters.items()
            ):
                return self.line(seq)
        if last_seq <= CHECKPOINT_INTERVAL:
            return None
        matches_df = self.table()
        for name, value in filters.items():
            matches_df = matches_df.filter(col(name) == value)
        seq = matches_df.agg(F.max("seq")).first()[0]
        return self.line(seq) if seq else None

    def append(self, entry: LogEntry) -> LogEntry:
        """Append an entry. Raises ``FileExistsError`` if another writer has already used its sequence number."""
        self._save(self._path(entry.seq), entry)
        if entry.seq % CHECKPOINT_INTERVAL == 0:
            self._save(
                self._summary_path(entry.seq), self._advance(self._latest, entry.seq)
            )
        return entry

    def table(self) -> DataFrame:
        """Return the log as a DataFrame for audit queries."""
        if not filesystem.exists(self.spark, self.folder):
            return empty_table(self.spark, StructType.fromDDL(LOG_SCHEMA))
        return self.spark.read.json(self.folder, schema=LOG_SCHEMA, mode="FAILFAST")

    def _advance(self, checkpoint: LogCheckpoint, seq: int) -> LogCheckpoint:
        for checkpoint_seq in range(
            seq - seq % CHECKPOINT_INTERVAL, checkpoint.seq, -CHECKPOINT_INTERVAL
        ):
            if filesystem.exists(
                self.spark, path := self._summary_path(checkpoint_seq)
            ):
                checkpoint = LogCheckpoint.parse(filesystem.read_text(self.spark, path))
                break
        while checkpoint.seq < seq:
            checkpoint = checkpoint.after(self.line(checkpoint.seq + 1))
        return checkpoint

    def _length(self, at_least: int) -> int:
        """Return the number of entries, using exponential search to avoid listing the directory."""
        length, step = at_least, 1
        while filesystem.exists(self.spark, self._path(length + step)):
            length, step = length + step, step * 2
        while step := step // 2:
            length += step * filesystem.exists(self.spark, self._path(length + step))
        return length

    def _read_line(self, seq: int) -> LogEntry:
        return LogEntry.parse(filesystem.read_text(self.spark, self._path(seq)))

    def _save(self, path: str, record: LogEntry | LogCheckpoint) -> None:
        filesystem.create_file(
            self.spark, path, json.dumps(asdict(record)).encode() + b"\n"
        )

    def _path(self, seq: int) -> str:
        return log_entry_path(self.folder, seq)

    def _summary_path(self, seq: int) -> str:
        return f"{self.folder}/_summaries/{seq:010d}.json"
