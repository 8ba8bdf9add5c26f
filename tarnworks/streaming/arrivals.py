"""Streaming source for directories with one file per document. Offsets are positions in a file arrival log.

Spark's file source lists and tracks all files on the driver, and silently skips empty ones. Here file discovery is
a separate job that runs on the executors and records new files in the log. The source only reads that log, so a
replayed batch contains the same files, and discovery doesn't depend on a file's timestamp. If the storage sends
event notifications, they can be recorded in the log directly, which avoids listing entirely.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from tarnworks.operators.upserts import KeyedTable
from tarnworks.session import ship_package
from tarnworks.sources.files import list_changes, to_pyarrow_uri, with_contents
from tarnworks.sources.key_ranges import RangeListing, list_ranges
from tarnworks.sources.runlog import PUBLISHED, LogEntry, log_entry_path
from tarnworks.sources.store import Run, Store
from tarnworks.sources.tables import create_summary_table
from tarnworks.workspace import scratch_table_with_count, scratch_scope, scratch_table

logger = logging.getLogger(__name__)

ARRIVED = "arrived_files"
FOLDERS = "known_folders"
RANGES = "known_ranges"
FILES_PER_TASK = 1000
# Hash each directory's files into a few partitions: enough to parallelize a flat directory, few enough for pruning.
KNOWN_FILES = KeyedTable(
    "known_files",
    ["file_path"],
    locality="regexp_replace(file_path, '[^/]*$', '') || pmod(xxhash64(file_path), 64)",
)


class ArrivalLog:
    """Deduplicated log of the files that have arrived in ``folder``, stored at ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        location: str,
        listing: RangeListing | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.store = Store(spark, location)
        self.listing = listing

    def discover(self) -> None:
        """List the subdirectories that may have changed, or the key ranges due for a scan, and log new files."""
        state_table = FOLDERS if self.listing is None else RANGES
        previous_state_df = (
            self.store.read(state_table) if self.store.exists(state_table) else None
        )
        with scratch_scope(self.spark), self.store.run() as run:
            if self.listing is None:
                files_df, state_df = list_changes(
                    self.spark, self.folder, previous_state_df
                )
            else:
                files_df, state_df = list_ranges(
                    self.spark, self.folder, self.listing, previous_state_df
                )
            if (
                previous_state_df is None
                or not state_df.subtract(previous_state_df).isEmpty()
            ):
                run.replace(state_table, state_df)
            self._stage_new(run, files_df)

    def announce(self, files_df: DataFrame) -> None:
        """Log each relative ``file_path`` that isn't logged yet. Tolerates duplicate and out-of-order notifications."""
        with scratch_scope(self.spark), self.store.run() as run:
            self._stage_new(run, files_df.select("file_path").dropna().distinct())

    def nudge(self) -> None:
        """Log an empty file list to trigger a micro-batch."""
        self.store.replace(
            ARRIVED, create_summary_table(self.spark, [], "file_path string")
        )

    def stream(self) -> DataFrame:
        """Return a stream of ``file_path`` and ``content``. The content is null if the file no longer exists."""
        ship_package(self.spark)
        self.spark.dataSource.register(ArrivedFiles)
        paths = {
            "folder": self.folder,
            "store": self.store.location,
            "log": self.store.log.folder,
        }
        uris = {name: to_pyarrow_uri(self.spark, path) for name, path in paths.items()}
        return self.spark.readStream.load(
            format=ArrivedFiles.name(), lines=self.store.log.summary().seq, **uris
        )

    def _stage_new(self, run: Run, files_df: DataFrame) -> None:
        paths_df = scratch_table(files_df.select("file_path"))
        new_df, num_files = scratch_table_with_count(
            paths_df.join(
                KNOWN_FILES.around(self.store, paths_df), "file_path", "left_anti"
            )
        )
        if num_files:
            num_tasks = max(
                math.ceil(num_files / FILES_PER_TASK),
                min(num_files, self.spark.sparkContext.defaultParallelism),
            )
            run.replace(ARRIVED, new_df.repartition(num_tasks))
            KNOWN_FILES.append(run, new_df)


class ArrivedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arrived_files"

    def schema(self) -> str:
        return "file_path string, content binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ArrivalReader(
            *(self.options[name] for name in ("folder", "store", "log")),
            int(self.options["lines"]),
        )


class ArrivalReader(DataSourceStreamReader):
    """Stream reader whose offset, ``lines``, counts log entries. Each manifest they reference is read by one task."""

    def __init__(self, folder: str, store: str, log: str, lines: int):
        self.folder = folder
        self.store = store
        self.log = log
        self.lines = lines

    def initialOffset(self) -> dict:
        return {"lines": 0}

    def latestOffset(self) -> dict:
        filesystem, log_dir = fs.FileSystem.from_uri(self.log)
        self.lines = next(
            seq
            for seq in count(self.lines)
            if not filesystem.get_file_info(log_entry_path(log_dir, seq + 1)).is_file
        )
        return {"lines": self.lines}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        (filesystem, log_dir), (_, store_dir) = map(
            fs.FileSystem.from_uri, (self.log, self.store)
        )
        manifest_paths = []
        for seq in range(start["lines"] + 1, end["lines"] + 1):
            with filesystem.open_input_stream(
                log_entry_path(log_dir, seq)
            ) as entry_file:
                entry = LogEntry.parse(entry_file.read().decode())
            for write in entry.writes:
                if entry.status == PUBLISHED and write.table == ARRIVED:
                    part_files = filesystem.get_file_info(
                        fs.FileSelector(f"{store_dir}/{ARRIVED}/{write.folder}")
                    )
                    manifest_paths += sorted(
                        part.path for part in part_files if part.extension == "parquet"
                    )
        return [InputPartition(path) for path in manifest_paths or [None]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is not None:
            manifest = pq.ParquetFile(
                partition.value, filesystem=fs.FileSystem.from_uri(self.store)[0]
            )
            for batch in with_contents(
                self.folder, "file_path", manifest.iter_batches()
            ):
                yield pa.record_batch(batch.columns, names=batch.column_names)


def poll_while_active(
    spark: SparkSession, query: StreamingQuery, poll: Callable[[], None], interval: str
) -> None:
    """Call ``poll`` every ``interval`` (e.g. ``"5 minutes"``) while ``query`` is active. Errors are only logged."""
    epoch_plus_interval = timestamp_micros(lit(0)) + lit(interval).cast("interval")
    interval_seconds = (
        spark.range(1).select(unix_micros(epoch_plus_interval)).first()[0] / 1e6
    )

    def run_poll_loop() -> None:
        time.sleep(interval_seconds)
        while query.isActive:
            try:
                poll()
            except Exception:
                logger.exception(
                    "Looking for new files failed, and is tried again in %s", interval
                )
            time.sleep(interval_seconds)

    threading.Thread(target=run_poll_loop, daemon=True).start()
