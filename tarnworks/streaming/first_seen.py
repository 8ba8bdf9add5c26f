"""Deduplicate keys across batches using Spark's RocksDB state store.

Each key is looked up once, so the cost of a batch doesn't depend on the size or distribution of the history. The state
belongs to a separate streaming query that receives each batch's distinct keys. That way a hot key is sent only once,
and the state can be rebuilt from a stored table while the upstream query keeps its offsets. Each key's state records
the batch in which it first appeared, so a replayed batch gets the same result.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.types import StringType, StructType

from tarnworks.sources import filesystem
from tarnworks.workspace import scratch_folder, session_settings

KEY_OCCURRENCE_SCHEMA = StructType().add("key", StringType()).add("batch", StringType())
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
POLLING_INTERVAL = "1 second"


class SeenKeyStore:
    """Persistent store of seen keys. With ``stays_loaded``, the state remains on the executors between batches."""

    def __init__(self, spark: SparkSession, stays_loaded: bool = False):
        self.spark = spark
        self.stays_loaded = stays_loaded
        self._query: StreamingQuery | None = None
        self._folder = self._answers = ""

    def first_seen(
        self,
        state_dir: str,
        batch_id: str,
        keys_df: DataFrame,
        load_history: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the distinct rows of ``keys_df`` not seen in an earlier batch or the history. Matching is null-safe.

        ``load_history`` provides the initial state and is called only for the first batch in ``state_dir``.
        """
        if state_dir != self._folder:
            self.close()
        with filesystem.temporary_folder(self.spark, f"{state_dir}/feed") as input_dir:
            self._folder, self._answers = state_dir, scratch_folder(self.spark)
            _to_key_occurrences(keys_df, batch_id).write.parquet(
                input_dir, mode="append"
            )
            is_seeded = filesystem.exists(self.spark, f"{state_dir}/seeded")
            if self._query is None or not self._query.isActive:
                self._query = self._start(
                    None if is_seeded or load_history is None else load_history()
                )
            if self.stays_loaded:
                self._query.processAllAvailable()
            else:
                self._query.awaitTermination()
        if not is_seeded:
            filesystem.create_file(self.spark, f"{state_dir}/seeded", b"")
        new_df = (
            self.spark.read.schema(KEY_OCCURRENCE_SCHEMA)
            .parquet(self._answers)
            .filter(col("batch") == batch_id)
            .distinct()
        )
        return new_df.select(from_json("key", keys_df.schema).alias("key")).select(
            "key.*"
        )

    def close_after(self, upstream_query: StreamingQuery) -> None:
        """Unload the state once ``upstream_query`` terminates, whether or not it succeeds."""

        def wait_and_close() -> None:
            with suppress(StreamingQueryException):
                upstream_query.awaitTermination()
            self.close()

        if upstream_query.isActive:
            threading.Thread(target=wait_and_close, daemon=True).start()
        else:
            self.close()

    def close(self) -> None:
        query, self._query = self._query, None
        if query is not None:
            query.stop()

    def _start(self, history_df: DataFrame | None) -> StreamingQuery:
        # An interrupted batch's input files have been deleted. Its keys are written again when it is replayed.
        options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
        input_df = (
            self.spark.readStream.schema(KEY_OCCURRENCE_SCHEMA)
            .options(**options)
            .parquet(f"{self._folder}/feed")
        )
        initial_state = (
            None
            if history_df is None
            else _to_key_occurrences(history_df, "").groupBy("key")
        )
        new_df = input_df.groupBy("key").transformWithState(
            _create_first_seen_processor(),
            KEY_OCCURRENCE_SCHEMA,
            "append",
            "none",
            initial_state,
        )
        writer = new_df.writeStream.foreachBatch(
            lambda df, _: df.write.parquet(self._answers, mode="append")
        )
        trigger = (
            {"processingTime": POLLING_INTERVAL}
            if self.stays_loaded
            else {"availableNow": True}
        )
        with session_settings(self.spark, STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self._folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def _to_key_occurrences(keys_df: DataFrame, batch_id: str) -> DataFrame:
    json_key = to_json(
        struct("*"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return keys_df.distinct().select(
        json_key.alias("key"), lit(batch_id).alias("batch")
    )


def _create_first_seen_processor() -> StatefulProcessor:
    """Create a processor that emits each key only in the batch where it first appeared.

    The class is local so that it is pickled by value: Spark first loads it in a process without this package.
    """
    state_schema = StructType().add("batch", StringType())

    class FirstSeenProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.first_batch = handle.getValueState("first_batch", state_schema)

        def handleInitialState(
            self, key: tuple, initialState: Row, timerValues
        ) -> None:
            self.first_batch.update((initialState.batch,))

        def handleInputRows(
            self, key: tuple, rows: Iterator[Row], timerValues
        ) -> Iterator[Row]:
            for row in rows:
                state = self.first_batch.get()
                if state is None:
                    self.first_batch.update((row.batch,))
                if state is None or state[0] == row.batch:
                    yield row

        def close(self) -> None:
            pass

    return FirstSeenProcessor()
