"""Stream files from a landing directory into published tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnworks.sources.store import Run, Store
from tarnworks.workspace import scratch_scope

MAX_BATCH_BYTES = 256 << 30


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: str
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``, splitting any backlog into size-limited batches."""
    # By default Spark ignores files whose modification time is more than a week older than the newest file's.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": MAX_BATCH_BYTES,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def start_publishing_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Run, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the writes staged by ``process_batch`` as one ``store`` run per micro-batch of ``stream``.

    A failed batch publishes nothing and terminates the query with its error. After a restart Spark replays the last
    uncommitted batch, which is skipped if the run log shows that it was already published. The checkpoint is
    kept inside the store, so the two can't be moved or lost separately. Tables that receive appends are
    compacted incrementally.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        job_id = f"{name}-{batch_id}"
        if store.log.summary().last_batch.get(name) == job_id:
            # Spark commits the state of a streaming aggregation only when its batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), replace(store.run(job_id), stream=name) as run:
            process_batch(run, batch_df)
        for table in {write.table for write in run.writes}:
            store.merge_appends(table)

    writer = stream.writeStream.outputMode("update").foreachBatch(publish_batch)
    writer = writer.option("checkpointLocation", f"{store.location}/streams/{name}")
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
