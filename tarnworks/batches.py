"""Arrow batch size limits that bound Python worker memory when a row can hold an entire document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to about ``BATCH_BYTES``, unless a limit is already configured.

    The setting is not restored afterwards, because Spark reads it only when the caller executes the plan.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def small_slices(batch: pa.Array) -> Iterator[pa.Array]:
    """Yield zero-copy slices of at most ``BATCH_BYTES``, in row order. An oversized row gets its own slice."""
    if len(batch) <= 1 or batch.nbytes <= BATCH_BYTES:
        yield batch
    else:
        yield from small_slices(batch[: len(batch) // 2])
        yield from small_slices(batch[len(batch) // 2 :])
