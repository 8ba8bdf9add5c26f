"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tarnworks.functions.text import quoted
from tarnworks.sources.filesystem import temporary_folder

# Thread-local Spark job property, inherited by child threads.
SCOPE_PROPERTY = "tarnworks.scratchScope"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all share one disk, may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tarnworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this block on exit. DataFrames that read them must not be used afterwards."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(SCOPE_PROPERTY)
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        sc.setLocalProperty(SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(SCOPE_PROPERTY, outer_scope)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and row order.

    Downstream steps read the checkpoint, so neither reusing the result nor losing an executor causes recomputation.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, partition_by: str | None = None, release_shuffles: bool = False
) -> DataFrame:
    """Like :func:`truncate_lineage`, but write Parquet to get column pruning, partition pruning and size statistics.

    With ``release_shuffles``, Spark deletes this write's shuffle files on completion instead of waiting for garbage
    collection, so a chain of such steps only needs enough disk space for the largest one.
    """
    folder = scratch_folder(rows.sparkSession)
    with session_settings(
        rows.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"} if release_shuffles else {}
    ):
        rows.write.parquet(folder, partitionBy=partition_by)
    return _read_back(rows, folder)


def scratch_table_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` as a :func:`scratch_table` and return it with its row count."""
    folder = scratch_folder(rows.sparkSession)
    row_count = write_and_count(rows, folder)
    return _read_back(rows, folder), row_count


def write_and_count(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> int:
    """Write ``rows`` to a new Parquet folder and return the row count observed during the write."""
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(
        folder, partitionBy=partition_by
    )
    return observation.get["rows"]


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique table path that is cleaned up when the current :func:`scratch_scope` exits."""
    scope_folder = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY)
    return f"{scope_folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .select(*map(quoted, rows.columns))
    )
