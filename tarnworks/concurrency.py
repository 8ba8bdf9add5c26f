"""Concurrency and partitioning helpers that improve cluster utilization for small steps and tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Apply ``func`` to ``items`` in a thread pool and yield the results in input order.

    Spark jobs inherit the caller's job group and scheduler pool. An exception is raised when iteration reaches the
    item that failed.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the function once per item, because threads must not share a copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            for future in futures:
                yield future.result()
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps with :func:`map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps))


def task_count(spark: SparkSession) -> int:
    """Return an explicit partition count for compute-heavy steps that Spark must not coalesce based on data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame across all cores before expensive per-row work such as model inference.

    Spark splits files by size, which doesn't reflect per-row cost. A DataFrame that already has at least one
    partition per core is returned unchanged, so only small inputs are shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
