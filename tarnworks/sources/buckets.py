"""Tables that are co-bucketed and sorted by key, so that Spark can join and aggregate them without a shuffle.

Spark can't mitigate skew without a shuffle. Rows with a hot key (more rows than an average bucket) or a null key are
therefore written to a separate partition, and only that partition is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull

from tarnworks.concurrency import map_concurrently
from tarnworks.operators.joins import keyed_join
from tarnworks.sources.namespace import BucketSpec, Namespace

HOT_KEY_COLUMN = "key_is_crowded"
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 100_000
MIN_HOT_KEY_ROWS = 100

# An inner join of two DataFrames on join keys with the same names on both sides.
Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def write_bucketed_tables(
    namespace: Namespace,
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    buckets: int | None = None,
) -> int:
    """Create or replace ``tables``, each bucketed and sorted by its column in ``keys``, and return the bucket count.

    By default the bucket count is derived from the largest table. ``HOT_KEY_COLUMN`` is added to each table.
    """
    spark, tables = namespace.spark, {
        name: df.drop(HOT_KEY_COLUMN) for name, df in tables.items()
    }
    if len({df.schema[keys[name]].dataType for name, df in tables.items()}) != 1:
        raise ValueError(
            "Keys of different types hash differently, so their buckets wouldn't match"
        )
    row_counts = dict(
        zip(tables, map_concurrently(spark, lambda df: df.count(), tables.values()))
    )
    target_buckets = max(
        math.ceil(max(row_counts.values()) / ROWS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    buckets = buckets or min(target_buckets, MAX_BUCKETS)

    def find_hot_keys(name: str) -> DataFrame:
        key_counts = tables[name].groupBy(col(keys[name]).alias(HOT_KEY_COLUMN)).count()
        return key_counts.filter(
            col("count") > max(row_counts[name] / buckets, MIN_HOT_KEY_ROWS)
        ).drop("count")

    # Each table has fewer hot keys than buckets, which bounds the size of the collect and broadcast.
    hot_keys = reduce(DataFrame.union, map(find_hot_keys, tables)).distinct()
    hot_keys = broadcast(spark.createDataFrame(hot_keys.toArrow(), hot_keys.schema))

    def flag_and_repartition(name: str) -> DataFrame:
        df = tables[name].join(hot_keys, col(keys[name]) == col(HOT_KEY_COLUMN), "left")
        df = df.withColumn(
            HOT_KEY_COLUMN, isnotnull(HOT_KEY_COLUMN) | isnull(keys[name])
        )
        return (
            df.filter(~col(HOT_KEY_COLUMN))
            .repartition(buckets, keys[name])
            .union(df.filter(HOT_KEY_COLUMN))
        )

    bucket_specs = {
        name: BucketSpec(keys[name], buckets, HOT_KEY_COLUMN) for name in tables
    }
    namespace.replace_tables(
        {name: flag_and_repartition(name) for name in tables}, bucket_specs
    )
    return buckets


def combine_by_key(
    tables: Sequence[DataFrame], combine: Callable[..., DataFrame]
) -> DataFrame:
    """Evaluate ``combine(*tables, join=...)``. Each output row must depend only on the rows of a single key.

    Tables from :func:`write_bucketed_tables` get a :data:`Join` that uses their buckets. Their hot keys, and any other
    tables, get a join that lets Spark split skewed partitions.
    """
    if not all(HOT_KEY_COLUMN in df.columns for df in tables):
        return combine(*tables, join=keyed_join)
    bucketed_df = combine(
        *(df.filter(~col(HOT_KEY_COLUMN)) for df in tables),
        join=lambda a, b, keys: a.join(b, keys),
    )
    hot_key_dfs = [df.filter(HOT_KEY_COLUMN) for df in tables]
    if all(df.isEmpty() for df in hot_key_dfs):
        return bucketed_df
    # Shuffling right after the scan also makes Spark read a large bucket with multiple tasks.
    return bucketed_df.union(
        combine(*(df.hint("rebalance") for df in hot_key_dfs), join=keyed_join)
    )
