"""Ranking, global row numbers and exact medians without moving a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tarnworks.functions.numbers import literal_array, integer_divide
from tarnworks.operators.joins import keyed_join
from tarnworks.workspace import truncate_lineage

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the high bits.
ROW_BITS = 33


def top_n_ranked(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` with a 1-based ``rank``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def value_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count rows per distinct value, including null, most frequent first."""
    counts_df = df.groupBy(column).agg(count("*").alias(count_col))
    return counts_df.orderBy(desc(count_col), asc_nulls_last(column))


def with_monotonic_ids(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort ``df`` across and within partitions, and add increasing but non-consecutive IDs.

    Rows are range-partitioned and numbered within each partition. The source partition ID breaks ties, so even
    a heavily skewed sort key is spread over many partitions.
    """
    ranged_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, col("_origin")
    )
    sorted_df = ranged_df.drop("_origin").sortWithinPartitions(*order_by)
    return truncate_lineage(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Like :func:`with_monotonic_ids`, but consecutive from 1. Only partition sizes are collected to the driver."""
    numbered_df = with_monotonic_ids(df, order_by, "_number")
    partition_id = shiftright("_number", ROW_BITS).cast("int")
    sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_number = literal_array(offsets)[partition_id] + col("_number").bitwiseAND(
        (1 << ROW_BITS) - 1
    )
    return numbered_df.select(row_number.alias(output_col), *df.columns)


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact median of ``column`` per group, keeping the column name. Nulls and NaNs are ignored.

    Spark's ``median`` holds all of a group's distinct values in one task. Here values are counted and
    range-partitioned, and only the one or two partitions that contain a group's median are ranked.
    """
    counts_df = (
        df.dropna(subset=[column])
        .groupBy(*keys, column)
        .agg(count("*").alias("_count"))
    )
    ranged_df = truncate_lineage(
        counts_df.repartitionByRange(*keys, column).withColumn(
            "_slice", spark_partition_id()
        )
    )

    def contains_median(cumulative_count: Column, size: Column) -> Column:
        lower = integer_divide(col("_total") + 1, 2)
        upper = integer_divide(col("_total"), 2) + 1
        return (cumulative_count >= lower) & (cumulative_count - size < upper)

    window = Window.partitionBy(*keys)
    median_partitions_df = (
        ranged_df.groupBy(*keys, "_slice")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "_end": F.sum("_size").over(window.orderBy("_slice")),
                "_total": F.sum("_size").over(window),
            }
        )
        .filter(contains_median(col("_end"), col("_size")))
    )
    running_count = F.sum("_count").over(
        Window.partitionBy(*keys, "_slice").orderBy(column)
    )
    return (
        keyed_join(ranged_df, median_partitions_df, [*keys, "_slice"], nulls_match=True)
        .withColumn("_through", col("_end") - col("_size") + running_count)
        .filter(contains_median(col("_through"), col("_count")))
        .groupBy(*keys)
        .agg(avg(column).alias(column))
    )
