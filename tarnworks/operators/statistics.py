"""Correlations and distributions, computed as aggregations whose shuffle size is independent of the table size."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count_if,
    desc_nulls_last,
    exp,
    explode,
    inline,
    lit,
    nanvl,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tarnworks.functions.numbers import integer_divide, safe_ratio
from tarnworks.operators.ordering import top_n_ranked
from tarnworks.session import ship_package
from tarnworks.sources.tables import empty_table

DISTRIBUTION_SCHEMA = (
    "bin int, bin_start double, bin_end double, row_count bigint, density double"
)
MIN_DENSITY = 1e-12

ORIGIN_SAMPLE_ROWS = 1000
PAIR_STAT_COLUMNS = [
    "n",
    "xy",
    "x",
    "y",
    "xx",
    "yy",
    "low_x",
    "low_y",
    "high_x",
    "high_y",
]
PAIR_STATS_SCHEMA = ", ".join(
    ["pair bigint", *(f"{name} double" for name in PAIR_STAT_COLUMNS)]
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered (``column_a``, ``column_b``) pair, over rows where neither is null or NaN.

    ``r`` is null if either column is constant on those rows. Each batch is reduced to partial sums with a few matrix
    products, which is much faster than one aggregate per pair, and Spark then merges the partial sums.
    """
    ship_package(df.sparkSession)
    num_columns = len(columns)
    numeric_df = df.select(
        *(nanvl(col(name).cast("double"), lit(None)).alias(name) for name in columns)
    )
    # Correlation is shift-invariant, so center on a sample mean to avoid losing precision on large values.
    origin = np.array(
        [
            mean or 0.0
            for mean in numeric_df.limit(ORIGIN_SAMPLE_ROWS)
            .agg(*map(avg, columns))
            .first()
        ]
    )
    # Add an all-null row so that every pair has a result even if the table is empty.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        *(lit(None).alias(name) for name in columns)
    )
    partials_df = numeric_df.union(null_row_df).mapInArrow(
        lambda batches: (_compute_pair_stats(b, origin) for b in batches),
        PAIR_STATS_SCHEMA,
    )

    xx, yy, xy = (
        F.sum(v + w) - safe_ratio(F.sum(v) * F.sum(w), F.sum("n"))
        for v, w in ("xx", "yy", "xy")
    )
    both_vary = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    upper_triangle_df = partials_df.groupBy("pair").agg(
        when(both_vary, safe_ratio(xy, sqrt(xx * yy))).alias("r")
    )

    a, b = (
        lit(list(columns))[i]
        for i in (integer_divide(col("pair"), num_columns), col("pair") % num_columns)
    )
    mirrored = [
        struct(first.alias("column_a"), second.alias("column_b"), "r")
        for first, second in ((a, b), (b, a))
    ]
    return upper_triangle_df.select(inline(array_distinct(array(*mirrored))))


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each ``feature``'s Pearson ``r`` with the target, and its ``rank`` by descending ``r`` with nulls last.

    Nulls, NaNs and constant columns are handled as in ``correlation_matrix``.
    """

    def build_correlation(feature: str) -> Column:
        y, x = (
            nanvl(col(name).cast("double"), lit(None)) for name in (target, feature)
        )
        r = safe_ratio(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
        return struct(lit(feature).alias("feature"), r.alias("r"))

    corr_df = df.agg(array(*map(build_correlation, features)).alias("found")).select(
        inline("found")
    )
    return top_n_ranked(
        corr_df, len(features), [desc_nulls_last("r"), col("feature")]
    ).select("feature", "r", "rank")


def distribution(
    df: DataFrame, column: str, bins: int, resolution: float = 0.0
) -> DataFrame:
    """Compute an equal-width histogram, with the Gaussian kernel density estimate at each bin's center.

    Bins are half-open, except the last, which also includes its end. The bandwidth follows Scott's rule. The result
    is empty unless the range of the values exceeds ``resolution``.
    """
    values_df = df.select(col(column).cast("double").alias("value")).dropna()
    count, low, high, stddev = values_df.agg(
        F.count("*"), F.min("value"), F.max("value"), F.stddev("value")
    ).first()
    if count == 0 or high - low <= resolution:
        return empty_table(df.sparkSession, StructType.fromDDL(DISTRIBUTION_SCHEMA))

    bin_width = (high - low) / bins
    bandwidth = stddev * count**-0.2
    value, bin_number = col("value"), col("bin")
    start = low + (bin_number - 1) * bin_width
    end = when(bin_number == bins, high).otherwise(low + bin_number * bin_width)
    in_bin = (value >= start) & ((value < end) | (bin_number == bins))
    distance = (value - (start + end) / 2) / bandwidth
    density = F.sum(exp(-0.5 * distance * distance)) / (
        count * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        values_df.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .groupBy("bin")
        .agg(
            start.alias("bin_start"),
            end.alias("bin_end"),
            count_if(in_bin).alias("row_count"),
            when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
        .orderBy("bin")
    )


def _compute_pair_stats(batch: pa.RecordBatch, origin: np.ndarray) -> pa.RecordBatch:
    """Compute the count, sums, sums of products and min/max for each column pair x <= y, over rows that have both."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    present = ~np.isnan(values)
    shifted = np.where(present, values - origin[:, None], 0)
    weights = present.astype(np.float64)
    mins = np.array(
        [np.fmin.reduce(values[:, mask], axis=1, initial=np.inf) for mask in present]
    ).T
    maxs = np.array(
        [np.fmax.reduce(values[:, mask], axis=1, initial=-np.inf) for mask in present]
    ).T

    x, y = np.triu_indices(len(values))
    symmetric_stats = [(weights @ weights.T)[x, y], (shifted @ shifted.T)[x, y]]
    # Entry (i, j) of these matrices describes column i over the rows where column j is also present.
    asymmetric_matrices = (shifted @ weights.T, shifted**2 @ weights.T, mins, maxs)
    column_stats = [
        matrix[pair] for matrix in asymmetric_matrices for pair in ((x, y), (y, x))
    ]
    return pa.record_batch(
        [x * len(values) + y, *symmetric_stats, *column_stats],
        names=["pair", *PAIR_STAT_COLUMNS],
    )
