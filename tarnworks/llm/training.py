"""Bounded sampling of labeled rows for training classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from tarnworks.functions.numbers import deterministic_uniform
from tarnworks.sources.tables import create_summary_table


def count_labels(df: DataFrame) -> dict:
    """Return the row count of each non-null ``label``, ordered by descending count and then by label."""
    counts = df.filter(col("label").isNotNull()).groupBy("label").count()
    return dict(sorted(counts.collect(), key=lambda row: (-row["count"], row["label"])))


def sample_per_label(
    df: DataFrame, counts: Mapping, max_per_label: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_per_label`` distinct rows for each ``label`` in ``counts``, by a hash of their values.

    Rows are prefiltered on the hash, so the shuffle scales with the sample size rather than the table size.
    """
    sample_key = deterministic_uniform(df.columns, seed)
    label_sizes = create_summary_table(
        df.sparkSession,
        counts.items(),
        f"label {dict(df.dtypes)['label']}, _label_size bigint",
    )
    # Safe to broadcast: one row per label is smaller than any model trained on these labels.
    with_sizes = df.join(broadcast(label_sizes), "label")
    candidates = (
        with_sizes.filter(sample_key * col("_label_size") < 1.25 * max_per_label + 32)
        .select(*df.columns)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, *df.columns)
    )
    return (
        candidates.withColumn("_place", row_number)
        .filter(col("_place") <= max_per_label)
        .drop("_place")
    )


def in_fold(row_id: Column | str, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``; null for a null id."""
    row_id = col(row_id) if isinstance(row_id, str) else row_id
    return crc32(row_id.cast("string")) % num_folds == fold
