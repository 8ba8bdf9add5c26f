"""Period-over-period changes and diffs between table versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lag, struct, when

from tarnworks.functions.numbers import percent_change


def period_over_period(
    totals: DataFrame,
    period_column: str,
    change_columns: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add columns with the percentage change from the previous period that has a row.

    ``change_columns`` maps each new column to its measure. ``totals`` must have one row per group and period, so
    each window partition is bounded by the number of periods, regardless of data volume.
    """
    window = Window.partitionBy(*by).orderBy(period_column)
    return totals.withColumns(
        {
            name: percent_change(col(measure), lag(measure).over(window))
            for name, measure in change_columns.items()
        }
    )


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two versions of a table that is unique on ``keys``. The join is null-safe.

    ``change`` is ``added``, ``removed`` or ``changed``. Each non-key column appears as ``old_NAME`` and ``new_NAME``.
    """
    value_columns = [name for name in new_df.columns if name not in keys]

    def to_key_value_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(struct(*keys).alias("key"), struct(*value_columns).alias(name))

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    diff_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in value_columns
        for side in ("old", "new")
    ]
    return (
        to_key_value_structs(old_df, "old")
        .join(to_key_value_structs(new_df, "new"), "key", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("key.*", change_type.alias("change"), *diff_columns)
    )
