"""Joins that tolerate data skew.

A side is broadcast only if it is known to be small. Otherwise Spark shuffles, and adaptive query execution (AQE)
splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from tarnworks.operators.profiling import SizeMeter
from tarnworks.workspace import scratch_table

# A hash table of this many 64-bit keys takes a few hundred megabytes.
MAX_BROADCAST_KEYS = 5_000_000
MAX_BROADCAST_BYTES = 64 << 20
HASH_TABLE_BYTES_PER_ROW = 48
COUNTED_RANGES, PUSHED_RANGES = 4096, 32


def materialize_for_join(lookup: DataFrame) -> DataFrame:
    """Compute and measure ``lookup`` once. Joins broadcast it up to ``MAX_BROADCAST_BYTES``, and shuffle it beyond.

    This spares a wide table the shuffle when Spark can't tell from the plan that the other side is small.
    """
    meter = SizeMeter(lookup)
    materialized = scratch_table(meter.rows)
    return materialized.hint(
        "broadcast" if fits_broadcast(meter.reading()) else "merge"
    )


def fits_broadcast(size: Mapping[str, int]) -> bool:
    """Return whether a table of this ``size``, as measured by a ``SizeMeter``, is small enough to broadcast."""
    return (
        size["logical_bytes"] + HASH_TABLE_BYTES_PER_ROW * size["row_count"]
        <= MAX_BROADCAST_BYTES
    )


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named key columns. With ``nulls_match``, null keys match too.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join next to an aggregation on the same key meets neither
    condition. The null-safe comparison used here is partitioned differently, so it meets both.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how!r}")
    if not nulls_match:
        for key in keys:
            right = right.filter(col(key).isNotNull())
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def filter_to_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Return the rows of ``history`` whose key, including null, occurs in ``batch``.

    Keys are compared by their 64-bit hashes, so a rare collision also keeps all rows of another key. If the batch has
    at most ``MAX_BROADCAST_KEYS`` rows, its hashes are broadcast and the history is filtered without a shuffle.
    """
    hashes = batch.select(xxhash64(*keys).alias("_hash")).distinct()
    hashes = hashes.hint(
        "broadcast" if batch_row_count <= MAX_BROADCAST_KEYS else "merge"
    )
    return keyed_join(
        history.withColumn("_hash", xxhash64(*keys)), hashes, ["_hash"], "left_semi"
    ).drop("_hash")


def key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a pushdown range predicate that matches at least the values of the integer ``key`` in ``batch``.

    The widest gaps between values are excluded, so one old key among recent ones doesn't pull in everything between.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(key, ((max_key - min_key) // COUNTED_RANGES).bit_length())
    bucket_bounds = batch.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key))
    _, mins, maxes = zip(*sorted(bucket_bounds.collect()))
    split_points = sorted(range(1, len(mins)), key=lambda i: maxes[i - 1] - mins[i])[
        : PUSHED_RANGES - 1
    ]
    ranges = pairwise([0, *sorted(split_points), len(mins)])
    return reduce(
        lambda a, b: a | b,
        (col(key).between(mins[start], maxes[stop - 1]) for start, stop in ranges),
    )


def enrich_left(
    facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str
) -> DataFrame:
    """Left join ``lookup`` onto ``facts``. The lookup columns are null where the join key is null or unmatched."""
    lookup = lookup.withColumnRenamed(lookup_key, "_lookup_key")
    return facts.join(lookup, col(fact_key) == col("_lookup_key"), "left").drop(
        "_lookup_key"
    )


def enrich_full(
    facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str
) -> DataFrame:
    """Run a full outer join with a single key column: :func:`enrich_left` plus the unmatched lookup rows.

    Spark's built-in full outer join can neither broadcast a side nor split a skewed partition, so it would shuffle all
    facts. This shuffles only their distinct keys.
    """
    distinct_keys = facts.select(fact_key).distinct()
    unmatched = lookup.withColumnRenamed(lookup_key, fact_key).join(
        distinct_keys, fact_key, "left_anti"
    )
    return enrich_left(facts, lookup, fact_key, lookup_key).unionByName(
        unmatched, allowMissingColumns=True
    )
