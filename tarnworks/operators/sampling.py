"""Deterministic samples and splits that depend on the seed and row values, not on row order or partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from random import Random
from statistics import median

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tarnworks.functions.numbers import (
    literal_array,
    integer_divide,
    row_hash,
    deterministic_uniform,
)
from tarnworks.workspace import scratch_table_with_count

SPLIT_WEIGHTS = {"train": 0.8, "validation": 0.1, "test": 0.1}
ORDER_BUCKETS = 1 << 16
CENSUS_BUCKETS = 1024
STRETCH_PER_DRAW, SHORTEST_STRETCH = 3, 4096
COPIES_PER_TASK = 100_000


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Sample exactly ``min(n, row count)`` rows without replacement. All rows, even duplicates, are equally likely.

    A seeded hash places the rows on a hash ring. A systematic sample is taken from a segment of a few times ``n``
    rows at a random offset, so shuffle size scales with ``n`` rather than with the table. Duplicates are adjacent on
    the ring and could fill that segment, so an initial scan counts rows per hash bucket and skewed buckets are
    sampled separately, in proportion to their size.
    """
    if n < 0:
        raise ValueError("The sample size can't be negative")
    uniform = deterministic_uniform(df.columns, seed)
    bucket = (uniform * CENSUS_BUCKETS).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    if n >= total:
        return df
    rng = Random(seed)
    skewed_buckets = _find_skewed_buckets(bucket_sizes)
    ring_sizes = [
        0 if i in skewed_buckets else bucket_sizes.get(i, 0)
        for i in range(CENSUS_BUCKETS)
    ]
    n_from_ring = (n * sum(ring_sizes) + rng.randrange(total)) // total

    samples = [df.limit(0)]
    if n_from_ring:
        samples.append(
            _sample_hash_ring(
                df.filter(~bucket.isin(skewed_buckets)),
                uniform,
                ring_sizes,
                n_from_ring,
                rng,
            )
        )
    if n_from_ring < n:
        skewed_df = df.filter(bucket.isin(skewed_buckets))
        samples.append(
            _systematic_sample(
                skewed_df, uniform, range(total - sum(ring_sizes)), n - n_from_ring, rng
            )
        )
    return reduce(DataFrame.union, samples)


def _find_skewed_buckets(bucket_sizes: Mapping[int, int]) -> list[int]:
    """Return the IDs of buckets that are far larger than expected under uniform hashing."""
    all_sizes = [bucket_sizes.get(bucket_id, 0) for bucket_id in range(CENSUS_BUCKETS)]
    median_size = median(all_sizes)
    deviation = max(
        1.5 * median(abs(size - median_size) for size in all_sizes),
        math.sqrt(median_size),
        2,
    )
    return [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > median_size + 5 * deviation
    ]


def _sample_hash_ring(
    df: DataFrame, uniform: Column, sizes: Sequence[int], n: int, rng: Random
) -> DataFrame:
    """Sample ``n`` rows from a random segment of the hash ring ordered by ``uniform``, given its bucket ``sizes``.

    The bucket sizes give an estimated position for each row. A single scan keeps the candidate rows near the segment
    and counts the rows before them, which determines the candidates' exact positions.
    """
    total = sum(sizes)
    segment_length = STRETCH_PER_DRAW * n + SHORTEST_STRETCH
    # The estimation error is bounded by the bucket size, so this margin is always sufficient.
    max_margin = max(sizes) + 1
    if segment_length + 2 * max_margin >= total:
        return _systematic_sample(df, uniform, range(total), n, rng)

    bucket = (uniform * len(sizes)).cast("int")
    bucket_start = literal_array(accumulate(sizes, initial=0))[bucket]
    bucket_size = literal_array(sizes)[bucket]
    estimated_position = bucket_start + floor(
        (uniform * len(sizes) - bucket) * bucket_size
    )
    start = rng.randrange(total)
    margin = math.isqrt(max_margin)
    while True:
        margin = min(4 * margin, max_margin)
        lower_bound = (start - margin) % total
        observation = Observation()
        relative_position = pmod(estimated_position - lower_bound, lit(total)) / (
            segment_length + 2 * margin
        )
        observed_df = df.observe(
            observation, count_if(estimated_position < lower_bound).alias("rows")
        )
        candidates_df, candidate_count = scratch_table_with_count(
            observed_df.filter(relative_position < 1)
        )
        offset = (start - observation.get["rows"]) % total
        if offset + segment_length <= candidate_count:
            return _systematic_sample(
                candidates_df,
                relative_position,
                range(offset, offset + segment_length),
                n,
                rng,
            )


def _systematic_sample(
    df: DataFrame, sort_key: Column, positions: range, n: int, rng: Random
) -> DataFrame:
    """Order rows by ``sort_key``, in [0, 1), and select ``n`` evenly spaced ``positions`` from a random start.

    Row counts per sort key bucket give each bucket's offset. Only buckets that contain a selected position are
    sorted, and duplicate rows are collapsed into counts first.
    """
    bucketed_df = df.withColumns(
        {"_order": sort_key, "_bucket": (sort_key * ORDER_BUCKETS).cast("int")}
    )
    start = rng.randrange(len(positions))

    def count_sampled_before(position: Column) -> Column:
        offset = greatest(
            least(position, lit(positions.stop)) - positions.start, lit(0)
        )
        return integer_divide(
            offset * lit(n).cast("decimal(18, 0)") + start, len(positions)
        )

    def count_sampled_in_range(end: Column, size: Column) -> Column:
        return count_sampled_before(end) - count_sampled_before(end - size)

    # There are at most ORDER_BUCKETS buckets, which bounds both this unpartitioned window and the broadcast.
    selected_buckets_df = (
        bucketed_df.groupBy("_bucket")
        .agg(count("*").alias("_size"))
        .withColumn("_end", F.sum("_size").over(Window.orderBy("_bucket")))
        .filter(count_sampled_in_range(col("_end"), col("_size")) > 0)
        .select("_bucket", (col("_end") - col("_size")).alias("_begin"))
    )
    bucket_window = Window.partitionBy("_bucket").orderBy("_order", *df.columns)
    end = col("_begin") + F.sum("_copies").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.join(broadcast(selected_buckets_df), "_bucket")
        .groupBy("_bucket", "_begin", "_order", *df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_taken", count_sampled_in_range(end, col("_copies")).cast("int"))
        .withColumn("_copy", explode(array_repeat(lit(True), "_taken")))
        .select(*df.columns)
    )


def collect_sample(
    df: DataFrame, row_count: int, n: int, keys: Sequence[str], seed: int = 0
) -> pa.Table:
    """Collect a small sample, selected and ordered by a hash of ``keys``, to guide a later distributed step.

    A plain top-k would merge ``n`` rows from every partition in a single task. Filtering first reduces that to
    about ``2 * n`` rows in total.
    """
    uniform = deterministic_uniform(keys, seed)
    return (
        df.filter(uniform * row_count < 2 * n + 64).orderBy(uniform).limit(n).toArrow()
    )


def balanced_sample(
    df: DataFrame, label_col: str, classes: Sequence, max_per_class: int, seed: int = 42
) -> DataFrame:
    """Sample up to ``max_per_class`` rows for each of ``classes``. Uses a top-k, so keep the limit small."""
    order_by = [row_hash(df.columns, seed), *df.columns]
    samples = (
        df.filter(col(label_col) == label).orderBy(*order_by).limit(max_per_class)
        for label in classes
    )
    return reduce(DataFrame.unionByName, samples)


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add ``copy``, a 0-based index among duplicate rows.

    Duplicates are counted and then exploded in chunks, so a large group is spread across many tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunk_starts = sequence(
        lit(0), col("_copies") - 1, lit(COPIES_PER_TASK).cast("bigint")
    )
    chunks_df = counts_df.withColumn("_start", explode(chunk_starts)).hint("rebalance")
    copy_numbers = sequence(
        "_start", least(col("_start") + COPIES_PER_TASK, "_copies") - 1
    )
    return chunks_df.select(*df.columns, explode(copy_numbers).alias("copy"))


def with_split(
    df: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = 42,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``split``, assigning each row a name from ``weights`` by a hash of ``keys`` (default: all columns).

    No shuffle is needed. Duplicate rows get the same split, so a training row can't leak into the test set.
    """
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError(
            "Split weights must not be negative, and at least one must be positive"
        )
    uniform = deterministic_uniform(keys or df.columns, seed) * sum(weights.values())
    *other_splits, last_split = weights
    cases = [
        when(col("_draw") < end, name)
        for name, end in zip(other_splits, accumulate(weights.values()))
    ]
    return (
        df.withColumn("_draw", uniform)
        .withColumn("split", coalesce(*cases, lit(last_split)))
        .drop("_draw")
    )
