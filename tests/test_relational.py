"""Tests for join, ordering, sampling, change, profiling and table function operators against Python reference results."""

import random
import statistics
from collections import Counter
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from tarnworks.operators.changes import diff_versions, period_over_period
from tarnworks.operators.joins import (
    MAX_BROADCAST_KEYS,
    enrich_full,
    keyed_join,
    filter_to_batch_keys,
    materialize_for_join,
)
from tarnworks.operators.ordering import exact_median, with_row_numbers
from tarnworks.operators.profiling import SizeMeter, column_sizes
from tarnworks.operators.sampling import (
    balanced_sample,
    sample_rows,
    with_copy_numbers,
    with_split,
)
from tarnworks.operators.table_functions import apply_to_batches, apply_to_groups
from tests.support import assert_same_rows, final_plan, collect_rows, settings, table

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_keyed_join_null_safe_matching_is_opt_in(spark):
    left = table(spark, [(1, "a"), (None, "b"), (0, "c")], "key int, l string")
    right = table(spark, [(1, "x"), (None, "y")], "key int, r string")
    assert_same_rows(
        keyed_join(left, right, ["key"], "left"),
        [(1, "a", "x"), (None, "b", None), (0, "c", None)],
    )
    assert_same_rows(
        keyed_join(left, right, ["key"], nulls_match=True),
        [(1, "a", "x"), (None, "b", "y")],
    )
    assert_same_rows(
        keyed_join(left, right, ["key"], "left_anti"), [(None, "b"), (0, "c")]
    )


def test_enrich_full_matches_full_outer_join(spark):
    facts = table(
        spark, [(1, "a"), (1, "a"), (9, "b"), (None, "c")], "place int, fact string"
    )
    lookup = table(spark, [(1, "x"), (2, "y"), (3, None)], "id int, name string")
    expected = facts.join(lookup.withColumnRenamed("id", "place"), "place", "full")
    assert_same_rows(enrich_full(facts, lookup, "place", "id"), expected)


@pytest.mark.parametrize(
    "batch_rows, join",
    [(2, "BroadcastHashJoin"), (MAX_BROADCAST_KEYS + 1, "SortMergeJoin")],
)
def test_filter_to_batch_keys_broadcasts_only_small_batches(spark, batch_rows, join):
    history = table(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = filter_to_batch_keys(
            history, table(spark, [("a",), (None,)], "key string"), ["key"], batch_rows
        )
        assert join in final_plan(filtered_df)
        assert_same_rows(filtered_df, [("a", 1), ("a", 2), (None, 4)])


@pytest.mark.parametrize(
    "limit, join", [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_materialize_for_join_broadcasts_only_within_size_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr("tarnworks.operators.joins.MAX_BROADCAST_BYTES", limit)
    assert join in final_plan(
        spark.range(9).join(materialize_for_join(spark.range(5)), "id")
    )


def test_row_numbers_follow_sort_order_without_partition_skew(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(50)]), rng.random()) for _ in range(2000)] + [
        (7, 0.5)
    ] * 4000
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_row_numbers(
            table(spark, rows, "a int, b double", 16), [asc_nulls_last("a"), desc("b")]
        )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[1]))
    assert collect_rows(numbered_df) == [
        (position, *row) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_exact_median_handles_groups_spanning_partitions(spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.random() for _ in range(3000)],
        "odd": [rng.random() for _ in range(1001)],
        "copies": [1.0] * 500 + [3.0] * 500,
        "single": [4.0],
        None: [0.0, 2.0, 2.0, 9.0],
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    with settings(spark, NO_COALESCE_SETTINGS):
        medians = exact_median(
            table(spark, rows, "key string, value double", 5), ["key"], "value"
        )
        assert_same_rows(
            medians,
            [(key, statistics.median(values)) for key, values in groups.items()],
        )


@pytest.mark.parametrize("n", [0, 1, 300, 3000, 2_000_000])
def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, n):
    rows = [(i % 1500, None if i % 7 == 0 else "x") for i in range(2000)] + [
        (-1, "copy")
    ] * 1000
    sample_counts = Counter(
        collect_rows(sample_rows(table(spark, rows, "a int, b string"), n))
    )
    assert sample_counts.total() == min(n, 3000) and not sample_counts - Counter(rows)
    assert abs(sample_counts[(-1, "copy")] - min(n, 3000) / 3) <= 1
    assert (
        Counter(
            collect_rows(sample_rows(table(spark, rows[::-1], "a int, b string", 7), n))
        )
        == sample_counts
    )


def test_duplicate_rows_are_sampled_uniformly(spark):
    df = table(spark, [("a",), ("a",), ("a",), ("b",)], "name string")
    sample_counts = Counter(sample_rows(df, 1, seed).first().name for seed in range(40))
    assert 4 <= sample_counts["b"] <= 16


def test_consecutive_sample_ranges_wrap_around_and_cover_each_row_once(
    spark, monkeypatch
):
    monkeypatch.setattr("tarnworks.operators.sampling.CENSUS_BUCKETS", 8)
    monkeypatch.setattr("tarnworks.operators.sampling.STRETCH_PER_DRAW", 1)
    monkeypatch.setattr("tarnworks.operators.sampling.SHORTEST_STRETCH", 0)
    rows = [(number,) for number in range(2000)] + [
        (-number,) for number in range(1, 21)
    ] * 200
    sample_counts = Counter()
    for start in range(700, len(rows), 1500):
        stub_rng = SimpleNamespace(randrange=lambda stop, start=start: start % stop)
        monkeypatch.setattr(
            "tarnworks.operators.sampling.Random",
            lambda seed, stub_rng=stub_rng: stub_rng,
        )
        sample_counts.update(
            collect_rows(sample_rows(table(spark, rows, "a int"), 1500))
        )
    assert sample_counts == Counter(rows)


def test_sampling_large_table_sorts_only_small_candidate_pool(spark):
    sample_df = sample_rows(spark.range(2_000_000), 500)
    assert spark.read.parquet(*sample_df.inputFiles()).count() < 7000
    decile_counts = Counter(number // 200_000 for (number,) in collect_rows(sample_df))
    assert decile_counts.total() == 500 and all(
        25 < count < 75 for count in decile_counts.values()
    )


def test_with_copy_numbers_indexes_duplicates_from_zero(spark):
    df = spark.range(250_002).select(when(col("id") < 2, col("id")).alias("value"))
    stats_df = (
        with_copy_numbers(df)
        .groupBy("value")
        .agg(F.count("*"), count_distinct("copy"), F.max("copy"))
    )
    assert_same_rows(
        stats_df, [(None, 250_000, 250_000, 249_999), (0, 1, 1, 0), (1, 1, 1, 0)]
    )


def test_balanced_sample_is_capped_at_class_size(spark):
    rows = (
        [(i, 1) for i in range(3)]
        + [(i % 5, 0) for i in range(10)]
        + [(1, None), (1, 2)]
    )
    sample = collect_rows(
        balanced_sample(table(spark, rows, "id int, label int"), "label", (1, 0), 5)
    )
    assert Counter(label for _, label in sample) == {1: 3, 0: 5} and not Counter(
        sample
    ) - Counter(rows)
    assert_same_rows(
        balanced_sample(
            table(spark, rows[::-1], "id int, label int", 4), "label", (1, 0), 5
        ),
        sample,
    )


def test_split_matches_weights_and_is_deterministic_per_seed(spark):
    split_by_id = dict(collect_rows(with_split(spark.range(20_000))))
    split_counts = Counter(split_by_id.values())
    weights = {"train": 0.8, "validation": 0.1, "test": 0.1}
    assert {
        name: count / 20_000 for name, count in split_counts.items()
    } == pytest.approx(weights, abs=0.01)
    assert (
        dict(collect_rows(with_split(spark.range(20_000).repartition(3))))
        == split_by_id
    )
    assert dict(collect_rows(with_split(spark.range(20_000), seed=1))) != split_by_id
    assert "Exchange" not in final_plan(with_split(spark.range(10)))


def test_period_over_period_compares_to_previous_available_row(spark):
    totals = table(
        spark,
        [(1, 0.0), (2, 100.0), (5, 150.0), (6, None), (7, 3.0)],
        "hour int, revenue double",
    )
    changes = period_over_period(totals, "hour", {"change": "revenue"})
    assert [row.change for row in changes.collect()] == [None, None, 50.0, None, None]


def test_diff_finds_added_removed_and_changed_rows(spark):
    old = table(
        spark,
        [("same", 1), (None, 1), ("gone", 2), ("blank", None)],
        "key string, n int",
    )
    new = table(
        spark,
        [("same", 1), (None, 5), ("fresh", None), ("blank", None)],
        "key string, n int",
    )
    expected = [
        (None, "changed", 1, 5),
        ("gone", "removed", 2, None),
        ("fresh", "added", None, None),
    ]
    assert_same_rows(diff_versions(old, new, ["key"]), expected)


def test_column_sizes_handles_nested_and_null_values(spark):
    schema = "a string, b double, c array<string>, d map<string, int>, e struct<f: binary>, g int"
    df = table(
        spark,
        [("é😀", float("nan"), ["ab", None], {"k": 1}, {"f": b"xyz"}, None), {}],
        schema,
    )
    assert collect_rows(column_sizes(df)) == [
        (name, 2, size) for name, size in zip("abcdeg", (6, 8, 2, 9, 3, 0))
    ]


@pytest.mark.parametrize("kept", ["id >= 0", "id < 0"])
def test_size_meter_reports_metrics_even_for_empty_result(spark, kept):
    meter = SizeMeter(spark.range(10))
    meter.rows.where(kept).groupBy(col("id") % 2).count().orderBy("count").collect()
    assert meter.reading() == {"row_count": 10, "logical_bytes": 80}


@pytest.mark.parametrize("as_result", [list, pd.DataFrame])
def test_apply_to_groups_calls_function_once_per_complete_group(spark, as_result):
    df = table(
        spark, [("a", 1), ("a", 2), (None, 3), ("skip", 4)], "key string, value int", 3
    )

    def summarize(group):
        key = group["key"][0].as_py()
        return as_result(
            []
            if key == "skip"
            else [{"total": sum(group["value"].to_pylist()), "key": key}]
        )

    assert_same_rows(
        apply_to_groups(df, ["key"], summarize, "key string, total bigint"),
        [("a", 3), (None, 3)],
    )


def test_apply_to_groups_processes_multi_batch_group_once(spark):
    def count_batched_rows(batches):
        sizes = [len(batch) for batch in batches]
        yield [{"total": sum(sizes), "largest": max(sizes)}]

    def count_group_rows(group):
        return [{"total": len(group), "largest": len(group)}]

    df = spark.range(25_000).withColumn("key", lit(1))
    schema = "total bigint, largest bigint"
    assert collect_rows(apply_to_groups(df, ["key"], count_group_rows, schema)) == [
        (25_000, 25_000)
    ]
    assert collect_rows(apply_to_groups(df, ["key"], count_batched_rows, schema)) == [
        (25_000, 10_000)
    ]


def test_apply_to_batches_propagates_function_errors(spark):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        apply_to_batches(spark.range(10), lambda batch: 1 / 0, "id bigint").collect()
