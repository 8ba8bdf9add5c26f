"""Tests for shuffle-free joins on bucketed tables."""

import pytest

from tarnworks.plans.forum.definitions import THREADS
from tarnworks.plans.forum.threads import bucket_forum, read_threads
from tarnworks.sources.buckets import HOT_KEY_COLUMN, write_bucketed_tables
from tarnworks.sources.namespace import Namespace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    settings,
    table,
)


def test_bucketed_forum_tables_join_without_shuffle(spark, source):
    namespace_name = Namespace(spark).name
    bucket_forum(spark, source, namespace_name, buckets=5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(read_threads(spark, f"catalog:{namespace_name}"))
        assert "Exchange" in final_plan(read_threads(spark, source))
    assert "Exchange" not in plan and (
        plan.count("SortMergeJoin"),
        plan.count("Bucketed: true"),
    ) == (2, 3)
    assert len(spark.table(f"{namespace_name}.qa_answers").inputFiles()) == 5


def test_hot_key_bypasses_bucketing_without_losing_threads(spark, rough_source):
    namespace_name = Namespace(spark).name
    bucket_forum(spark, rough_source, namespace_name)
    answers_df = spark.table(f"{namespace_name}.qa_answers")
    ((_, hot_key_row_count),) = (
        answers_df.filter(HOT_KEY_COLUMN).groupBy("parentid").count().collect()
    )
    assert hot_key_row_count > answers_df.count() / 4
    threads_df = read_threads(spark, f"catalog:{namespace_name}")
    assert_matches_sql(threads_df, THREADS, rough_source)
    assert final_plan(threads_df).count("Bucketed: false") >= 3


def test_bucketed_tables_are_replaced_atomically(spark):
    namespace = Namespace(spark)
    bucket_keys = {"a": "id", "b": "id"}
    initial_df = table(spark, [(1,), (None,)], "id bigint")
    write_bucketed_tables(namespace, {"a": initial_df, "b": initial_df}, bucket_keys)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_bucketed_tables(
            namespace,
            {"a": spark.range(9), "b": spark.range(9).selectExpr("id", "1 / id AS x")},
            bucket_keys,
        )
    assert_same_rows(namespace.table("a"), [(1, False), (None, True)])

    assert (
        write_bucketed_tables(
            namespace,
            {"a": spark.range(9), "b": namespace.table("b")},
            bucket_keys,
            buckets=3,
        )
        == 3
    )
    namespace.replace_tables({"a": namespace.table("a")})
    assert (
        namespace.table("a").groupBy("id").count().count(),
        namespace.table("b").count(),
    ) == (9, 2)
    with pytest.raises(ValueError, match="different types"):
        write_bucketed_tables(
            namespace, {"a": initial_df, "b": table(spark, [], "id int")}, bucket_keys
        )
