"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sha1, when, xxhash64

from tarnworks.plans.audits.health import trip_null_expectations
from tarnworks.plans.forum.threads import join_threads, question_primary_tag
from tarnworks.plans.products.catalogs import join_products, serialized_products
from tarnworks.plans.products.matching import top_paired_brands
from tarnworks.plans.reports.sentiment import report_sentiment_counts
from tarnworks.plans.reports.statements import net_income_changes
from tarnworks.plans.reports.texts import report_intake_summary, report_texts
from tarnworks.plans.shop.dashboard import brand_daily_changes, daily_kpis
from tarnworks.plans.shop.events import event_sample, events_with_latest_hour
from tarnworks.plans.shop.metrics import brand_order_metrics
from tarnworks.plans.tips.features import tip_training_dataset, trip_dataset_split
from tarnworks.plans.tips.model import tip_models_by_borough, tip_residuals
from tarnworks.plans.trips.pickups import busiest_pickup_zones, trips_zones_full_join
from tarnworks.plans.trips.tables import trip_sql_query
from tests.support import final_plan, settings

# Plan a few thousand rows like a large table: disable automatic broadcast joins and split skewed partitions.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def by_name(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (busiest_pickup_zones, "LessThan(pickup_datetime,", "trip_miles"),
        (trip_sql_query, "LessThan(pickup_datetime,", "request_datetime"),
        (tip_training_dataset, "GreaterThan(tips,0.0)", "request_datetime"),
        (events_with_latest_hour, "GreaterThanOrEqual(event_time,", "landed_at"),
        (brand_order_metrics, "EqualTo(event_type,purchase)", "user_id"),
        (top_paired_brands, "GreaterThan(price,0.0)", "title"),
        (question_primary_tag, "GreaterThan(creationdate,", "body"),
    ],
    ids=by_name,
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_source, job, pushed, unread
):
    plan = final_plan(job(spark, small_source))
    assert pushed in plan and f"{unread}:" not in plan


@pytest.mark.parametrize(
    "job",
    [daily_kpis, event_sample, events_with_latest_hour, tip_residuals],
    ids=by_name,
)
def test_relational_jobs_avoid_python_udfs_and_cross_joins(spark, small_source, job):
    plan = final_plan(job(spark, small_source))
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "CartesianProduct", "NestedLoop")
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
@pytest.mark.parametrize(
    "job",
    [report_texts, report_intake_summary, net_income_changes, report_sentiment_counts],
    ids=by_name,
)
def test_binary_report_content_is_never_shuffled(
    spark, small_source, monkeypatch, capsys, job, broadcast_bytes
):
    monkeypatch.setattr(
        "tarnworks.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        job(spark, small_source).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert "content#" in plan and not any(
        "content#" in columns for columns in shuffle_inputs
    )
    assert broadcast_bytes > 0 or any("text#" in columns for columns in shuffle_inputs)


def skewed_key():
    return when(col("id") % 3 == 0, 7).otherwise(col("id"))


def test_join_threads_splits_skewed_partitions(spark):
    posts = spark.range(30_000, numPartitions=8).withColumn(
        "body", sha1(col("id").cast("string"))
    )
    questions = posts.withColumn("title", lit("t"))
    tags = posts.select("id", lit("python").alias("tag"))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in final_plan(
            join_threads(questions, posts.withColumn("parentid", skewed_key()), tags)
        )


def test_join_products_splits_skewed_partitions(spark):
    ids = spark.range(60_000, numPartitions=8)
    products = ids.withColumn("side", explode(lit(["left", "right"])))
    pairs = ids.select(
        skewed_key().alias("left_id"),
        col("id").alias("right_id"),
        xxhash64("id").alias("batch"),
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in final_plan(
            join_products(pairs, products, []).groupBy("left_id").agg(F.max("batch"))
        )
