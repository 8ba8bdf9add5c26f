"""Jobs that build the three shop dashboard tables.

A *visit* is one session's activity on one brand within one hour. It counts as an *order* if the session made a
purchase from any brand in that hour. Every step pre-aggregates before the shuffle, and the first grouping key
includes the session, so neither a dominant brand nor a crawler session causes task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnotnull,
    when,
)

from tarnworks.concurrency import run_concurrently
from tarnworks.functions.numbers import as_money, safe_ratio, round_to_cents
from tarnworks.jobs import job
from tarnworks.operators.joins import keyed_join
from tarnworks.plans.shop.events import (
    DATE_COLUMN,
    EVENTS_TABLE,
    read_events,
    with_event_date,
)
from tarnworks.sources.store import Run, Store, rebalance_for_write

PURCHASE_SESSIONS_TABLE = "purchase_sessions"
BRAND_METRICS_TABLE = "brand_order_metrics"
HOURLY_METRICS_TABLE = "hourly_brand_metrics"

HOUR_BRAND_KEYS = ["event_hour", "brand"]
HOUR_SESSION_KEYS = ["event_hour", "user_session"]
MEASURES = [
    "views",
    "unique_sessions",
    "total_sessions",
    "orders",
    "purchased_products",
    "revenue",
]


def is_purchase() -> Column:
    return col("event_type") == "purchase"


def is_view() -> Column:
    return col("event_type") == "view"


def count_purchases(events: DataFrame) -> DataFrame:
    """Count purchases per ``purchase_session`` and hour as ``session_count``."""
    purchases = events.filter(is_purchase()).withColumnRenamed(
        "user_session", "purchase_session"
    )
    return purchases.groupBy("purchase_session", "event_hour").agg(
        count("*").alias("session_count")
    )


def brand_totals(events: DataFrame) -> DataFrame:
    """Aggregate purchases by brand into ``products``, distinct ``sessions`` and exact revenue (``takings``)."""
    return (
        events.filter(is_purchase())
        .groupBy("brand")
        .agg(
            count("product_id").alias("products"),
            count_distinct("user_session").alias("sessions"),
            F.sum(as_money(col("price"))).alias("takings"),
        )
    )


def rank_brands(totals: DataFrame) -> DataFrame:
    """Derive products per session and revenue rounded to cents from :func:`brand_totals`, highest revenue first."""
    return totals.select(
        "brand",
        safe_ratio(col("products"), col("sessions")).alias("products_per_user_session"),
        round_to_cents(col("takings")).alias("revenue"),
    ).orderBy(desc_nulls_last("revenue"), asc_nulls_last("brand"))


def summarize_visits(events: DataFrame) -> DataFrame:
    """Aggregate the additive measures to one row per hour, brand and session."""
    return events.groupBy(*HOUR_BRAND_KEYS, "user_session").agg(
        count_if(is_view()).alias("views"),
        count("user_session").alias("total_sessions"),
        count_if(is_purchase()).alias("purchased_products"),
        F.sum(when(is_purchase(), col("price")).otherwise(0.0)).alias("revenue"),
    )


def compute_visit_measures(
    visits: DataFrame, counts_as_visit: Column, counts_as_order: Column
) -> DataFrame:
    """Compute each :func:`summarize_visits` row's contribution to the ``MEASURES`` for its hour and brand."""
    indicators = {
        "unique_sessions": counts_as_visit.cast("bigint"),
        "orders": counts_as_order.cast("bigint"),
    }
    return visits.withColumns(indicators).select(*HOUR_BRAND_KEYS, *MEASURES)


def hourly_brand_metrics(
    events: DataFrame, purchase_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate views, visits, orders, purchases and revenue by hour and brand.

    Pass ``purchase_counts`` to reuse a stored result of :func:`count_purchases`.
    """
    purchase_counts = (
        count_purchases(events) if purchase_counts is None else purchase_counts
    )
    purchasing_sessions = purchase_counts.withColumnRenamed(
        "purchase_session", "user_session"
    )
    visits = keyed_join(
        summarize_visits(events), purchasing_sessions, HOUR_SESSION_KEYS, "left"
    )
    measures = compute_visit_measures(
        visits, isnotnull("user_session"), isnotnull("session_count")
    )
    return measures.groupBy(*HOUR_BRAND_KEYS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def stage_hourly_tables(run: Run, events: DataFrame) -> DataFrame:
    """Stage the purchase session and hourly brand metrics tables for all ``events``, and return the metrics."""

    def stage_partitioned(table: str, df: DataFrame) -> DataFrame:
        sorted_df = rebalance_for_write(
            with_event_date(df), DATE_COLUMN
        ).sortWithinPartitions(DATE_COLUMN, "event_hour")
        return run.replace(table, sorted_df, partition_by=DATE_COLUMN).drop(DATE_COLUMN)

    purchase_counts = stage_partitioned(
        PURCHASE_SESSIONS_TABLE, count_purchases(events)
    )
    return stage_partitioned(
        HOURLY_METRICS_TABLE, hourly_brand_metrics(events, purchase_counts)
    )


@job
def shop_metrics_rebuild(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the three dashboard tables from all events and publish them atomically. On error, none are changed.

    Reads the cleaned event table in ``output`` if it exists, and otherwise the raw history in ``source``.
    """
    store = Store(spark, output)
    events = store.read_or_compute(EVENTS_TABLE, lambda: read_events(spark, source))
    with store.run() as run:
        hourly_metrics, _ = run_concurrently(
            spark,
            lambda: stage_hourly_tables(run, events),
            lambda: run.replace(BRAND_METRICS_TABLE, rank_brands(brand_totals(events))),
        )
    return hourly_metrics


def read_hourly_metrics(
    spark: SparkSession, source: str, output: str | None
) -> DataFrame:
    """Read the hourly brand metrics from ``output``, or compute them from the raw events in ``source`` if missing."""
    store = Store(spark, output)
    return store.read_or_compute(
        HOURLY_METRICS_TABLE, lambda: hourly_brand_metrics(read_events(spark, source))
    )


@job
def purchase_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Count purchases per session and hour, earliest hour first."""
    counts = count_purchases(read_events(spark, source))
    # Including the session in the sort key lets Spark split a skewed hour across several range partitions.
    return counts.orderBy(
        asc_nulls_last("event_hour"), asc_nulls_last("purchase_session")
    )


@job
def brand_order_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return each brand's all-time revenue and products per purchasing session, highest revenue first."""
    return rank_brands(brand_totals(read_events(spark, source)))
