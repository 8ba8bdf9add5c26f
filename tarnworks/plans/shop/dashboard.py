"""KPIs for the shop dashboard.

Daily and hourly totals are rolled up from the hourly brand metrics, so a session is counted once per brand and
hour in which it was active. Use :func:`approx_brand_sessions` for deduplicated counts. If ``output`` points to
the metrics published by the batch rebuild or streaming job, the totals are computed without scanning events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from tarnworks.functions.numbers import as_money, safe_ratio, round_to_cents
from tarnworks.functions.times import instant, utc_date
from tarnworks.jobs import job
from tarnworks.operators.changes import diff_versions, period_over_period
from tarnworks.plans.shop.events import clean_events
from tarnworks.plans.shop.metrics import (
    HOUR_BRAND_KEYS,
    is_purchase,
    is_view,
    read_hourly_metrics,
)
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store

HOURLY_CHANGE_COLUMNS = {
    "revenue_change": "revenue",
    "sessions_change": "total_sessions",
    "orders_change": "orders",
    "rate_change": "click_through_rate",
}

# Each HyperLogLog session sketch has at most 2 ** 14 registers (about 16 KB), for a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def aggregate_daily_totals(metrics: DataFrame) -> DataFrame:
    """Aggregate hourly brand metrics into daily revenue, orders, visitors and conversion rate (in percent)."""
    return metrics.groupBy(utc_date("event_hour").alias("date")).agg(
        _total_revenue().alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        F.sum("unique_sessions").alias("unique_visitors"),
        safe_ratio(
            F.sum("orders"), F.sum("unique_sessions"), scale=100, digits=2
        ).alias("conversion_rate"),
    )


def aggregate_hourly_totals(metrics: DataFrame) -> DataFrame:
    """Aggregate hourly brand metrics across all brands, including orders per unique session."""
    count_columns = (
        "views",
        "unique_sessions",
        "total_sessions",
        "orders",
        "purchased_products",
    )
    return metrics.groupBy("event_hour").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        _total_revenue().alias("revenue"),
        safe_ratio(F.sum("orders"), F.sum("unique_sessions")).alias(
            "click_through_rate"
        ),
    )


def with_hourly_changes(metrics: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_hourly_totals` and add percentage changes from the previous hour with events."""
    hourly_totals = aggregate_hourly_totals(metrics).filter(isnotnull("event_hour"))
    return period_over_period(hourly_totals, "event_hour", HOURLY_CHANGE_COLUMNS)


@job
def daily_kpis(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return daily revenue, orders, visitors and conversion rate, newest first."""
    return aggregate_daily_totals(read_hourly_metrics(spark, source, output)).orderBy(
        desc_nulls_last("date")
    )


@job
def hourly_kpis(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return hourly totals and click-through rate across all brands, newest first."""
    return aggregate_hourly_totals(read_hourly_metrics(spark, source, output)).orderBy(
        desc_nulls_last("event_hour")
    )


@job
def hourly_kpi_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return hour-over-hour percentage changes in revenue, sessions, orders and click-through rate."""
    return with_hourly_changes(read_hourly_metrics(spark, source, output)).select(
        "event_hour", *HOURLY_CHANGE_COLUMNS
    )


@job
def latest_hour_tiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the dashboard's four KPI tiles: each measure's value and percentage change for the latest hour."""
    hourly_totals = with_hourly_changes(read_hourly_metrics(spark, source, output))
    tiles = [
        struct(
            lit(measure).alias("measure"),
            col(measure).cast("double").alias("value"),
            col(change_column).alias("change"),
        )
        for change_column, measure in HOURLY_CHANGE_COLUMNS.items()
    ]
    return (
        hourly_totals.orderBy(desc("event_hour"))
        .limit(1)
        .select("event_hour", inline(array(*tiles)))
    )


@job
def brand_daily_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return each brand's daily purchases and revenue, with the revenue change from its previous day with sales."""
    daily_sales = (
        scan(
            spark, source, "shop_events", where=is_purchase() & isnotnull("event_time")
        )
        .groupBy("brand", utc_date("event_time").alias("date"))
        .agg(
            count("*").alias("purchased_products"),
            round_to_cents(F.sum(as_money(col("price")))).alias("revenue"),
        )
    )
    return period_over_period(
        daily_sales, "date", {"revenue_change": "revenue"}, by=["brand"]
    )


@job
def approx_brand_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and all-time distinct sessions per brand from stored daily HyperLogLog sketches.

    Sketches are mergeable, so longer periods can be computed without rescanning events.
    """
    events = scan(
        spark,
        source,
        "shop_events",
        where=isnotnull("event_time") & isnotnull("user_session"),
    )
    # Hash session IDs first, because the sketch would otherwise ignore empty strings.
    sketches = events.groupBy(
        "brand", utc_date("event_time").cast("string").alias("period")
    ).agg(
        count("*").alias("event_count"),
        hll_sketch_agg(xxhash64("user_session"), HLL_PRECISION_BITS).alias("sketch"),
    )
    daily = Store(spark, output).replace("brand_session_sketches", sketches)
    overall = daily.groupBy("brand", lit("all").alias("period")).agg(
        F.sum("event_count").alias("event_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        daily.unionByName(overall)
        .withColumn("approx_sessions", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


@job
def history_version_diff(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str = "2020-01-25T00:00:00Z",
) -> DataFrame:
    """Return the hourly counts inserted or updated by events that landed at or after ``since``.

    Writes two versions of the counts table, one as of ``since`` and one with all events, and diffs them.
    """
    store = Store(spark, output)
    raw_events = scan(spark, source, "shop_events")
    table = "hourly_event_counts"

    def publish_counts(events: DataFrame) -> int:
        counts = (
            clean_events(events)
            .groupBy(*HOUR_BRAND_KEYS)
            .agg(
                count_if(is_view()).alias("views"),
                count_if(is_purchase()).alias("purchases"),
            )
        )
        store.replace(table, counts)
        return store.resolve().version

    old_version = publish_counts(
        raw_events.filter(col("landed_at") < lit(instant(since)))
    )
    new_version = publish_counts(raw_events)
    return diff_versions(
        store.read(table, old_version), store.read(table, new_version), HOUR_BRAND_KEYS
    )


def _total_revenue() -> Column:
    return F.sum(as_money(col("revenue"))).cast("double")
