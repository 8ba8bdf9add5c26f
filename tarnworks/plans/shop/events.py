"""Jobs that build the cleaned event table and export event extracts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tarnworks.functions.times import Period, instant, shift_days, utc_date, utc_hour
from tarnworks.jobs import job
from tarnworks.operators.ordering import with_row_numbers
from tarnworks.operators.sampling import sample_rows
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store

EVENT_SCHEMA = (
    "event_time timestamp, event_type string, product_id bigint, brand string, price double, user_id bigint, "
    "user_session string, landed_at timestamp"
)
EVENT_DETAIL_COLUMNS = [
    "event_type",
    "product_id",
    "brand",
    "price",
    "user_id",
    "user_session",
]

EVENTS_TABLE = "events"
DATE_COLUMN = "event_date"

REPLAY_PERIOD = Period("2020-01-19T00:00:00Z", "2020-01-21T00:00:00Z", include_end=True)


def clean_events(raw_events: DataFrame) -> DataFrame:
    """Select the columns the metrics need and truncate timestamps to the hour. No rows are filtered or deduplicated."""
    return raw_events.select(
        utc_hour("event_time").alias("event_hour"), *EVENT_DETAIL_COLUMNS
    )


def read_events(spark: SparkSession, source: str) -> DataFrame:
    return clean_events(scan(spark, source, "shop_events"))


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the date partition column used by the stored shop tables."""
    return df.withColumn(DATE_COLUMN, utc_date("event_hour"))


@job
def shop_initial_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the cleaned event table from the raw history if it doesn't exist, and return the stored table.

    Raises if the table is still missing after the load.
    """
    store = Store(spark, output)
    if not store.exists(EVENTS_TABLE):
        store.replace(
            EVENTS_TABLE,
            with_event_date(read_events(spark, source)),
            partition_by=DATE_COLUMN,
        )
    return store.read(EVENTS_TABLE).drop(DATE_COLUMN)


@job
def events_with_latest_hour(
    spark: SparkSession, source: str, hours: Period = REPLAY_PERIOD, days: int = 1
) -> DataFrame:
    """Return the events in ``hours`` with the full table's latest hour, both unchanged and shifted by ``days``.

    These columns allow historical traffic to be replayed as if it arrived after all stored events.
    """
    raw_events = scan(spark, source, "shop_events")
    # A filter on the derived hour can't be pushed down to the scan, but this slightly wider one on event_time can.
    pushdown_filter = Period(
        hours.start, instant(hours.end) + timedelta(hours=1)
    ).contains("event_time")
    return (
        clean_events(raw_events.filter(pushdown_filter))
        .filter(hours.contains("event_hour"))
        .withColumn("max_hour", raw_events.agg(utc_hour(F.max("event_time"))).scalar())
        .withColumn("shifted_hour", shift_days("max_hour", days))
    )


@job
def event_sample(
    spark: SparkSession, source: str, n: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of exactly ``n`` raw events, or all events if there are fewer."""
    return sample_rows(scan(spark, source, "shop_events"), n, seed)


@job
def events_sorted_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all events with row numbers, sorted by hour and descending price. File name order preserves the sort."""
    tiebreakers = [
        asc_nulls_last(name)
        for name in ("user_session", "event_type", "product_id", "brand", "user_id")
    ]
    sort_order = [asc_nulls_last("event_hour"), desc_nulls_last("price"), *tiebreakers]
    return Store(spark, output).replace(
        "sorted_events", with_row_numbers(read_events(spark, source), sort_order)
    )
