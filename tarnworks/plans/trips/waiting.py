"""Rider waiting times, with a data quality check for missing arrival times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, desc_nulls_last

from tarnworks.functions.times import Period, minutes_between
from tarnworks.jobs import job
from tarnworks.operators.quality import (
    REPORT,
    STOP,
    QualityError,
    enforce_checks,
    no_nulls,
)
from tarnworks.plans.trips.tables import read_trips, read_zones, with_pickup_zone
from tarnworks.sources.store import Run, Store
from tarnworks.sources.tables import create_summary_table

AUGUST_PERIOD = Period("2022-08-01T00:00:00-05:00", "2022-09-01T00:00:00-05:00")
DECEMBER_PERIOD = Period("2022-12-01T00:00:00-05:00", "2023-01-01T00:00:00-05:00")

WAITING_TIMES_TABLE = "trip_waiting_times"
WAIT_COLUMNS = [
    "pulocationid",
    "request_datetime",
    "on_scene_datetime",
    "pickup_datetime",
    "dropoff_datetime",
]


def waiting_minutes() -> Column:
    """Return the clock minutes from request to driver arrival. May be negative; null if either timestamp is null."""
    return minutes_between("request_datetime", "on_scene_datetime")


def stage_validated_waiting_times(
    run: Run, trips: DataFrame, on_fail: str
) -> DataFrame:
    """Check for null arrival times, then stage the per-trip waiting times table."""
    (check_result,) = enforce_checks(trips, [no_nulls("on_scene_datetime")], on_fail)
    run.report(missing_arrivals=check_result.violations)
    return run.replace(
        WAITING_TIMES_TABLE, trips.withColumn("waiting_time_minutes", waiting_minutes())
    )


@job
def trip_waiting_times(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = DECEMBER_PERIOD,
) -> DataFrame:
    """Write each trip's waiting time in minutes, with its pickup zone."""
    trips = _read_trips_with_zones(spark, source, period)
    return Store(spark, output).replace(
        WAITING_TIMES_TABLE, trips.withColumn("waiting_time_minutes", waiting_minutes())
    )


@job
def zone_avg_waiting_times(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = DECEMBER_PERIOD,
    on_fail: str = REPORT,
) -> DataFrame:
    """Validate arrival times, then write per-trip waiting times and per-zone averages, longest average first.

    With ``on_fail="stop"``, a missing arrival time raises before anything is written.
    """
    sort_order = [
        desc_nulls_last("avg_waiting_time"),
        asc_nulls_last("borough"),
        asc_nulls_last("zone"),
    ]
    with Store(spark, output).run() as run:
        waiting_times = stage_validated_waiting_times(
            run, _read_trips_with_zones(spark, source, period), on_fail
        )
        averages = waiting_times.groupBy("borough", "zone").agg(
            avg("waiting_time_minutes").alias("avg_waiting_time")
        )
        return run.replace(
            "zone_avg_waiting_times", averages.orderBy(sort_order)
        ).orderBy(sort_order)


@job
def waiting_times_quality_gate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    attempts: Sequence[tuple[Period, str]] = (
        (AUGUST_PERIOD, STOP),
        (DECEMBER_PERIOD, STOP),
        (DECEMBER_PERIOD, REPORT),
    ),
) -> DataFrame:
    """Attempt one overwrite per ``(period, on_fail)`` and return each outcome with the row count visible to readers."""
    store = Store(spark, output)
    trips = read_trips(spark, source, columns=WAIT_COLUMNS)
    outcomes = []
    for run_id, (period, on_fail) in enumerate(attempts, start=1):
        try:
            with store.run(run_id=run_id) as run:
                stage_validated_waiting_times(
                    run, trips.filter(period.contains("pickup_datetime")), on_fail
                )
            violations, written = run.metrics["missing_arrivals"], True
        except QualityError as error:
            violations, written = error.report[0].violations, False
        visible_rows = (
            store.read(WAITING_TIMES_TABLE).count()
            if store.exists(WAITING_TIMES_TABLE)
            else 0
        )
        outcomes.append((run_id, on_fail, violations, written, visible_rows))
    schema = "run_id bigint, on_fail string, violations bigint, written boolean, visible_rows bigint"
    return create_summary_table(spark, outcomes, schema)


def _read_trips_with_zones(
    spark: SparkSession, source: str, period: Period
) -> DataFrame:
    return with_pickup_zone(
        read_trips(spark, source, period, WAIT_COLUMNS), read_zones(spark, source)
    )
