"""Readers and SQL queries for the trips table and its zone lookup table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tarnworks.functions.times import Period, instant
from tarnworks.jobs import job
from tarnworks.operators.joins import enrich_left
from tarnworks.sources.inputs import query_source, scan

TRIPS, ZONES = "taxi_trips", "taxi_zones"

TRIP_SCHEMA = (
    "request_datetime timestamp, on_scene_datetime timestamp, pickup_datetime timestamp, "
    "dropoff_datetime timestamp, pulocationid bigint, dolocationid bigint, trip_miles double, trip_time bigint, "
    "base_passenger_fare double, tolls double, sales_tax double, tips double, file_month string"
)

# Columns that describe the ride itself, excluding pre-pickup timestamps and source file metadata.
RIDE_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "sales_tax",
    "tips",
]

EXPLORATION_PERIOD = Period("2022-10-01T00:00:00-05:00", "2022-11-01T00:00:00-05:00")
RIDES_IN_PERIOD = f"""
    SELECT {", ".join(RIDE_COLUMNS)}
    FROM taxi_trips
    WHERE pickup_datetime >= :start AND pickup_datetime < :end
"""


def read_trips(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the trips table, optionally filtered to pickups in ``period``."""
    return scan(
        spark,
        source,
        TRIPS,
        columns,
        period.contains("pickup_datetime") if period else None,
    )


def read_zones(spark: SparkSession, source: str) -> DataFrame:
    return scan(spark, source, ZONES, ["locationid", "borough", "zone"])


def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join the zone lookup to add ``borough`` and ``zone``. Both are null for unmatched pickup locations."""
    return enrich_left(trips, zones, "pulocationid", "locationid")


@job
def trip_sql_query(
    spark: SparkSession,
    source: str,
    statement: str = RIDES_IN_PERIOD,
    parameters: Mapping[str, Any] | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run a Spark SQL statement over ``taxi_trips`` and ``taxi_zones``. The default selects one month of rides.

    Unqualified table names resolve in the source's own namespace, or in ``namespace`` if the source is a folder.
    """
    if parameters is None:
        parameters = {
            "start": instant(EXPLORATION_PERIOD.start),
            "end": instant(EXPLORATION_PERIOD.end),
        }
    return query_source(
        spark, str(source), (TRIPS, ZONES), statement, parameters, namespace
    )
