"""Trip distance jobs. Distances are heavily skewed, so they are analyzed on a log10 scale."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, log10, percentile_approx

from tarnworks.functions.times import Period, instant
from tarnworks.jobs import job
from tarnworks.operators.ordering import exact_median
from tarnworks.operators.profiling import SizeMeter
from tarnworks.operators.table_functions import (
    TableFunction,
    apply_to_batches,
    apply_to_groups,
)
from tarnworks.plans.trips.tables import (
    RIDE_COLUMNS,
    read_trips,
    read_zones,
    with_pickup_zone,
)
from tarnworks.sources.store import Store

HOLIDAY_PERIOD = Period("2022-12-15T00:00:00-05:00", "2023-01-01T00:00:00-05:00")
STATISTICS_PERIOD = Period("2022-01-01T00:00:00-05:00", "2023-01-01T00:00:00-05:00")

# Trips before EARLIEST_PICKUP, or of MAX_MILES or more, are treated as recording errors.
EARLIEST_PICKUP = "2022-01-01T00:00:00Z"
MAX_MILES = 200.0

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

ZONE_MONTH_KEYS = ["pulocationid", "file_month"]
DISTANCE_COLUMNS = (*ZONE_MONTH_KEYS, "pickup_datetime", "trip_miles")
LOG_MILES_SCHEMA = "pulocationid bigint, file_month string, pickup_datetime timestamp, log_trip_miles double"


def with_log_miles(trips: DataFrame) -> DataFrame:
    """Filter to trips with a valid distance and add ``log_trip_miles``."""
    is_valid_distance = (col("trip_miles") > 0) & (col("trip_miles") < MAX_MILES)
    return trips.filter(is_valid_distance).withColumn(
        "log_trip_miles", log10("trip_miles")
    )


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a valid pickup time and distance and add ``log_trip_miles``."""
    return with_log_miles(
        trips.filter(col("pickup_datetime") >= lit(instant(EARLIEST_PICKUP)))
    )


@job
def normalized_taxi_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = HOLIDAY_PERIOD,
) -> DataFrame:
    """Write the valid trips in ``period`` with their pickup zone and log distance."""
    size_meter = SizeMeter(
        with_pickup_zone(
            read_trips(spark, source, period, RIDE_COLUMNS), read_zones(spark, source)
        )
    )
    with Store(spark, output).run() as run:
        normalized_df = run.replace(
            "normalized_taxi_trips", normalize_trips(size_meter.rows)
        )
        run.report(**size_meter.reading())
    return normalized_df


@job
def zone_median_log_miles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = STATISTICS_PERIOD,
) -> DataFrame:
    """Write the exact median log distance per zone name for ``period``."""
    trips = with_pickup_zone(
        normalize_trips(read_trips(spark, source, period)), read_zones(spark, source)
    )
    return Store(spark, output).replace(
        "zone_statistics", exact_median(trips, ["zone"], "log_trip_miles")
    )


@job
def approx_zone_log_mile_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 log distance per zone over all trips, using bounded-size quantile sketches."""
    trips = with_pickup_zone(
        with_log_miles(read_trips(spark, source)), read_zones(spark, source)
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "log_trip_miles", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return trips.groupBy("zone").agg(
        count("*").alias("trip_count"),
        *(estimates[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
    )


def log_miles(trips: pa.Table) -> pa.Table:
    """Row-wise table function: filter to valid distances and replace ``trip_miles`` with ``log_trip_miles``."""
    valid = trips.filter(
        pc.and_(
            pc.greater(trips["trip_miles"], 0.0),
            pc.less(trips["trip_miles"], MAX_MILES),
        )
    )
    return valid.append_column(
        "log_trip_miles", pc.log10(valid["trip_miles"])
    ).drop_columns("trip_miles")


def log_miles_and_median(group: pa.Table) -> pa.Table:
    """Grouped table function: apply :func:`log_miles` and add the median of the whole group to each row."""
    valid = log_miles(group)
    median = pc.quantile(valid["log_trip_miles"], 0.5, interpolation="midpoint")[0]
    return valid.append_column("group_median", pa.repeat(median, valid.num_rows))


@job
def zone_table_function(
    spark: SparkSession,
    source: str,
    function: TableFunction = log_miles_and_median,
    schema: str = f"{LOG_MILES_SCHEMA}, group_median double",
    columns: Sequence[str] = DISTANCE_COLUMNS,
) -> DataFrame:
    """Apply a table function to trips grouped by pickup zone and month. The default adds the median log distance.

    ``function`` receives the ``columns`` of one whole group and returns rows matching ``schema``. A generator
    function receives the group as a stream of tables, which supports groups that don't fit in memory.
    """
    return apply_to_groups(
        read_trips(spark, source, columns=columns), ZONE_MONTH_KEYS, function, schema
    )


@job
def trip_batch_function(
    spark: SparkSession,
    source: str,
    function: TableFunction = log_miles,
    schema: str = LOG_MILES_SCHEMA,
    columns: Sequence[str] = DISTANCE_COLUMNS,
) -> DataFrame:
    """Apply a table function to ungrouped batches of trips. The default adds the log distance."""
    return apply_to_batches(
        read_trips(spark, source, columns=columns), function, schema
    )
