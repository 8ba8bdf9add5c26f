"""Pickup zone rankings for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, count, desc

from tarnworks.functions.times import Period
from tarnworks.jobs import job
from tarnworks.operators.joins import enrich_full
from tarnworks.operators.ordering import top_n_ranked
from tarnworks.operators.profiling import SizeMeter
from tarnworks.plans.trips.distances import STATISTICS_PERIOD
from tarnworks.plans.trips.tables import read_trips, read_zones, with_pickup_zone
from tarnworks.sources.store import Store

RANKING_PERIOD = Period("2023-01-01T00:00:00-05:00", "2023-02-02T00:00:00-05:00")
ZONE_KEYS = ["pulocationid", "borough", "zone"]


def count_pickups(trips_with_zones: DataFrame) -> DataFrame:
    """Count trips per pickup zone. Locations with a null borough or zone can't be charted and are dropped."""
    counts = trips_with_zones.groupBy(*ZONE_KEYS).agg(
        count("pickup_datetime").alias("number_of_trips")
    )
    return counts.dropna(subset=ZONE_KEYS)


def trip_count_ordering() -> list[Column]:
    return [desc("number_of_trips"), asc("pulocationid")]


@job
def top_pickup_locations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = RANKING_PERIOD,
) -> DataFrame:
    """Count trips per pickup zone in ``period`` and overwrite the ranking table, sorted by descending count."""
    size_meter = SizeMeter(_read_pickups_with_zones(spark, source, period))
    with Store(spark, output).run() as run:
        ranking = run.replace(
            "top_pickup_locations",
            count_pickups(size_meter.rows).orderBy(trip_count_ordering()),
        )
        run.report(**size_meter.reading())
    return ranking.orderBy(trip_count_ordering())


@job
def busiest_pickup_zones(
    spark: SparkSession, source: str, period: Period = RANKING_PERIOD, n: int = 50
) -> DataFrame:
    """Return the top ``n`` zones by pickup count in ``period``, with their rank."""
    return top_n_ranked(
        count_pickups(_read_pickups_with_zones(spark, source, period)),
        n,
        trip_count_ordering(),
    )


@job
def trips_zones_full_join(
    spark: SparkSession, source: str, period: Period = STATISTICS_PERIOD
) -> DataFrame:
    """Full outer join the trips in ``period`` with zone names. Each zone without pickups yields one row."""
    trips = read_trips(
        spark, source, period, ["pickup_datetime", "pulocationid", "trip_miles"]
    )
    return enrich_full(
        trips, read_zones(spark, source).drop("borough"), "pulocationid", "locationid"
    )


def _read_pickups_with_zones(
    spark: SparkSession, source: str, period: Period
) -> DataFrame:
    trips = read_trips(spark, source, period, ["pickup_datetime", "pulocationid"])
    return with_pickup_zone(trips, read_zones(spark, source))
