"""Maintain trip counts and average waiting times per zone as trip files arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tarnworks.jobs import job
from tarnworks.operators.upserts import KeyedTable
from tarnworks.plans.trips.tables import TRIP_SCHEMA, read_zones, with_pickup_zone
from tarnworks.plans.trips.waiting import waiting_minutes
from tarnworks.sources.store import Store
from tarnworks.streaming.runner import start_publishing_stream, read_landing_stream

ZONE_WAITING_TIMES_TABLE = "zone_waiting_times"
ZONE_KEYS = ["borough", "zone"]


@job
def follow_zone_waits(
    spark: SparkSession,
    source: str,
    landing: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert metrics for the zones affected by each batch of trips. ``source`` contains the zone lookup table."""
    trips = with_pickup_zone(
        read_landing_stream(spark, landing, TRIP_SCHEMA), read_zones(spark, source)
    )
    zone_metrics = trips.groupBy(*ZONE_KEYS).agg(
        count("*").alias("trip_count"),
        count_if(isnull("on_scene_datetime")).alias("missing_arrivals"),
        avg(waiting_minutes()).alias("avg_waiting_time"),
    )
    return start_publishing_stream(
        zone_metrics,
        Store(spark, output),
        "zone-waits",
        KeyedTable(ZONE_WAITING_TIMES_TABLE, ZONE_KEYS).upsert,
        every,
    )
