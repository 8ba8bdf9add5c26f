"""Versioned snapshots of the trips table, so that reports can be reproduced from their original input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tarnworks.jobs import job
from tarnworks.operators.quality import Check, enforce_checks
from tarnworks.plans.trips.tables import read_trips
from tarnworks.sources.history import publish_version, report_as_of
from tarnworks.sources.runlog import LogEntry
from tarnworks.sources.store import Store

SNAPSHOT_TABLE = "trip_snapshot"


@job
def snapshot_trips(
    spark: SparkSession,
    source: str,
    output: str,
    run_id: int,
    before_month: str | None = None,
    job_id: str | None = None,
    author: str | None = None,
    checks: Sequence[Check] = (),
) -> None:
    """Publish a snapshot of all trips, or of those with a ``file_month`` before ``before_month`` (``yyyy-MM``).

    Rows are tagged with the run ID and timestamp, and earlier snapshots remain readable. Raises if the staged rows
    fail any of the ``checks``; they are retained for inspection, and readers still see the previous snapshot.
    """
    trips = read_trips(spark, source)
    if before_month is not None:
        trips = trips.filter(col("file_month") < before_month)
    audits = [lambda staged_df: enforce_checks(staged_df, checks)]
    publish_version(
        Store(spark, output), SNAPSHOT_TABLE, trips, run_id, job_id, author, audits
    )


@job
def trip_totals_as_of(
    spark: SparkSession, output: str, refs: Mapping[str, Mapping]
) -> DataFrame:
    """Compute the snapshot's control totals at each named ref, such as ``{"audited": {"label": "compliant"}}``."""

    def compute_totals(trips: DataFrame, run: LogEntry) -> DataFrame:
        return trips.agg(
            # An empty snapshot has no run_id values, so fall back to the log entry.
            coalesce(F.max("run_id"), lit(run.run_id)).alias("run_id"),
            count("*").alias("row_count"),
            coalesce(F.sum("trip_time"), lit(0)).alias("total_trip_time"),
        )

    return report_as_of(
        Store(spark, output), SNAPSHOT_TABLE, refs, compute_totals, "reading"
    )


@job
def pickups_as_of(
    spark: SparkSession, output: str, refs: Mapping[str, Mapping]
) -> DataFrame:
    """Count the snapshot's trips per pickup location at each named ref, such as ``{"first": {"run_id": 1}}``."""

    def count_by_location(trips: DataFrame, run: LogEntry) -> DataFrame:
        return trips.groupBy("pulocationid", "run_id").agg(
            count("*").alias("number_of_trips")
        )

    return report_as_of(
        Store(spark, output), SNAPSHOT_TABLE, refs, count_by_location, "ref"
    )
