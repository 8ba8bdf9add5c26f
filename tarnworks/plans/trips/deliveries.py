"""Ingest trip files from a landing folder that has one subfolder per delivery."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr, when

from tarnworks.concurrency import map_concurrently
from tarnworks.jobs import job
from tarnworks.operators.quality import describe_failures, no_nulls, run_checks
from tarnworks.plans.trips.tables import TRIP_SCHEMA, TRIPS
from tarnworks.sources import filesystem
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.runlog import PUBLISHED
from tarnworks.sources.store import Run, Store, describe_error
from tarnworks.sources.tables import create_summary_table

logger = logging.getLogger(__name__)

DELIVERY_JOB_PREFIX = "delivery-"


def list_deliveries(spark: SparkSession, landing: str) -> dict[str, str]:
    """Return ``{name: path}`` sorted by name. The folders ``2023-04`` and ``month=2023-04`` are both named 2023-04."""
    folders = filesystem.list_subfolders(spark, landing)
    return dict(
        sorted(
            (unquote(folder.split("=", 1)[-1]), f"{landing}/{folder}")
            for folder in folders
        )
    )


def audit_and_publish(spark: SparkSession, runs_by_folder: Mapping[str, Run]) -> None:
    """Stage each folder's trips in its run, and publish them only if ``on_scene_datetime`` has no nulls.

    Deliveries are staged concurrently, but are published or logged as failed in input order.
    """

    def stage_and_audit(folder: str) -> str:
        run = runs_by_folder[folder]
        try:
            staged_trips = run.append(
                TRIPS, spark.read.schema(TRIP_SCHEMA).parquet(folder)
            )
        except (Py4JJavaError, PySparkException) as error:
            # Unreadable files fail only their own delivery. Any other error, such as a lost cluster, fails the job.
            if "FAILED_READ_FILE" not in str(error):
                raise
            return describe_error(error)
        check_results = run_checks(
            staged_trips, [no_nulls("on_scene_datetime")]
        ).collect()
        run.report(
            staged_rows=run.rows_written(TRIPS),
            violations=sum(result.violations for result in check_results),
        )
        return describe_failures(check_results)

    for failure_reason, run in zip(
        map_concurrently(spark, stage_and_audit, runs_by_folder),
        runs_by_folder.values(),
    ):
        run.conclude(failure_reason)


@job
def publish_deliveries(
    spark: SparkSession, landing: str, output: str, retry_failed: bool = False
) -> DataFrame:
    """Stage each new delivery, audit it, and append it to the trips table only if it passes.

    Each delivery is published atomically. A failed or unreadable delivery stays staged for inspection and does not
    block the others. Reruns skip deliveries already in the run log; set ``retry_failed`` to reprocess failed ones
    after their files have been fixed. Returns the report from :func:`build_delivery_report`.
    """
    store = Store(spark, output)
    pending_jobs = [
        (DELIVERY_JOB_PREFIX + name, folder)
        for name, folder in list_deliveries(spark, landing).items()
    ]
    if store.log.summary().seq:
        processed_jobs = store.log.table().filter(
            (col("status") == PUBLISHED) | lit(not retry_failed)
        )
        pending_jobs = (
            create_summary_table(spark, pending_jobs, "job_id string, folder string")
            .join(processed_jobs, "job_id", "left_anti")
            .collect()
        )
    audit_and_publish(
        spark, {folder: store.run(job_id) for job_id, folder in sorted(pending_jobs)}
    )
    return build_delivery_report(store)


def build_delivery_report(store: Store) -> DataFrame:
    """Report staged rows, violations, status and cumulative published rows for each delivery's latest attempt."""
    staged_rows, violations = (
        col("metrics")[name].cast("bigint") for name in ("staged_rows", "violations")
    )
    published_rows = when(col("status") == PUBLISHED, staged_rows).otherwise(0)
    return (
        store.log.table()
        .filter(col("job_id").startswith(DELIVERY_JOB_PREFIX))
        .withColumn("visible_rows", F.sum(published_rows).over(Window.orderBy("seq")))
        .withColumn("latest", F.max("seq").over(Window.partitionBy("job_id")))
        .filter(col("seq") == col("latest"))
        .select(
            substr("job_id", lit(len(DELIVERY_JOB_PREFIX) + 1)).alias("file_month"),
            staged_rows.alias("staged_rows"),
            violations.alias("violations"),
            "status",
            "visible_rows",
        )
    )


@job
def import_deliveries(
    spark: SparkSession,
    landing: str,
    namespace: str | None = None,
    output: str | None = None,
    table: str = TRIPS,
) -> DataFrame:
    """Rebuild a catalog table from all deliveries, rejecting any whose schema differs from the first delivery's.

    Returns each folder's status, with the imported row count and total trip time in seconds as control totals.
    """
    target_namespace = Namespace(spark, namespace, output)
    glob_patterns = {
        name: f"{path}/*.parquet"
        for name, path in list_deliveries(spark, landing).items()
    }
    if not glob_patterns:
        raise FileNotFoundError(f"There is no delivery in {landing}")
    target_namespace.create_table_like(table, next(iter(glob_patterns.values())))
    import_results = target_namespace.import_files(
        table, list(glob_patterns.values()), trip_time=F.sum("trip_time")
    )
    summary_rows = []
    for name, result in zip(glob_patterns, import_results):
        if result.error is None:
            summary_rows.append(
                (
                    name,
                    "imported",
                    result.totals["rows"],
                    result.totals["trip_time"] or 0,
                )
            )
        else:
            logger.warning("Refused %s: %s", glob_patterns[name], result.error)
            summary_rows.append((name, "refused", 0, 0))
    return create_summary_table(
        spark,
        summary_rows,
        "folder string, status string, rows_added bigint, trip_time_added bigint",
    )
