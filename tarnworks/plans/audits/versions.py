"""Version history jobs for any published table: labels, time travel, audits, rollback and compaction.

A *ref* selects a published run by any of ``version``, ``run_id``, ``job_id`` and ``label``, for example
``{"label": "compliant"}``. An empty ref selects the latest run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tarnworks.jobs import job
from tarnworks.operators.changes import diff_versions
from tarnworks.sources.history import list_published_runs
from tarnworks.sources.store import Store
from tarnworks.sources.tables import union_with_labels


@job
def run_log(spark: SparkSession, output: str) -> DataFrame:
    """List all runs in a store, including failed ones, with their messages and reported metrics, newest first."""
    return Store(spark, output).log.table().orderBy(desc("seq"))


@job
def look_up_runs(
    spark: SparkSession, output: str, table: str, lookups: Mapping[str, Mapping]
) -> DataFrame:
    """List a table's published runs and their authors, newest first, for each named ``lookup``.

    A lookup may set ``author``, ``job_id`` and ``limit``, for example ``{"ann's": {"author": "ann", "limit": 5}}``.
    """
    store = Store(spark, output)
    runs_df = union_with_labels(
        {
            name: list_published_runs(store, table, **filters)
            for name, filters in lookups.items()
        },
        "lookup",
    )
    return runs_df.select("lookup", "rank", "run_id", "job_id", "author", "row_count")


@job
def query_published(
    spark: SparkSession,
    output: str,
    statement: str,
    as_of: Mapping[str, Any] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL on the published tables, referenced as ``{table}``, at the latest version or as of a ref."""
    store = Store(spark, output)
    return store.query(statement, store.resolve(**as_of or {}).version, parameters)


@job
def compare_versions(
    spark: SparkSession,
    output: str,
    table: str,
    keys: Sequence[str],
    old: int,
    new: int | None = None,
) -> DataFrame:
    """Return the rows added, removed or changed between two versions, matched on ``keys``.

    ``new`` defaults to the latest version.
    """
    store = Store(spark, output)
    return diff_versions(store.read(table, old), store.read(table, new), keys)


@job
def label_version(
    spark: SparkSession, output: str, label: str, version: int | None = None
) -> None:
    """Label a version, by default the latest, so that audits can refer to it later."""
    Store(spark, output).label(label, version)


@job
def roll_back(
    spark: SparkSession, output: str, table: str, label: str, message: str | None = None
) -> DataFrame:
    """Restore a table's labeled version as a new version with a commit message. All versions remain readable.

    Returns the restored table, with its new ``version`` and ``message`` from the run log.
    """
    store = Store(spark, output)
    store.restore(
        table, store.resolve(label=label).version, message or f"Revert to tag {label}"
    )
    current_run = store.resolve()
    return store.read(table).select(
        lit(current_run.version).cast("bigint").alias("version"),
        lit(current_run.message).alias("message"),
        "*",
    )


@job
def compact_table(spark: SparkSession, output: str, table: str) -> None:
    """Compact a table built from many small appends into a few large files. Pause its writer while this runs."""
    Store(spark, output).compact(table)
