"""Data quality reports on nulls, key uniqueness, declared types and sizes. Violations are reported, never raised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnworks.jobs import job
from tarnworks.operators.profiling import column_sizes
from tarnworks.operators.quality import (
    check_declared_schema,
    no_nulls,
    run_checks,
    unique,
)
from tarnworks.sources.inputs import scan
from tarnworks.sources.tables import union_with_labels

CANDIDATE_KEYS = {
    "taxi_zones": ["locationid", "zone"],
    "qa_questions": ["id"],
    "qa_answers": ["parentid"],
    "catalog_products": ["id"],
    "shop_events": ["user_session"],
}
AMOUNT_DECLARED_TYPES = {
    "tpep_pickup_datetime": "date",
    "Tip_amount": "number",
    "Tolls_amount": "integer",
    "Total_amount": "number",
    "Fare_amount": "number",
}
LARGE_TABLES = ("taxi_trips", "shop_events", "qa_answers", "report_files")


@job
def trip_null_expectations(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in each column of the trips table."""
    trips_df = scan(spark, source, "taxi_trips")
    return run_checks(trips_df, [no_nulls(column) for column in trips_df.columns])


@job
def key_uniqueness_checks(
    spark: SparkSession, source: str, keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Return the exact duplicate count for each candidate key, given as ``{table: columns}``."""
    reports = {
        table: run_checks(
            scan(spark, source, table), [unique(column) for column in columns]
        )
        for table, columns in keys.items()
    }
    return union_with_labels(reports, "table_name").select(
        "rule", "table_name", "column_name", "violations", "passed"
    )


@job
def declared_schema_check(
    spark: SparkSession,
    source: str,
    table: str = "trip_amounts",
    declarations: Mapping[str, str] = AMOUNT_DECLARED_TYPES,
) -> DataFrame:
    """Report which declared columns are missing from a table, and how many values don't match their declared type."""
    return check_declared_schema(scan(spark, source, table), declarations)


@job
def table_size_profile(
    spark: SparkSession, source: str, tables: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Report the row count and logical size of each column of each table."""
    return union_with_labels(
        {table: column_sizes(scan(spark, source, table)) for table in tables},
        "table_name",
    )
