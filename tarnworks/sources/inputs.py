"""Resolve and scan job input tables.

A job's ``source`` is either:

* a directory, where each table is stored as ``NAME.parquet`` or was published by an upstream job;
* ``catalog:NAMESPACE``, for tables and views of any format in any catalog available to the session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampType

from tarnworks.functions.times import assume_utc
from tarnworks.sources import filesystem
from tarnworks.sources.namespace import Namespace, query_in_namespace
from tarnworks.sources.store import Store

CATALOG_PREFIX = "catalog:"


def open_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a full table from ``source``. Timezone-naive timestamps, as written by pandas, are interpreted as UTC."""
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
        return df.withColumns(
            {
                name: assume_utc(col(f"`{name}`"))
                for name in _get_timestamp_ntz_columns(df)
            }
        )
    path = f"{source}/{table}.parquet"
    if filesystem.exists(spark, path):
        return _read_parquet(spark, path)
    store = Store(spark, source)
    if not store.exists(table):
        raise FileNotFoundError(
            f"{source} has neither {table}.parquet nor a published table {table}"
        )
    return store.read(table)


def scan(
    spark: SparkSession,
    source: str,
    table: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read a table from ``source`` with predicate pushdown and column pruning.

    ``where`` may reference columns that aren't selected. If it is a SQL string, it may contain ``:name`` parameter
    markers, which are bound to the values in ``parameters``.
    """
    df = open_table(spark, str(source), table)
    if isinstance(where, str) and parameters:
        predicate = where.replace("{", "{{").replace("}", "}}")
        df = spark.sql(
            "SELECT * FROM {rows} WHERE " + predicate, args=dict(parameters), rows=df
        )
    elif where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def query_source(
    spark: SparkSession,
    source: str,
    tables: Sequence[str],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run Spark SQL that references a source's ``tables`` by unqualified name, binding ``:name`` parameter markers.

    For a directory source, Parquet tables are registered in ``namespace``. Published tables, whose files change with
    every run, are exposed as temporary views only while the statement is resolved.
    """
    if source.startswith(CATALOG_PREFIX):
        return query_in_namespace(
            spark, source.removeprefix(CATALOG_PREFIX), statement, parameters
        )
    database = Namespace(spark, namespace)
    store = Store(spark, source)
    with ExitStack() as view_cleanup:
        for table in tables:
            if filesystem.exists(spark, path := f"{source}/{table}.parquet"):
                database.register(table, path, _read_parquet(spark, path).schema)
            elif store.exists(table):
                store.read(table).createTempView(table)
                view_cleanup.callback(spark.catalog.dropTempView, table)
        return database.query(statement, parameters)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    ntz_columns = _get_timestamp_ntz_columns(df)
    if not ntz_columns:
        return df
    # Parquet stores both timestamp types the same way. An explicit schema, unlike a cast, preserves predicate pushdown.
    fields = [
        StructField(field.name, TimestampType()) if field.name in ntz_columns else field
        for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def _get_timestamp_ntz_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
