"""Manage named tables in the Spark catalog for SQL users and tools."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, size
from pyspark.sql.types import StructType

from tarnworks.concurrency import map_concurrently
from tarnworks.functions.text import quoted
from tarnworks.sources import filesystem
from tarnworks.sources.files import with_parquet_columns
from tarnworks.sources.tables import (
    SchemaMismatch,
    empty_table,
    require_same_columns,
    create_summary_table,
)
from tarnworks.workspace import new_scratch_path

_namespace_lock = threading.Lock()


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def query_in_namespace(
    spark: SparkSession,
    namespace: str,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL, temporarily switching the session to ``namespace`` while the statement is resolved."""
    with _namespace_lock:
        previous_catalog = spark.catalog.currentCatalog()
        previous_database = spark.catalog.currentDatabase()
        spark.sql("USE IDENTIFIER(:namespace)", args={"namespace": namespace})
        try:
            return spark.sql(statement, args=dict(parameters or {}))
        finally:
            spark.catalog.setCurrentCatalog(previous_catalog)
            spark.catalog.setCurrentDatabase(previous_database)


@dataclass(frozen=True)
class ImportResult:
    """The result of a file import: ``totals`` with the ``rows`` count and other aggregates, or the rejection reason."""

    totals: dict[str, Any] = field(default_factory=dict)
    error: str | None = None


class BucketSpec(NamedTuple):
    """A table layout: partitioned by ``partition_by``, then hashed into ``buckets`` buckets and sorted by ``key``."""

    key: str
    buckets: int
    partition_by: str


class Namespace:
    """A catalog database, created if missing, that stores the files of new tables under ``location``.

    The name and location are generated if omitted. All tables are external, so replacing one never deletes files.
    """

    def __init__(
        self, spark: SparkSession, name: str | None = None, location: str | None = None
    ):
        self.spark = spark
        self.name = name or f"scratch_{uuid.uuid4().hex}"
        self.location = filesystem.qualify_path(
            spark, location or new_scratch_path(spark, "namespace")
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {_literal(self.location)}"
        )

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._full_name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._full_name(table))

    def query(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL, resolving unqualified table names in this namespace and binding ``:name`` parameters."""
        return query_in_namespace(self.spark, quoted(self.name), statement, parameters)

    def replace_view(self, view: str, select_sql: str) -> None:
        """Create or replace a view, resolving unqualified table names in ``select_sql`` against this namespace."""
        self.query(f"CREATE OR REPLACE VIEW {quoted(view)} AS {select_sql}")

    def register(self, table: str, path: str, schema: StructType) -> None:
        """Create or replace an external table over the existing Parquet files at ``path``.

        If the table is unbucketed and its schema is unchanged, its location is updated in one step. Otherwise a
        staging table is fully created before being swapped in, and the old table is dropped last.
        """
        name = self._full_name(table)
        location = filesystem.qualify_path(self.spark, path)
        self._require_replaceable(table)
        if not self.exists(table):
            self.spark.catalog.createTable(name, location, "parquet", schema)
        elif self.table(
            table
        ).schema.simpleString() == schema.simpleString() and not self._is_bucketed(
            table
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_literal(location)}")
            self.spark.catalog.refreshTable(name)
        else:
            staging_table = self._unused_name(table, "new")
            self.spark.catalog.createTable(staging_table, location, "parquet", schema)
            self._put_in_place(staging_table, table)

    def replace_tables(
        self,
        tables: Mapping[str, DataFrame],
        bucket_specs: Mapping[str, BucketSpec] | None = None,
    ) -> None:
        """Create or replace tables, bucketed if ``bucket_specs`` is given. None is swapped in until all are written."""

        def stage_table(table: str) -> Callable[[], None]:
            path = f"{self.location}/{table}/{uuid.uuid4().hex}"
            writer = tables[table].write
            if bucket_specs is None:
                writer.parquet(path)
                return partial(self.register, table, path, tables[table].schema)
            self._require_replaceable(table)
            staging_table, (key, num_buckets, partition_by) = (
                self._unused_name(table, "new"),
                bucket_specs[table],
            )
            writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
                staging_table, "parquet", partitionBy=partition_by, path=path
            )
            return partial(self._put_in_place, staging_table, table)

        for commit in list(map_concurrently(self.spark, stage_table, tables)):
            commit()

    def create_table_like(self, table: str, pattern: str) -> None:
        """Create or replace an empty table with the schema of the Parquet files that match ``pattern``."""
        self.replace_tables(
            {table: empty_table(self.spark, self._read_files(pattern).schema)}
        )

    def import_files(
        self, table: str, patterns: Sequence[str], **aggregates: Column
    ) -> list[ImportResult]:
        """Append the Parquet files matching ``patterns`` in a single write, and return one result per pattern.

        If any file's columns differ from the table's, its entire pattern is rejected. Other patterns are unaffected.
        """
        schema = self.table(table).schema
        metrics = [
            expr.alias(name)
            for name, expr in {"rows": count("*"), **aggregates}.items()
        ]

        def read_and_validate(pattern: str) -> DataFrame | SchemaMismatch:
            try:
                df = self._read_files(pattern)
                require_same_columns(table, schema, df.schema)
            except SchemaMismatch as error:
                return error
            return df.select(*map(quoted, schema.names))

        read_results = list(map_concurrently(self.spark, read_and_validate, patterns))
        for i, uri in self._incomplete_files(read_results):
            read_results[i] = SchemaMismatch(
                f"Rows don't fit {table}: {uri} lacks some of its columns"
            )
        observations = {
            i: Observation()
            for i, result in enumerate(read_results)
            if isinstance(result, DataFrame)
        }
        if observations:
            valid_dfs = (
                read_results[i].observe(observation, *metrics)
                for i, observation in observations.items()
            )
            reduce(DataFrame.union, valid_dfs).write.insertInto(self._full_name(table))
        return [
            (
                ImportResult(totals=observations[i].get)
                if i in observations
                else ImportResult(error=str(result))
            )
            for i, result in enumerate(read_results)
        ]

    def _incomplete_files(
        self, read_results: Sequence[DataFrame | SchemaMismatch]
    ) -> list[tuple[int, str]]:
        """Find file groups whose Parquet footers list different columns, a mismatch that schema merging hides.

        Return each such group's index and the URI of its file with the fewest columns.
        """
        dfs_by_index = {
            i: result
            for i, result in enumerate(read_results)
            if isinstance(result, DataFrame)
        }
        uris = [(i, uri) for i, df in dfs_by_index.items() for uri in df.inputFiles()]
        footers_df = with_parquet_columns(
            create_summary_table(self.spark, uris, "place int, uri string")
        )
        groups_df = footers_df.groupBy("place").agg(
            min_by("uri", size("columns")),
            (F.min("columns") != F.max("columns")).alias("differ"),
        )
        return groups_df.filter("differ").drop("differ").collect()

    def _read_files(self, pattern: str) -> DataFrame:
        try:
            return self.spark.read.parquet(pattern, mergeSchema=True)
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" in str(error):
                raise SchemaMismatch(
                    f"The files at {pattern} disagree about column types"
                ) from error
            raise

    def _require_replaceable(self, table: str) -> None:
        name = self._full_name(table)
        if (
            self.exists(table)
            and self.spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} is not an external table, so replacing it would delete its files"
            )

    def _is_bucketed(self, table: str) -> bool:
        return any(
            column.isBucket
            for column in self.spark.catalog.listColumns(self._full_name(table))
        )

    def _put_in_place(self, staging_table: str, table: str) -> None:
        name = self._full_name(table)
        backup_table = self._unused_name(table, "old")
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup_table}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {backup_table}")

    def _unused_name(self, table: str, suffix: str) -> str:
        return self._full_name(f"{table}_{suffix}_{uuid.uuid4().hex}")

    def _full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"
