"""Helpers for creating small DataFrames, unioning DataFrames and validating schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's schema doesn't match the target table."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any join or union."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per run) via Arrow. Unlike one built from a list, it needs no task."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``label_col`` with each one's key in ``dfs``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()),
    )


def require_same_columns(table: str, expected: StructType, actual: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless column names and types match, ignoring order, case and nullability."""
    expected_types, actual_types = (
        {f.name.lower(): f.dataType.simpleString() for f in s}
        for s in (expected, actual)
    )
    differences = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_types.get(name, 'no such column')}"
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]
    if differences:
        raise SchemaMismatch(f"Rows don't fit {table}: {'; '.join(differences)}")
