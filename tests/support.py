"""Test helpers for comparing results with reference SQL, building small inputs and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnworks.sources.tables import create_summary_table

# Per table: the non-nullable columns, whether duplicate rows are allowed, and hot values assigned to a third of
# the rows to simulate data skew.
DIRTY_DATA_SPECS = {
    "taxi_trips": ({"file_month"}, True, {"pulocationid": "7"}),
    "taxi_zones": ({"locationid"}, False, {}),
    "trip_amounts": ({"delivered_at"}, True, {"tpep_pickup_datetime": "'28/01/2025'"}),
    "shop_events": ({"landed_at"}, True, {"brand": "'hot'", "user_session": "''"}),
    "catalog_products": ({"id", "side"}, False, {"title": "'Plain White Mug'"}),
    "matching_products": ({"ltable_id", "rtable_id"}, True, {"ltable_id": "3"}),
    "report_files": ({"file_path", "modified_at", "content"}, False, {}),
    "report_companies": (
        {"code", "company"},
        False,
        {"company": "'Growth and decline and growth Ltd.'"},
    ),
    "qa_questions": ({"id"}, False, {"title": "'Same title'", "body": "'same body'"}),
    "qa_answers": (
        {"id", "parentid"},
        False,
        {"parentid": "quantile_disc(parentid, 0.7) OVER ()"},
    ),
    "qa_tags": ({"id"}, True, {"tag": "'python'"}),
    "playlist_tracks": ({"playlist_id", "pos"}, True, {}),
    "conversations": ({"conv_id"}, True, {"text": "'same question'"}),
    "embeddings": (
        {"vec_id"},
        False,
        {"embedding": "first(embedding) OVER (ORDER BY vec_id)"},
    ),
}


def write_dirty_copy(source: str, target: Path) -> str:
    """Copy the tables, injecting synthetic nulls, duplicates and skew within each table's constraints."""
    with duckdb.connect() as conn:
        for table_name, (
            non_nullable,
            allow_duplicates,
            hot_values,
        ) in DIRTY_DATA_SPECS.items():
            scan_sql = (
                f"read_parquet('{source}/{table_name}.parquet', file_row_number = true)"
            )
            select_exprs = []
            for name in conn.sql(f"FROM '{source}/{table_name}.parquet'").columns:
                expr = (
                    f"if(hash(file_row_number) % 3 = 0, {hot_values[name]}, {name})"
                    if name in hot_values
                    else name
                )
                if name not in non_nullable:
                    expr = (
                        f"if(hash(file_row_number || '{name}') % 30 = 0, NULL, {expr})"
                    )
                select_exprs.append(f"{expr} AS {name}")
            copy_count_expr = (
                "if(file_row_number % 15 = 0, 3, 1)" if allow_duplicates else "1"
            )
            dirty_sql = f"SELECT {', '.join(select_exprs)}, unnest(range({copy_count_expr})) AS copy FROM {scan_sql}"
            conn.sql(
                f"COPY (SELECT * EXCLUDE (copy) FROM ({dirty_sql})) TO '{target}/{table_name}.parquet'"
            )
    return str(target)


def run_sql(sql: str, source: str) -> pa.Table:
    """Run a DuckDB query with each table in ``source`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order. Doubles may differ by summation order."""
    actual = df.toArrow()
    expected = run_sql(sql, source)
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames, Arrow tables or lists of tuples are equal, ignoring row order."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def collect_rows(rows) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamp columns become timezone-aware datetimes."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        columns = (
            c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
            for c in rows.columns
        )
        return list(zip(*(column.to_pylist() for column in columns)))
    return [tuple(row) for row in rows]


def evaluate_expression(
    spark: SparkSession, expression, inputs: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column and return one result per input."""
    df = table(spark, [(value,) for value in inputs], f"value {data_type}")
    return [value for (value,) in collect_rows(df.select(expression))]


def table(
    spark: SparkSession, rows: list, schema: str, partitions: int | None = None
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    column_names = StructType.fromDDL(schema).names
    rows = [
        [row.get(name) for name in column_names] if isinstance(row, dict) else row
        for row in rows
    ]
    df = create_summary_table(spark, rows, schema)
    return df.repartition(partitions) if partitions else df


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``folder`` and return the path for use as a source."""
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("\n+- == Initial Plan ==")[0]
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    def round_floats(value):
        if isinstance(value, list):
            return [round_floats(element) for element in value]
        return (
            round(value + 1e-7 * math.pi, 5) + 0.0
            if isinstance(value, float)
            else value
        )

    non_float_values = [
        None if isinstance(value, float) else round_floats(value) for value in row
    ]
    return repr(non_float_values), repr(round_floats(list(row)))


def _is_close(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
