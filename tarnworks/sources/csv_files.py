"""Ingest CSV datasets into tables."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Collection, Mapping
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv, lower, translate
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tarnworks.concurrency import map_concurrently
from tarnworks.sources.csv_ranges import split_records
from tarnworks.sources.namespace import Namespace

# RFC 4180: a header row, newlines allowed in quoted fields, and quotes escaped by doubling. Naive timestamps are UTC.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # This defaults to the NUL character, which the parser would then strip from string values.
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
    "mode": "FAILFAST",
}
CSV_RECORD_OPTIONS = {
    option: value
    for option, value in CSV_OPTIONS.items()
    if option not in ("header", "multiLine")
}


def normalize_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores. Raises if the normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    _check_name_collisions(names)
    return df.toDF(*names)


def read_csv(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read the CSV files at ``path`` with normalized column names and an inferred schema.

    Integers are widened to bigint, so the schema stays stable as IDs grow. ``text_columns`` are read as strings
    even if every value looks numeric. Empty fields become empty strings in string columns and null elsewhere.
    A malformed row fails the read. Each file is read by one task; for large files see :func:`read_split_csv`.
    """
    # Spark silently renames duplicate column names, so read the header as a data row to validate it.
    header = spark.read.options(**{**CSV_OPTIONS, "header": False}).csv(path).first()
    _check_name_collisions([normalize_name(name or "") for name in header or ()])
    schema = _resolve_schema(
        spark.read.options(**CSV_OPTIONS).csv(path, inferSchema=True).schema,
        text_columns,
    )
    df = spark.read.options(**CSV_OPTIONS).csv(path, schema=schema, enforceSchema=False)
    return normalize_column_names(df).fillna("")


def read_split_csv(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    range_bytes: int | None = None,
) -> DataFrame:
    """Like :func:`read_csv`, but split each file across multiple tasks. The files must be uncompressed."""
    headers, records = split_records(spark, path, range_bytes)
    distinct_headers_df = headers.groupBy(lower(translate("record", ' "', "_"))).agg(
        F.min("record")
    )
    header_lines = [header for _, header in distinct_headers_df.take(2)]
    if len(header_lines) != 1 or not header_lines[0]:
        raise ValueError(
            f"The files at {path} must begin with one header, but have {sorted(header_lines)}"
        )
    names = [normalize_name(name) for name in next(csv.reader(header_lines))]
    _check_name_collisions(names)

    # Only the JVM reader can infer a schema from a Dataset[String]. PySpark would pass every record through an RDD.
    dataset = getattr(records._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred = DataFrame(
        spark.read.options(**CSV_RECORD_OPTIONS, inferSchema=True)._jreader.csv(
            dataset
        ),
        spark,
    ).schema
    data_types = chain((field.dataType for field in inferred), repeat(StringType()))
    schema = _resolve_schema(
        StructType(list(map(StructField, names, data_types))), text_columns
    )
    return (
        records.select(
            from_csv("record", schema.toDDL(), CSV_RECORD_OPTIONS).alias("row")
        )
        .select("row.*")
        .fillna("")
    )


def ingest_csv(
    namespace: Namespace,
    datasets: Mapping[str, str],
    text_columns: Collection[str] = (),
    split_files: bool = False,
) -> None:
    """Convert each dataset, given as ``{table: path}``, to Parquet and create or replace its table.

    If any dataset can't be read, this raises and no table is modified. Use ``split_files`` for a few large files.
    """
    spark = namespace.spark
    reader = read_split_csv if split_files else read_csv
    dfs = map_concurrently(
        spark, lambda path: reader(spark, path, text_columns), datasets.values()
    )
    namespace.replace_tables(dict(zip(datasets, list(dfs))))


def _resolve_schema(
    inferred_schema: StructType, text_columns: Collection[str]
) -> StructType:
    def resolve_field(field: StructField) -> StructField:
        if normalize_name(field.name) in text_columns:
            return StructField(field.name, StringType())
        return (
            StructField(field.name, LongType())
            if field.dataType == IntegerType()
            else field
        )

    return StructType([resolve_field(field) for field in inferred_schema])


def _check_name_collisions(names: list[str]) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column names collide after normalizing: {', '.join(duplicates)}"
        )
