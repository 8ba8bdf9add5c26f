"""Logical table size metrics, independent of file layout and compression."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

SCALAR_BYTES = 8


def logical_bytes(value: Column, data_type: DataType) -> Column:
    """Return a value's size in bytes: the length of a UTF-8 string or binary, 8 for other scalars and 0 for null.

    Arrays, maps and structs are summed recursively.
    """
    zero = lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        size = octet_length(value)
    elif isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            zero,
            lambda acc, element: acc + logical_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = logical_bytes(map_keys(value), ArrayType(data_type.keyType))
        size = key_bytes + logical_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StructType):
        size = sum(
            (logical_bytes(value[field.name], field.dataType) for field in data_type),
            zero,
        )
    else:
        size = when(value.isNotNull(), SCALAR_BYTES)
    return coalesce(size.cast("bigint"), zero)


def column_sizes(rows: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``logical_bytes`` for every column in a single scan."""
    sizes = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            _total_bytes(field).alias("logical_bytes"),
        )
        for field in rows.schema
    ]
    return rows.agg(array(*sizes).alias("sizes")).select(inline("sizes"))


class SizeMeter:
    """Observes a DataFrame's size without an extra scan: run an action on ``meter.rows``, then call ``reading``."""

    def __init__(self, rows: DataFrame):
        self._plain = rows
        self._observation = Observation()
        self._measures = [
            count("*").alias("row_count"),
            sum(_total_bytes(field) for field in rows.schema).alias("logical_bytes"),
        ]
        self.rows = rows.observe(self._observation, *self._measures)

    def reading(self) -> dict[str, int]:
        """Return ``row_count`` and ``logical_bytes``. Blocks until the first action on ``rows`` completes."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes stages that lead to an empty result, which also discards their observed metrics.
            return self.measure_now()

    def measure_now(self) -> dict[str, int]:
        """Compute the same metrics with a separate scan."""
        return self._plain.agg(*self._measures).first().asDict()


def _total_bytes(field: StructField) -> Column:
    return coalesce(
        F.sum(logical_bytes(col(f"`{field.name}`"), field.dataType)), lit(0)
    )
