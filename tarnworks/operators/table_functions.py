"""Apply user-defined pandas or Arrow functions to a large table. An error in the function fails the run."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnworks.session import ship_package

Rows = pa.Table | pa.RecordBatch | pd.DataFrame | list[dict]

# A regular function takes an Arrow table and returns any number of rows. A generator function takes an iterator of
# Arrow tables and yields rows, so it can process data that does not fit in memory.
TableFunction = (
    Callable[[pa.Table], Rows] | Callable[[Iterator[pa.Table]], Iterator[Rows]]
)


def apply_to_batches(df: DataFrame, func: TableFunction, schema: str) -> DataFrame:
    """Apply ``func`` to batches of rows without a shuffle. Use this when rows can be processed independently."""
    iterator_func = (
        func if inspect.isgeneratorfunction(func) else lambda tables: map(func, tables)
    )
    return df.mapInArrow(_wrap_with_schema(df, iterator_func, schema), schema)


def apply_to_groups(
    df: DataFrame, keys: Sequence[str], func: TableFunction, schema: str
) -> DataFrame:
    """Apply ``func`` exactly once to each complete group, regardless of its size. Null keys also form groups.

    A regular function needs the whole group to fit in memory. A generator function receives the group in batches
    from Spark's sort, which spills to disk.
    """
    iterator_func = (
        func
        if inspect.isgeneratorfunction(func)
        else lambda tables: [func(pa.concat_tables(tables))]
    )
    return df.groupBy(*keys).applyInArrow(
        _wrap_with_schema(df, iterator_func, schema), schema
    )


def _wrap_with_schema(df: DataFrame, iterator_func: Callable, schema: str) -> Callable:
    """Wrap ``iterator_func`` as a function over Arrow record batches whose output conforms to ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in filter(
            len, iterator_func(pa.Table.from_batches([batch]) for batch in batches)
        ):
            yield from _conform_to_schema(result, arrow_schema).to_batches()

    return process_batches


def _conform_to_schema(result: Rows, schema: pa.Schema) -> pa.Table:
    if isinstance(result, pd.DataFrame):
        return pa.Table.from_pandas(result, schema, preserve_index=False)
    if isinstance(result, list):
        return pa.Table.from_pylist(result, schema)
    table = (
        pa.Table.from_batches([result])
        if isinstance(result, pa.RecordBatch)
        else result
    )
    return table if table.schema == schema else table.select(schema.names).cast(schema)
