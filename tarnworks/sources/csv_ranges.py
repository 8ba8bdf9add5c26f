"""Split CSV files with quoted newlines into byte ranges, so that multiple tasks can read one file in parallel.

A newline ends a record if an even number of quotes precedes it; escaped (doubled) quotes don't affect the parity. Each
range is scanned for its quote count and its first newline of each parity. A running sum of the counts within a file
then determines which of the two newlines is a record boundary. File content is never shuffled.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lead,
    lit,
    make_valid_utf8,
    rtrim,
    sequence,
)

from tarnworks.session import ship_package
from tarnworks.sources.files import read_range
from tarnworks.workspace import scratch_table

SMALLEST_RANGE, LARGEST_RANGE = 64 << 10, 64 << 20
QUOTE, LINE_BREAK = b'"\n'
BYTES_BEFORE_OPENING_QUOTE = list(b',\n"')


def split_records(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the uncompressed UTF-8 files at ``path`` into ``(headers, records)``, each with a ``record`` text column.

    By default ranges are sized for one per core. A quote inside an unquoted field, which RFC 4180 forbids, would
    shift all later record boundaries, so it fails the read.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_cores = spark.sparkContext.defaultParallelism
    range_bytes = range_bytes or min(
        max(total_bytes // num_cores, SMALLEST_RANGE), LARGEST_RANGE
    )
    num_partitions = max(num_cores, total_bytes // LARGEST_RANGE + 1)

    @arrow_udf("struct<quotes: bigint, breaks: array<bigint>>")
    def scan_ranges(paths: pa.Array, starts: pa.Array) -> pa.Array:
        contents = (
            read_range(*location, range_bytes)
            for location in zip(paths.to_pylist(), starts.to_pylist())
        )
        return pa.array(
            map(_find_first_newlines, contents),
            pa.struct({"quotes": pa.int64(), "breaks": pa.list_(pa.int64())}),
        )

    ranges = files.withColumn(
        "at", explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    )
    scanned = ranges.repartition(num_partitions).withColumn(
        "found", scan_ranges.asNondeterministic()("path", "at")
    )
    file_window = Window.partitionBy("path").orderBy("at")
    parity = (F.sum("found.quotes").over(file_window) - col("found.quotes")) % 2
    boundary = col("at") + col("found.breaks")[parity.cast("int")] + 1
    boundaries = (
        scanned.select("path", "length", boundary.alias("at"))
        .dropna()
        .union(files.withColumn("at", lit(0)))
    )
    size = coalesce(lead("at").over(file_window), "length") - col("at")
    aligned = scratch_table(
        boundaries.select("path", "at", size.alias("size")).filter("size > 0")
    )
    # The first boundary in each file is the end of its header.
    header_ranges = aligned.filter("at = 0")
    data_ranges = aligned.filter("at > 0").repartition(num_partitions)
    return _read_records(header_ranges), _read_records(data_ranges).filter(
        "record != ''"
    )


def _read_records(ranges: DataFrame) -> DataFrame:
    record = rtrim(make_valid_utf8(col("record").cast("string")), lit("\r\n"))
    return ranges.mapInArrow(_split_ranges_into_records, "record binary").select(
        record.alias("record")
    )


def _find_quotes_and_newlines(
    content: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quote offsets, the newline offsets, and the parity of the quote count before each newline."""
    quotes, newlines = (
        np.flatnonzero(np.frombuffer(content, np.uint8) == byte)
        for byte in (QUOTE, LINE_BREAK)
    )
    return quotes, newlines, quotes.searchsorted(newlines) % 2


def _find_first_newlines(content: bytes) -> dict:
    quotes, newlines, parities = _find_quotes_and_newlines(content)
    return {
        "quotes": len(quotes),
        "breaks": [next(iter(newlines[parities == parity]), None) for parity in (0, 1)],
    }


def _split_ranges_into_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        content = read_range(row["path"], row["at"], row["size"])
        content = content if row["at"] else content.removeprefix(codecs.BOM_UTF8)
        quotes, newlines, parities = _find_quotes_and_newlines(content)
        preceding_bytes = np.frombuffer(content, np.uint8)[
            quotes[::2][quotes[::2] > 0] - 1
        ]
        if (
            len(quotes) % 2
            or not np.isin(preceding_bytes, BYTES_BEFORE_OPENING_QUOTE).all()
        ):
            raise ValueError(
                f"{row['path']} has a stray quote after byte {row['at']}, so it can't be split"
            )
        offsets = np.union1d([0, len(content)], newlines[parities == 0] + 1).astype(
            np.int32
        )
        records = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, content))],
        )
        yield pa.record_batch({"record": records})
