"""List an object store by key range, so that even a single flat directory can be listed in parallel.

Object stores can cheaply list the keys after a given key. Each task reads a bounded number of keys per range. The
remainder is split at prefixes of the last key read, and the resulting ranges are scanned in the next round. Parallelism
therefore grows where keys are dense, with no prior knowledge of key names. The final ranges of one listing seed the
next, which then needs only a single round and can skip ranges that have not changed recently.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import islice, pairwise, takewhile
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from tarnworks.session import ship_package
from tarnworks.sources.files import to_pyarrow_uri
from tarnworks.workspace import scratch_table

# Takes a directory URI and a relative path, and lazily yields (relative path, size) for later keys in UTF-8 order.
KeyScan = Callable[[str, str], Iterator[tuple[str, int]]]

RANGES_PER_TASK = 16
SPLIT_POINTS_PER_PREFIX = 32


class KeyRange(NamedTuple):
    """The keys from ``after`` (exclusive) to ``upto`` (inclusive). The last range has no upper bound.

    Once scanned, ``size`` is its key count and ``digest`` the checksum of its keys. ``pause`` is the current backoff
    interval, measured in listings, and ``rest`` is the number of listings still to skip.
    """

    after: str
    upto: str | None
    size: int | None = None
    digest: int | None = None
    pause: int = 0
    rest: int = 0


KEY_RANGE_SCHEMA = pa.schema(
    zip(KeyRange._fields, [pa.string()] * 2 + [pa.int64()] * 4)
)
SCAN_RESULT_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("size_bytes", pa.int64()), *KEY_RANGE_SCHEMA]
)


def s3_keys(folder: str, after: str) -> Iterator[tuple[str, int]]:
    """A ``KeyScan`` for S3-compatible stores. Executors need ``boto3``, which resolves the credentials."""
    bucket, _, prefix = f"{unquote(folder).partition('://')[2].rstrip('/')}/".partition(
        "/"
    )
    paginator = _s3_client().get_paginator("list_objects_v2")
    for page in paginator.paginate(
        Bucket=bucket, Prefix=prefix, StartAfter=prefix + after
    ):
        yield from (
            (entry["Key"].removeprefix(prefix), entry["Size"])
            for entry in page.get("Contents", ())
        )


@dataclass(frozen=True)
class RangeListing:
    """Configuration for range-based listing. A task holds at most twice ``keys_per_range`` keys at a time.

    Unchanged ranges back off exponentially, skipping 1, 3, 7, ... listings, up to ``longest_pause``. This lowers the
    cost of listing cold ranges but delays the discovery of new files in them. The last range, which receives keys
    that increase over time, is never skipped.
    """

    keys: KeyScan = s3_keys
    keys_per_range: int = 25_000
    longest_pause: int = 0

    def __post_init__(self):
        if self.keys_per_range < 1 or self.longest_pause < 0:
            raise ValueError("A range must hold a key, and a pause can't be negative")


def list_ranges(
    spark: SparkSession,
    folder: str,
    listing: RangeListing,
    ranges_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the files (``file_path``, ``size_bytes``) in ranges not in backoff, and the next call's ``ranges_df``.

    Without ``ranges_df``, every file under ``folder`` is listed exactly once. Directory markers (keys ending in a
    slash) are excluded. The listing fails if the store returns keys out of order.
    """
    ship_package(spark)
    scan = partial(_scan_ranges, listing, to_pyarrow_uri(spark, folder))
    if ranges_df is None:
        ranges_df = spark.createDataFrame(
            pa.table(_to_record_batch([KeyRange("", None)], KEY_RANGE_SCHEMA))
        )
    pending_df = ranges_df.where("rest = 0")
    round_dfs = []
    while num_ranges := pending_df.count():
        num_tasks = max(
            math.ceil(num_ranges / RANGES_PER_TASK),
            min(num_ranges, spark.sparkContext.defaultParallelism),
        )
        round_dfs.append(
            scratch_table(
                pending_df.repartition(num_tasks, "after").mapInArrow(
                    scan, from_arrow_schema(SCAN_RESULT_SCHEMA)
                )
            )
        )
        pending_df = (
            round_dfs[-1]
            .where(isnotnull("after") & isnull("size"))
            .select(*KEY_RANGE_SCHEMA.names)
        )

    results_df = reduce(DataFrame.union, round_dfs)
    files_df = results_df.where(~col("file_path").endswith("/")).select(
        "file_path", "size_bytes"
    )
    skipped_df = ranges_df.where("rest > 0").withColumn("rest", col("rest") - 1)
    next_ranges_df = (
        results_df.where(isnotnull("size"))
        .select(*KEY_RANGE_SCHEMA.names)
        .unionByName(skipped_df)
    )
    return files_df, next_ranges_df.sort("after").mapInArrow(
        partial(_merge_small_ranges, listing), from_arrow_schema(KEY_RANGE_SCHEMA)
    )


def _scan_ranges(
    listing: RangeListing, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each range, yield its first keys, the subranges covering them, and unscanned subranges for the remainder."""
    for key_range in (
        KeyRange(**row) for batch in batches for row in batch.to_pylist()
    ):
        entries = _list_first_entries(listing, uri, key_range)
        paths = [path for path, _ in entries]
        if any(
            previous >= current
            for previous, current in pairwise([key_range.after, *paths])
        ):
            raise ValueError(
                f"{uri} doesn't give the keys after {key_range.after!r} in order, so it has no ranges"
            )
        columns = [
            paths,
            [size for _, size in entries],
            *(pa.nulls(len(paths), field.type) for field in KEY_RANGE_SCHEMA),
        ]
        yield pa.record_batch(columns, schema=SCAN_RESULT_SCHEMA)
        yield _to_record_batch(
            _split_range(listing, key_range, paths), SCAN_RESULT_SCHEMA
        )


def _list_first_entries(
    listing: RangeListing, uri: str, key_range: KeyRange
) -> list[tuple[str, int]]:
    entries = takewhile(
        lambda entry: key_range.upto is None or entry[0] <= key_range.upto,
        listing.keys(uri, key_range.after),
    )
    return list(islice(entries, 2 * listing.keys_per_range))


def _split_range(
    listing: RangeListing, key_range: KeyRange, paths: Sequence[str]
) -> list[KeyRange]:
    """Return subranges covering ``key_range``, based on its first keys. An unchanged range backs off instead."""
    if (len(paths), _digest(paths)) == (key_range.size, key_range.digest):
        backoff = (
            0
            if key_range.upto is None
            else min(2 * key_range.pause + 1, listing.longest_pause)
        )
        return [key_range._replace(pause=backoff, rest=backoff)]
    head = paths[: listing.keys_per_range]
    tail = paths[listing.keys_per_range :]
    if not tail:
        return [KeyRange(key_range.after, key_range.upto, len(head), _digest(head))]
    scan_end = paths[-1] if len(tail) == listing.keys_per_range else key_range.upto
    boundaries = (
        []
        if scan_end == key_range.upto
        else [scan_end, *_estimate_split_points(paths, key_range.upto), key_range.upto]
    )
    return [
        KeyRange(key_range.after, head[-1], len(head), _digest(head)),
        KeyRange(head[-1], scan_end, len(tail), _digest(tail)),
        *(KeyRange(after, upto) for after, upto in pairwise(boundaries)),
    ]


def _estimate_split_points(paths: Sequence[str], upper_bound: str | None) -> list[str]:
    """Estimate split points for the remaining keys, e.g. ``ab4``, ``ab5``, ... after scanning ``ab10`` to ``ab37``.

    Shorter prefixes are split the same way, using the characters that vary among ``paths``. A poor estimate never
    drops keys. It only costs a request for an empty range, or another round for a dense one.
    """
    last_key = paths[-1]
    common_length = len(commonprefix([paths[0], paths[-1]]))
    alphabet = sorted(
        {
            character
            for path in paths
            for character in path[common_length : common_length + 3]
        }
    )
    split_points = []
    for length in range(common_length + 1):
        candidates = [
            last_key[:length] + character
            for character in alphabet
            if character > last_key[length]
        ]
        candidates = [
            point for point in candidates if upper_bound is None or point < upper_bound
        ]
        split_points += candidates[:: len(candidates) // SPLIT_POINTS_PER_PREFIX + 1]
    return sorted(split_points)


def _merge_small_ranges(
    listing: RangeListing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent sorted ranges up to ``keys_per_range`` keys, to avoid repeated requests for empty ranges."""
    for batch in batches:
        merged = []
        for key_range in (KeyRange(**row) for row in batch.to_pylist()):
            if merged and merged[-1].size + key_range.size <= listing.keys_per_range:
                previous = merged.pop()
                size_and_digest = (
                    previous.size + key_range.size,
                    previous.digest + key_range.digest,
                )
                backoff_state = min(previous.pause, key_range.pause), min(
                    previous.rest, key_range.rest
                )
                key_range = KeyRange(
                    previous.after, key_range.upto, *size_and_digest, *backoff_state
                )
            merged.append(key_range)
        yield _to_record_batch(merged, KEY_RANGE_SCHEMA)


def _digest(paths: Sequence[str]) -> int:
    """Sum the CRC32 checksums of ``paths``, so that digests of adjacent ranges can be combined by addition."""
    return sum(zlib.crc32(path.encode()) for path in paths)


def _to_record_batch(ranges: Sequence[KeyRange], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [key_range._asdict() for key_range in ranges], schema
    )


@cache
def _s3_client():
    try:
        import boto3
    except ImportError as error:
        raise ImportError(
            "Listing S3 by ranges needs boto3 on the executors: install tarnworks[s3]"
        ) from error
    return boto3.client("s3")
