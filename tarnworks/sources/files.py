"""Distributed file listing and reading, both performed on the executors.

Spark's ``binaryFile`` source collects the whole listing on the driver and skips zero-byte files. Here the listing
is a DataFrame throughout, and empty files are distinguished from missing ones. Files are accessed through PyArrow
file systems (local, S3, GCS, Azure and HDFS), with credentials from the executors' environment. Each folder is
listed by one task; :mod:`tarnworks.sources.key_ranges` parallelizes listing very large object store folders.
"""

from __future__ import annotations

import os
import posixpath
import re
import time
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import BinaryType, StructField, StructType

from tarnworks.batches import BATCH_BYTES
from tarnworks.session import ship_package
from tarnworks.sources import filesystem
from tarnworks.sources.tables import create_summary_table
from tarnworks.workspace import truncate_lineage

ENTRY_SCHEMA = "file_path string, size_bytes bigint, is_folder boolean"
FOLDER_SCHEMA = "file_path string, stamp bigint"
PARALLEL_LISTING_DEPTH = 2
LISTING_BATCH_ROWS = 10_000
# Only trust a folder's mtime once it is this old, to allow for clock skew and coarse timestamp resolution.
MTIME_GRACE_SECONDS = 120


def to_pyarrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` as Spark does and return it as a URI for ``pyarrow.fs.FileSystem.from_uri``."""
    return _to_uri(filesystem.qualify_path(spark, folder))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``file_path`` and ``size_bytes`` of every file currently under ``folder``, recursively."""
    ship_package(spark)
    uri = to_pyarrow_uri(spark, folder)
    root = create_summary_table(spark, [("", 0, True)], ENTRY_SCHEMA)
    return truncate_lineage(
        _list_files_recursively(
            root.mapInArrow(partial(_expand_folders, uri, False), ENTRY_SCHEMA), uri
        )
    )


def list_changes(
    spark: SparkSession, folder: str, state: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the files in subfolders that may have changed since ``state``, and the state for the next call.

    Folders with an unchanged mtime are skipped. Object stores have no folder mtimes, so all their folders are listed.
    """
    ship_package(spark)
    uri = to_pyarrow_uri(spark, folder)
    state = (
        create_summary_table(spark, [("", None)], FOLDER_SCHEMA)
        if state is None
        else state
    )
    schema = f"{ENTRY_SCHEMA}, stamp bigint, revisited boolean"
    entries = truncate_lineage(
        _repartition_for_io(state, "file_path").mapInArrow(
            partial(_rescan_folders, uri), schema
        )
    )
    discovered = entries.filter(~col("revisited")).join(
        state.select("file_path"), "file_path", "left_anti"
    )
    folders = entries.filter("revisited").unionByName(discovered.filter("is_folder"))
    return _list_files_recursively(
        discovered.drop("stamp", "revisited"), uri
    ), folders.select("file_path", "stamp")


def fetch_files(
    manifest: DataFrame, folder: str, path_column: str = "file_path"
) -> DataFrame:
    """Add ``content``, the bytes of the file at each row's path relative to ``folder``, or null if it is missing.

    Only the listed files are opened, and their content is never shuffled. Any other I/O error fails the task.
    """
    ship_package(manifest.sparkSession)
    fetch = partial(
        with_contents, to_pyarrow_uri(manifest.sparkSession, folder), path_column
    )
    schema = StructType([*manifest.schema, StructField("content", BinaryType())])
    return _repartition_for_io(manifest, path_column).mapInArrow(fetch, schema)


def with_contents(
    uri: str, path_column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each row's file ``content`` and yield batches of bounded size. Runs on the executors."""
    file_system, root = _get_filesystem(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch[path_column].to_pylist(), start=1):
            contents.append(_read(file_system, root, path))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BATCH_BYTES or end == batch.num_rows:
                chunk = batch.slice(end - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def read_range(path: str, start: int, size: int) -> bytes:
    """Read up to ``size`` bytes at offset ``start`` from the fully qualified Spark ``path``. Runs on the executors."""
    folder, _, name = path.rpartition("/")
    file_system, root = _get_filesystem(_to_uri(folder))
    with file_system.open_input_file(f"{root}/{name}") as file:
        return file.read_at(size, start)


def with_parquet_columns(files: DataFrame) -> DataFrame:
    """Add ``columns``, the sorted lowercase paths of all fields in the footer of the Parquet file at each ``uri``."""
    ship_package(files.sparkSession)

    def read_column_paths(uri: str) -> list[str]:
        folder, _, name = re.sub(r"^s3[an]:", "s3:", uri).rpartition("/")
        file_system, root = _get_filesystem(folder)
        footer = pq.read_metadata(f"{root}/{unquote(name)}", filesystem=file_system)
        return sorted(column.path.lower() for column in footer.schema)

    @arrow_udf("array<string>")
    def column_paths_udf(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_column_paths, uris.to_pylist()), pa.list_(pa.string()))

    return _repartition_for_io(files, "uri").withColumn(
        "columns", column_paths_udf("uri")
    )


def _to_uri(qualified_path: str) -> str:
    return quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe=":/@")


@lru_cache(maxsize=8)
def _get_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _list_files_recursively(entries: DataFrame, uri: str) -> DataFrame:
    """Return the files in ``entries`` and all files under the folders in ``entries``.

    The top of the tree is listed breadth-first, with each level's folders distributed across tasks. Beyond
    ``PARALLEL_LISTING_DEPTH``, each task lists its folders recursively.
    """
    for level in range(1, PARALLEL_LISTING_DEPTH + 1):
        expand_level = partial(_expand_folders, uri, level == PARALLEL_LISTING_DEPTH)
        entries = _repartition_for_io(entries, "file_path").mapInArrow(
            expand_level, ENTRY_SCHEMA
        )
    return entries.drop("is_folder")


def _rescan_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each known folder that still exists with its mtime, plus its entries if the mtime changed or is unreliable."""
    file_system, root = _get_filesystem(uri)

    def with_scan_metadata(
        entries: pa.RecordBatch, mtime: int | None, revisited: bool
    ) -> pa.RecordBatch:
        with_mtime = entries.append_column(
            "stamp", pa.repeat(pa.scalar(mtime, pa.int64()), len(entries))
        )
        return with_mtime.append_column("revisited", pa.repeat(revisited, len(entries)))

    for batch in batches:
        for folder, previous_mtime in zip(
            batch["file_path"].to_pylist(), batch["stamp"].to_pylist()
        ):
            info = file_system.get_file_info(f"{root}/{folder}".rstrip("/"))
            if folder and info.type != fs.FileType.Directory:
                continue
            past_grace_period = (
                info.mtime_ns or 0
            ) / 1e9 < time.time() - MTIME_GRACE_SECONDS
            mtime = (
                info.mtime_ns
                if past_grace_period and file_system.type_name in ("local", "hdfs")
                else None
            )
            yield with_scan_metadata(
                _to_entry_batch([(folder, None, True)]), mtime, revisited=True
            )
            if mtime is None or mtime != previous_mtime:
                yield from (
                    with_scan_metadata(entries, None, revisited=False)
                    for entries in _list_entry_batches(uri, folder)
                )


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through unchanged and replace each folder entry with its children."""
    for entries in batches:
        files = entries.filter(pc.invert(entries["is_folder"]))
        yield pa.record_batch(files.columns, names=files.column_names)
        for folder in entries.filter(entries["is_folder"])["file_path"].to_pylist():
            children = _list_entry_batches(uri, folder)
            yield from _expand_folders(uri, True, children) if recursive else children


def _list_entry_batches(uri: str, folder: str) -> Iterator[pa.RecordBatch]:
    file_system, root = _get_filesystem(uri)
    entry_iter = _iter_folder_entries(file_system, f"{root}/{folder}".rstrip("/"))
    while entries := list(islice(entry_iter, LISTING_BATCH_ROWS)):
        yield _to_entry_batch(
            [(posixpath.join(folder, name), *details) for name, *details in entries]
        )


def _iter_folder_entries(
    file_system: fs.FileSystem, path: str
) -> Iterator[tuple[str, int | None, bool]]:
    """Yield ``(name, size, is_folder)``. Local listings stream; PyArrow loads an object store folder's listing in full."""
    if file_system.type_name == "local":
        with os.scandir(path) as entries:
            yield from (
                (x.name, x.stat().st_size if x.is_file() else None, x.is_dir())
                for x in entries
            )
    else:
        entries = file_system.get_file_info(fs.FileSelector(path))
        yield from (
            (x.base_name, x.size, x.type == fs.FileType.Directory) for x in entries
        )


def _to_entry_batch(entries: list[tuple[str, int | None, bool]]) -> pa.RecordBatch:
    paths, sizes, folder_flags = zip(*entries)
    return pa.record_batch(
        {
            "file_path": paths,
            "size_bytes": pa.array(sizes, pa.int64()),
            "is_folder": folder_flags,
        }
    )


def _read(file_system: fs.FileSystem, root: str, path: str | None) -> bytes | None:
    # Treat paths with a ".." segment as missing to prevent path traversal outside the root.
    if path is None or ".." in path.split("/"):
        return None
    try:
        with file_system.open_input_stream(
            f"{root}/{path}", compression=None
        ) as stream:
            return stream.read()
    except (FileNotFoundError, NotADirectoryError):
        return None


def _repartition_for_io(df: DataFrame, column: str) -> DataFrame:
    """Repartition across all cores, since the small size of a path doesn't reflect the I/O cost of reading it."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
