"""Shuffle integer arrays between tasks as compressed packets instead of one row per value.

A corpus has a few hundred tokens per document. Shuffling them as rows would take several times the size of the text.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

ARROW_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "kind": pa.int32(),
        "blobs": pa.list_(pa.binary()),
        "step": pa.int32(),
        "sums": pa.list_(pa.float64()),
    }
)
SCHEMA = from_arrow_schema(ARROW_SCHEMA)
BATCH_BYTES = 1 << 20
MAX_PLACES_PER_HOP = 4096
ROWS_PER_FORWARD = 1 << 21


class Packet(NamedTuple):
    """Compressed arrays for one destination (``place``), tagged by ``kind`` and ``step``, with aggregates in ``sums``."""

    place: int
    kind: int
    blobs: list[bytes]
    step: int
    sums: list[float]

    @classmethod
    def of(
        cls,
        destination: int,
        kind: int,
        *arrays: np.ndarray,
        step: int = 0,
        sums: Sequence[float] = (),
    ) -> Packet:
        return cls(
            int(destination),
            int(kind),
            [_compress(array) for array in arrays],
            step,
            [float(x) for x in sums],
        )

    def arrays(self) -> list[np.ndarray]:
        return [_decompress(blob) for blob in self.blobs]


class Router(ABC):
    """Routes the rows of equal-length arrays to their destinations. Subclasses define the partitioning.

    With very many destinations, a task would send only a row or two to each. In that case rows are first sent to one
    destination per group and forwarded from there, which keeps packets large at the cost of a second shuffle.
    """

    def __init__(self, kind: int, num_destinations: int):
        self.kind, self.places = kind, num_destinations
        self._group = (
            math.isqrt(num_destinations) if num_destinations > MAX_PLACES_PER_HOP else 1
        )

    @abstractmethod
    def place_of(self, *columns: np.ndarray) -> np.ndarray:
        """Return each row's destination. It must depend only on the row, so that task retries are deterministic."""

    def encode(self, *columns: np.ndarray) -> Sequence[np.ndarray]:
        return columns

    def decode(self, *arrays: np.ndarray) -> Sequence[np.ndarray]:
        return arrays

    def post(self, *columns: np.ndarray) -> Iterator[Packet]:
        """Build packets from rows inside a task. The packets must then be passed through :meth:`forwarded`."""
        destinations = self.place_of(*columns)
        if self._group > 1:
            destinations += (
                TaskContext.get().partitionId() % self._group
                - destinations % self._group
            )
        return self._packets(destinations, columns)

    def forwarded(self, packets_df: DataFrame) -> DataFrame:
        return (
            packets_df
            if self._group == 1
            else transform_packets(packets_df, self._forward, tasks=self.places)
        )

    def _forward(self, _: int, packets: Iterator[Packet]) -> Iterator[Packet]:
        for columns in coalesce_arrays(
            (self.decode(*packet.arrays()) for packet in packets), ROWS_PER_FORWARD
        ):
            yield from self._packets(self.place_of(*columns), columns)

    def _packets(
        self, destinations: np.ndarray, columns: Sequence[np.ndarray]
    ) -> Iterator[Packet]:
        for destination, indices in group_by_destination(destinations):
            yield Packet.of(
                destination,
                self.kind,
                *self.encode(*(column[indices] for column in columns)),
            )


def map_to_packets(
    df: DataFrame, mapper: Callable[[Iterator[pa.RecordBatch]], Iterable[Packet]]
) -> DataFrame:
    """Apply ``mapper`` to each partition and return the resulting packets as a DataFrame."""
    return df.mapInArrow(lambda batches: _to_batches(mapper(batches)), SCHEMA)


def reduce_packets(
    packets_df: DataFrame,
    reducer: Callable[[int, Iterator[Packet]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    tasks: int | None = None,
) -> DataFrame:
    """Group packets by destination and stream each group to ``reducer``, sorted by kind and then step.

    If ``tasks`` is set, destinations are assigned round-robin to that many partitions. Otherwise Spark sizes the
    partitions by bytes.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for destination, packets in groupby(
            _from_batches(batches), attrgetter("place")
        ):
            yield from reducer(destination, packets)

    partitioned_df = (
        packets_df.repartitionById(tasks, col("place").cast("int"))
        if tasks
        else packets_df.repartition("place")
    )
    return (
        partitioned_df.sortWithinPartitions("place", "kind", "step")
        .select(*SCHEMA.names)
        .mapInArrow(reduce_partition, schema)
    )


def transform_packets(
    packets_df: DataFrame,
    handler: Callable[[int, Iterator[Packet]], Iterable[Packet]],
    tasks: int | None = None,
) -> DataFrame:
    """Like :func:`reduce_packets`, but for a ``handler`` that returns packets."""
    return reduce_packets(
        packets_df,
        lambda destination, packets: _to_batches(handler(destination, packets)),
        SCHEMA,
        tasks,
    )


def split_at_kind(
    packets: Iterator[Packet], kind: int
) -> tuple[list[Packet], Iterator[Packet]]:
    """Split a sorted stream into a list of the packets before ``kind`` and a lazy iterator over the rest."""
    before = []
    for packet in packets:
        if packet.kind >= kind:
            return before, chain([packet], packets)
        before.append(packet)
    return before, iter(())


def coalesce_arrays(
    chunks: Iterable[Sequence[np.ndarray]], min_length: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate successive tuples of arrays column-wise, yielding once the first array reaches ``min_length``."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= min_length:
            merged, buffer, num_rows = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield merged
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination with its ascending indices in ``destinations``."""
    if len(destinations):
        destinations = destinations.astype(np.min_scalar_type(destinations.max()))
        order = np.argsort(destinations, kind="stable")
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(destinations[order])) + 1), len(order)]
        ):
            yield int(destinations[order[start]]), order[start:stop]


def _to_batches(packets: Iterable[Packet]) -> Iterator[pa.RecordBatch]:
    buffer, num_bytes = [], 0
    for packet in packets:
        buffer.append(packet)
        num_bytes += sum(map(len, packet.blobs))
        if num_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=ARROW_SCHEMA)
            buffer, num_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=ARROW_SCHEMA)


def _from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield Packet(*(value.as_py() for value in row))


def _compress(values: np.ndarray) -> bytes:
    """Split integers into byte planes, drop unused high planes and compress. Grouping similar bytes improves the ratio."""
    integers = np.ascontiguousarray(values, "<i8")
    width = max(1, (int(integers.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + zstandard.compress(
        integers.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1
    )


def _decompress(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(
        blob[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").ravel()
