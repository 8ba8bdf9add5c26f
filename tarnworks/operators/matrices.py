"""Convert between Arrow columns of equal-length vectors and NumPy matrices inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PRODUCT_ENTRIES = 2_000_000
COPY_CHUNK_ROWS = 2048


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector. ``vectors`` must not be empty."""
    _get_vector_dimension(vectors)
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def take_matrix(vectors: pa.Array | pa.ChunkedArray, indices: np.ndarray) -> np.ndarray:
    """Return the rows of :func:`to_matrix` at ``indices``, without an intermediate copy of all vectors."""
    matrix = np.empty((len(indices), _get_vector_dimension(vectors)))
    for chunk in chunk_slices(len(vectors), COPY_CHUNK_ROWS):
        in_chunk = np.flatnonzero((indices >= chunk.start) & (indices < chunk.stop))
        matrix[in_chunk] = to_matrix(vectors[chunk])[indices[in_chunk] - chunk.start]
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def chunk_slices(length: int, chunk_size: int) -> list[slice]:
    """Split ``length`` rows into slices of at most ``chunk_size`` rows."""
    return [
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    ]


def product_chunk_slices(num_rows: int, num_cols: int) -> list[slice]:
    """Return row slices for computing a ``num_rows`` by ``num_cols`` matrix in chunks, to limit memory use."""
    return chunk_slices(num_rows, max(1, MAX_PRODUCT_ENTRIES // num_cols))


def _get_vector_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    lengths = pc.min_max(pc.list_value_length(vectors))
    if vectors.null_count or lengths["min"] != lengths["max"]:
        raise ValueError("Vectors must be non-null and equally long")
    return lengths["max"].as_py()
