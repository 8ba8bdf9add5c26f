"""Connected components of a graph given as an edge list.

Each iteration applies the large-star and small-star steps of Kiveris et al. (2014), which shorten paths
geometrically. Both are implemented as a per-node minimum and a join, so adjacency lists are never collected, even for
high-degree nodes. Between iterations, each task also merges its partition's edges locally, which avoids most
iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tarnworks.operators.joins import keyed_join
from tarnworks.session import ship_package
from tarnworks.workspace import truncate_lineage

EDGES_PER_MERGE = 1_000_000


def connected_components(
    edge_list: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return (``node``, ``root``) for every non-root node, where ``root`` is the smallest node in its component.

    ``edge_list`` must have two non-null columns of the same sortable type. Each task merges about
    ``edges_per_merge`` edges at a time.
    """
    ship_package(edge_list.sparkSession)
    edges = _orient_edges(edge_list)
    while True:
        edges = truncate_lineage(
            edges.mapInArrow(
                lambda batches: _merge_partition_edges(batches, edges_per_merge),
                edges.schema,
            )
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(truncate_lineage(_large_star(edges)))


def merge_roots(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union nodes ``src[i]`` and ``dst[i]`` in place. ``root`` maps each node to the smallest node in its component."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root[:] = root[root]


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint (``node``) to its smaller (``root``); drop self-loops and duplicates."""
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    return oriented.filter(col("node") != col("root")).distinct()


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbor, if that neighbor is smaller than the target."""
    joined = keyed_join(
        edges, _min_neighbors(edges).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return _orient_edges(
        joined.select("node", coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all of its other targets, to its smallest target."""
    joined = keyed_join(edges, _min_neighbors(edges), ["node"])
    new_source = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return _orient_edges(joined.select(new_source.alias("node"), "smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("first_end"), count("*").alias("uses")
    )
    return degrees.filter((col("first_end") == 0) & (col("uses") > 1)).isEmpty()


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch], edges_per_merge: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_merge):
            buffer.append(batch.slice(start, edges_per_merge))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= edges_per_merge:
                yield from _to_star_edges(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffered_rows = [], 0
    if buffer:
        yield from _to_star_edges(pa.Table.from_batches(buffer)).to_batches()


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Return edges with the same connectivity that link each node directly to the smallest node in its component."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    merge_roots(root, src, dst)
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )
