"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance.

An internal node splits its points at the median distance from its vantage point. By the triangle inequality, a query
at distance ``d`` from the vantage point is at least ``|d - radius|`` from any point on the other side of the split.

Random fingerprints are all about 32 bits from any vantage point, so one such lower bound rarely prunes a branch. Each
level therefore measures distance on a different bit field. Bounds from different fields add up, and a branch is pruned
once their sum exceeds the search radius. The number of leaves visited is polynomial in the tree's depth, not its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FIELD_BITS = 5
FIELD_SHIFTS = range(0, 64, FIELD_BITS)


class Leaf(NamedTuple):
    """A leaf holding the points from ``start`` to ``stop``. Leaves are numbered in point order."""

    number: int
    start: int
    stop: int
    level: int


class InternalNode(NamedTuple):
    vantage: np.uint64
    shift: int
    radius: int
    inner: InternalNode | Leaf
    outer: InternalNode | Leaf
    stop: int


class VantageTree:
    """A tree over the distinct ``points``, stored in leaf order. Pass ``level`` to build a subtree of another tree."""

    def __init__(self, points: np.ndarray, leaf_size: int, level: int = 0):
        self.points = np.unique(points)
        self.leaves, self._leaf_size = 0, leaf_size
        self._root = self._grow(0, len(self.points), level)

    def visit(
        self,
        queries: np.ndarray,
        reach: int,
        bounds: np.ndarray | None = None,
        starts: np.ndarray | None = None,
    ) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
        """Yield each leaf that may be within ``reach`` bits of some queries, with their indices and lower bounds.

        A bound of ``b`` in a field is encoded by setting that field's lowest ``b`` bits. A bitwise OR then keeps each
        field's maximum, and the popcount is the lower bound on the distance. With ``starts``, a query skips the leaves
        that end before its start position, so that each pair is searched in one direction only.
        """
        stack = [
            (
                self._root,
                np.arange(len(queries)),
                np.zeros_like(queries) if bounds is None else bounds,
            )
        ]
        while stack:
            node, query_indices, bounds = stack.pop()
            in_range = np.bitwise_count(bounds) <= reach
            if starts is not None:
                in_range &= starts[query_indices] < node.stop
            query_indices = query_indices[in_range]
            bounds = bounds[in_range]
            if not len(query_indices):
                continue
            if isinstance(node, Leaf):
                yield node, query_indices, bounds
                continue
            distances = _field_distances(
                queries[query_indices], node.vantage, node.shift
            )
            radius_offsets = np.arange(FIELD_BITS + 1) - node.radius
            for child, field_bounds in (
                (node.outer, 1 - radius_offsets),
                (node.inner, radius_offsets),
            ):
                masks = ((1 << field_bounds.clip(0)) - 1).astype(
                    np.uint64
                ) << node.shift
                stack.append((child, query_indices, bounds | masks[distances]))

    def matches(
        self,
        queries: np.ndarray,
        reach: int,
        bounds: np.ndarray | None = None,
        starts: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and point indices for the pairs that differ by at most ``reach`` bits."""
        for leaf, query_indices, _ in self.visit(queries, reach, bounds, starts):
            points = self.points[leaf.start : leaf.stop]
            for batch in np.array_split(query_indices, len(query_indices) // 2048 + 1):
                is_match = np.bitwise_count(points[:, None] ^ queries[batch]) <= reach
                point_offsets, query_offsets = np.divmod(
                    np.flatnonzero(is_match), len(batch)
                )
                yield batch[query_offsets], leaf.start + point_offsets

    def _grow(self, start: int, stop: int, level: int) -> InternalNode | Leaf:
        if stop - start <= self._leaf_size:
            self.leaves += 1
            return Leaf(self.leaves - 1, start, stop, level)
        points = self.points[start:stop]
        vantage = points[len(points) // 2]
        distances = np.zeros(1)
        while not distances.any():
            shift = FIELD_SHIFTS[level % len(FIELD_SHIFTS)]
            distances = _field_distances(points, vantage, shift)
            level += 1
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        points[:] = points[np.argsort(distances > radius, kind="stable")]
        split = start + int(cumulative_counts[radius])
        return InternalNode(
            vantage,
            shift,
            radius,
            self._grow(start, split, level),
            self._grow(split, stop, level),
            stop,
        )


def _field_distances(points: np.ndarray, vantage: np.uint64, shift: int) -> np.ndarray:
    return np.bitwise_count(((points ^ vantage) >> shift) & ((1 << FIELD_BITS) - 1))
