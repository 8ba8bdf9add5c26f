"""Approximate nearest neighbors by collision counting (Gan et al., 2012; Huang et al., 2015).

The index is one sorted array per random projection of the unit vectors. A query opens a window around its own
projection in each array, and every row inside a window collides with it once. Rows with enough collisions get their
exact cosine. If the best of those aren't yet within the radius that the windows stand for, the radius grows and the
windows widen in place ("virtual rehashing"). Collisions are counted for many queries at once, by comparing the windows'
ends with each row's place in each array.

Rows are dealt into shards by a hash of their ids. A task builds its shard's arrays once, and blocks of queries stream
past them, so its memory grows neither with the tables nor with the number of equal vectors. A few shards go first, and
what a query finds there limits its radius in all others. Nothing is fitted, and every row is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
)

from tarnworks.functions.numbers import hash_bucket
from tarnworks.llm.packets import group_by_destination
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.matrices import chunk_slices, to_matrix
from tarnworks.session import ship_package
from tarnworks.workspace import scratch_table

# A window reaches this many search radii to each side. About here, near and far rows' collision rates differ most.
BUCKET_WIDTH = 1.5
INITIAL_RADIUS = 0.2
# A radius is never taken as less than this, which covers the rounding of equal vectors' projections.
MIN_RADIUS = 1e-6
SHARDS_PER_PILOT = 8
# Working on this many numbers at once keeps them in a processor's cache.
MAX_CHUNK_ELEMENTS = 1 << 17
# A shard's own rows arrive as this block, before those of the queries.
ROWS = 0


@dataclass(frozen=True)
class SearchPlan:
    """How to search. A true neighbor is found with a chance of at least ``recall``.

    The radius grows by the factor ``growth``. A task holds about ``shard_rows`` rows, and ``block_queries`` queries
    at a time.
    """

    recall: float = 0.95
    projections: int = 64
    growth: float = 1.5
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.recall < 1 or self.growth <= 1:
            raise ValueError(
                "The recall must lie between 0 and 1, and the growth above 1"
            )

    def threshold(self) -> int:
        """The most collisions that a row at the search radius still reaches with the chance ``recall``."""
        collides = math.erf(BUCKET_WIDTH / math.sqrt(2))
        tail = 0.0
        for count in range(self.projections, 1, -1):
            tail += (
                math.comb(self.projections, count)
                * collides**count
                * (1 - collides) ** (self.projections - count)
            )
            if tail >= self.recall:
                return count
        return 1


def find_nearest_neighbors(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    plan: SearchPlan = SearchPlan(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, the row's id and its exact cosine as ``score``, for each query's ``k`` best finds.

    Ids are integers, and ties go to the smaller one. A query gets ``k`` rows, or all if there are fewer. Only vectors
    of equal length are compared. Null ids, and vectors that are null, zero or hold a null or non-finite value, take
    no part. An id that repeats counts once, with its best score.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(rows.sparkSession)
    shards = rows.count() // plan.shard_rows + 1
    blocks = queries.count() // plan.block_queries + 1
    queries, rows = (
        _filter_valid_vectors(table, id_column, vector_column)
        for table in (queries, rows)
    )
    queries = queries.withColumn("block", hash_bucket(["id"], blocks) + 1)
    rows = rows.withColumns({"block": lit(ROWS), "shard": hash_bucket(["id"], shards)})

    def search(asking: DataFrame, first: int, stop: int) -> DataFrame:
        visits = asking.withColumn(
            "shard", explode(sequence(lit(first), lit(stop - 1)))
        )
        both = visits.unionByName(
            rows.filter(col("shard").between(first, stop - 1)), allowMissingColumns=True
        )
        dealt = both.repartitionById(stop - first, "shard").sortWithinPartitions(
            "block"
        )
        return dealt.mapInArrow(
            partial(_search_shard, k, plan, skip_own_id),
            "query_id long, id long, score double",
        )

    def ranked(finds: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return finds.select("query_id", rank.alias("rank"), "id", "score").filter(
            col("rank") <= k
        )

    scouts = math.ceil(shards / SHARDS_PER_PILOT)
    best = ranked(
        search(queries.withColumn("floor", lit(None).cast("double")), 0, scouts)
    )
    if scouts < shards:
        best = scratch_table(best)
        floors = (
            best.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        best = ranked(
            best.drop("rank").union(
                search(keyed_join(queries, floors, ["id"], "left"), scouts, shards)
            )
        )
    return best.withColumnRenamed("id", id_column)


class CollisionIndex:
    """The sorted projection arrays of one shard. ``verified`` counts the exact cosines computed so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, plan: SearchPlan):
        self._ids = np.sort(ids)
        self._vectors = _rescale_vectors(vectors[np.argsort(ids)])
        self._plan = plan
        self._distinct_ids, self._first_rows = np.unique(self._ids, return_index=True)
        self._norms = _lengths(self._vectors)
        self._directions = _directions(plan.projections, vectors.shape[1], plan.seed)
        self._threshold = plan.threshold()
        self.verified = 0

        # Each array is shifted past the one before it, so that one binary search serves them all.
        self._limit = math.sqrt(vectors.shape[1]) + 1
        self._shifts = np.arange(plan.projections)[:, None] * 2 * self._limit
        projected = self._directions @ (self._vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        self._values = (
            np.take_along_axis(projected, order, axis=1) + self._shifts
        ).ravel()
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        own_ids: np.ndarray | None = None,
        floors: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """In parts, the query's number, the id and the cosine of each query's ``k`` best finds.

        A query skips the rows with its own id, and needn't look for any below its floor, unless that is NaN.
        """
        floors = (
            np.full(len(queries), -np.inf)
            if floors is None
            else np.nan_to_num(floors, nan=-np.inf)
        )
        for part in chunk_slices(
            len(queries), max(MAX_CHUNK_ELEMENTS // len(self._ids), 1)
        ):
            waiting = np.ones((len(queries[part]), len(self._ids)), bool)
            if own_ids is not None:
                waiting &= self._ids != own_ids[part, None]
            scores = self._by_id(
                self._widen(_rescale_vectors(queries[part]), k, waiting, floors[part])
            )
            enough = np.maximum(_kth_largest(scores, k), floors[part])
            askers, found = np.nonzero((scores >= enough[:, None]) & (scores > -np.inf))
            yield _top_k_per_query(
                askers + part.start, self._distinct_ids[found], scores[askers, found], k
            )

    def _widen(
        self, queries: np.ndarray, k: int, waiting: np.ndarray, floors: np.ndarray
    ) -> np.ndarray:
        """Each query's cosine with the rows that it has verified by the time its windows are wide enough."""
        norms = _lengths(queries)
        scores = np.full(waiting.shape, -np.inf)
        centers = self._directions @ (queries / norms[:, None]).T
        active = np.arange(len(queries))
        radii = np.where(floors > -np.inf, _cosine_to_distance(floors), INITIAL_RADIUS)
        while len(active):
            frequent = (
                self._collisions(centers[:, active], BUCKET_WIDTH * radii)
                >= self._threshold
            )
            askers, rows = np.nonzero(frequent & waiting[active])
            self.verified += len(rows)
            for part in chunk_slices(
                len(rows), max(MAX_CHUNK_ELEMENTS // 4 // queries.shape[1], 1)
            ):
                asker, row = active[askers[part]], rows[part]
                products = np.einsum(
                    "ij,ij->i",
                    queries.take(asker, axis=0),
                    self._vectors.take(row, axis=0),
                )
                scores[asker, row], waiting[asker, row] = (
                    products / (self._norms[row] * norms[asker]),
                    False,
                )

            needed = _cosine_to_distance(
                np.maximum(_kth_largest(self._by_id(scores[active]), k), floors[active])
            )
            unfinished = (needed > radii) & waiting[active].any(axis=1)
            active = active[unfinished]
            radii = np.minimum(radii * self._plan.growth, needed)[unfinished]
        return scores

    def _collisions(self, centers: np.ndarray, reaches: np.ndarray) -> np.ndarray:
        """Per query and row, in how many arrays the row lies inside the query's window."""
        starts = self._positions(centers - reaches)
        stops = self._positions(centers + reaches)
        counts = np.zeros(
            (len(reaches), len(self._ids)), np.min_scalar_type(len(centers))
        )
        for places, start, stop in zip(
            self._places, starts[:, :, None], stops[:, :, None]
        ):
            # Places are unsigned, so those before the window wrap around and lie beyond it too.
            counts += (places - start < stop - start).view(np.uint8)
        return counts

    def _positions(self, projections: np.ndarray) -> np.ndarray:
        among_all = self._values.searchsorted(
            projections.clip(-self._limit, self._limit) + self._shifts
        )
        return (
            among_all - np.arange(len(projections))[:, None] * len(self._ids)
        ).astype(self._places.dtype)

    def _by_id(self, scores: np.ndarray) -> np.ndarray:
        ids_repeat = len(self._distinct_ids) < len(self._ids)
        return (
            np.maximum.reduceat(scores, self._first_rows, axis=1)
            if ids_repeat
            else scores
        )


def _filter_valid_vectors(
    table: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = table.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    finite = forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return vectors.filter(
        col("id").isNotNull() & finite & exists("vector", lambda x: x != 0)
    )


def _search_shard(
    k: int, plan: SearchPlan, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each query id's best finds. All rows of a query id and of a row id meet in one block, so no pair comes twice."""
    pieces = (
        (block, batch.take(own))
        for batch in batches
        for block, own in group_by_destination(batch["block"].to_numpy())
    )
    indexes = {}
    for block, arriving in groupby(pieces, itemgetter(0)):
        vectors = pa.Table.from_batches([piece for _, piece in arriving])
        finds = []
        for length, own in group_by_destination(
            pc.list_value_length(vectors["vector"]).to_numpy()
        ):
            alike = vectors.take(own)
            ids, matrix = alike["id"].to_numpy(), to_matrix(alike["vector"])
            if block == ROWS:
                indexes[length] = CollisionIndex(ids, matrix, plan)
            elif length in indexes:
                parts = indexes[length].search(
                    matrix, k, ids if skip_own_id else None, alike["floor"].to_numpy()
                )
                finds += [
                    (ids[askers], found, scores) for askers, found, scores in parts
                ]
        if finds:
            yield pa.record_batch(
                [*_top_k_per_query(*map(np.concatenate, zip(*finds)), k)],
                names=["query_id", "id", "score"],
            )


def _directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Random directions, scaled so that a distance projects to itself on average.

    They are orthogonal as far as the dimensions allow, which makes collision counts vary less than independent ones.
    """
    rng = np.random.default_rng(seed)
    width = min(count, dimensions)
    bases = [
        np.linalg.qr(rng.normal(size=(dimensions, width))).Q.T
        for _ in range(math.ceil(count / width))
    ]
    return np.vstack(bases)[:count] * math.sqrt(dimensions)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, which keeps squares from overflowing and changes no digit of a cosine."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, MIN_RADIUS**2))


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    return (
        np.sort(scores)[:, -k]
        if k <= scores.shape[1]
        else np.full(len(scores), -np.inf)
    )


def _top_k_per_query(
    askers: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Each asker's ``k`` distinct ids with the highest scores, ties to the smaller id."""
    order = np.lexsort((-scores, ids, askers))
    order = np.delete(
        order,
        np.flatnonzero((np.diff(askers[order]) == 0) & (np.diff(ids[order]) == 0)) + 1,
    )
    order = order[np.lexsort((-scores[order], askers[order]))]
    kept = order[np.arange(len(order)) - askers[order].searchsorted(askers[order]) < k]
    return askers[kept], ids[kept], scores[kept]
