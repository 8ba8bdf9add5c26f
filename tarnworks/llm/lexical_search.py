"""Exact BM25 ranking over an inverted index, using term-at-a-time accumulator pruning (Moffat and Zobel, 1996).

The index is partitioned by document into shards of bounded size, each built in the task that reads its texts. Building
it therefore needs no shuffle, and even the most frequent term has only short posting lists. A search shuffles only the
posting lists of the query terms. Each block of queries is evaluated against each shard, which emits its local top-k
documents per query. Scores are integers, so they don't depend on the order in which terms are summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    floor,
    isnull,
    lit,
    ln,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnworks.functions.numbers import hash_bucket
from tarnworks.llm.columns import as_text, ascii_lower
from tarnworks.llm.texts import (
    EncodedWords,
    build_translation_table,
    bytes_to_texts,
    rebatch,
    texts_to_bytes,
)
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.session import ship_package
from tarnworks.workspace import scratch_table_with_count, scratch_table

# A term is a run of ASCII letters, ASCII digits and any non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTE_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

POSTING_DTYPE = np.dtype([("place", "<u2"), ("occurrences", "<u4")])
MAX_SHARD_DOCUMENTS = 1 << 16
SHARD_BYTES = 16 << 20
QUERY_TERMS_PER_BLOCK = 1 << 17


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``saturation`` is k1 in tenths, and ``length_weight`` is b (length normalization) in percent."""

    saturation: int = 8
    length_weight: int = 90

    def __post_init__(self):
        if self.saturation < 0 or not 0 <= self.length_weight <= 100:
            raise ValueError(
                "The saturation can't be negative, and the weight of length is a percentage"
            )

    def length_factors(
        self, lengths: Sequence[int], num_documents: int, terms: int
    ) -> np.ndarray:
        """Return each length's normalization factor, which is 100 at the mean length ``terms / num_documents``."""
        weight = self.length_weight
        return np.array(
            [
                100 - weight + weight * length * num_documents // terms
                for length in lengths
            ],
            np.int64,
        )

    def impacts(
        self, term_frequencies: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the term-frequency component of each document's score, in millionths of the term's weight."""
        return (
            1_000_000_000
            * term_frequencies
            // (1000 * term_frequencies + self.saturation * length_factors)
        )


class Postings(NamedTuple):
    """A term's posting list within one shard.

    ``places`` are ascending document positions, ``gains`` their score contributions, and ``bound`` the maximum gain.
    """

    places: np.ndarray
    gains: np.ndarray
    bound: int


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index held in a single DataFrame, which can be persisted and reloaded.

    Each ``shard`` has one row per ``term``, with its document frequency (``documents``) and packed ``postings``.
    It also has a metadata row with a null term, holding its documents' ``ids`` and ``lengths`` and the shard totals.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LexicalIndex:
        """Index the full text of each row, with ASCII lowercasing. Duplicate rows count as separate documents.

        Null texts and texts with no terms are ignored, including in the corpus statistics.
        """
        ship_package(documents.sparkSession)
        texts = documents.select(
            documents[id_column].alias("id"),
            as_text(documents[text_column]).alias("text"),
        )
        schema = StructType.fromDDL(
            "shard long, term string, documents long, postings binary, terms long, lengths array<long>, "
            f"ids array<{texts.schema['id'].dataType.simpleString()}>"
        )
        return cls(
            scratch_table(
                texts.mapInArrow(
                    partial(
                        _build_inverted_index, shard_bytes, to_arrow_schema(schema)
                    ),
                    schema,
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        scoring: Bm25 = Bm25(),
        *,
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each query's top ``k`` documents with a positive score, as query id, ``rank``, ``doc_id``, ``score``.

        Ties are broken by ascending document id, nulls last. Query terms are deduplicated. Rows with the same id,
        including null, are merged into one query. A query with no indexed terms returns no rows.
        """
        if k < 1:
            raise ValueError("k must be positive")
        shards = self.rows.where(isnull("term"))
        num_documents, num_terms = (
            total or 0
            for total in shards.agg(F.sum("documents"), F.sum("terms")).first()
        )

        tokens = regexp_extract_all(
            ascii_lower(as_text(queries[text_column])), lit(TERM_PATTERN), 0
        )
        query_terms = queries.select(
            queries[id_column].alias("query"), explode(tokens).alias("term")
        ).distinct()
        query_terms, num_query_terms = scratch_table_with_count(query_terms)
        num_blocks = max(math.ceil(num_query_terms / QUERY_TERMS_PER_BLOCK), 1)
        weighted_terms = scratch_table(
            self._weighted(query_terms, num_documents).withColumn(
                "block", hash_bucket(["query"], num_blocks)
            )
        )

        rarest_first = sort_array(collect_list(struct("holders", "term")))["term"]
        by_query = weighted_terms.groupBy("block", "query").agg(
            rarest_first.alias("terms")
        )
        by_block = by_query.groupBy("block").agg(
            collect_list(struct("query", "terms")).alias("queries")
        )
        block_ids = explode(sequence(lit(0), lit(num_blocks - 1))).alias("block")
        tiles = keyed_join(
            shards.select("shard", "ids", "lengths", block_ids),
            materialize_for_join(by_block),
            ["block"],
        )
        block_terms = materialize_for_join(
            weighted_terms.select("term", "block", "weight").distinct()
        )
        posting_lists = keyed_join(
            self.rows.select("shard", "term", "postings"), block_terms, ["term"]
        )

        doc_id = (
            lit(None).cast(self.rows.schema["ids"].dataType.elementType).alias("doc_id")
        )
        schema = query_terms.select(
            "query", doc_id, lit(None).cast("long").alias("score")
        ).schema
        search_tile = partial(
            _search_tile,
            k,
            scoring,
            (num_documents, num_terms),
            to_arrow_schema(schema),
        )
        cogrouped = _group_by_tile(tiles).cogroup(_group_by_tile(posting_lists))
        hits = cogrouped.applyInArrow(
            lambda tile, postings: search_tile(tile, postings), schema
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), asc_nulls_last("doc_id"))
        )
        ranked = hits.withColumn("rank", rank).where(col("rank") <= k)
        return ranked.select(col("query").alias(id_column), "rank", "doc_id", "score")

    def _weighted(self, query_terms: DataFrame, num_documents: int) -> DataFrame:
        """Add each term's corpus document frequency (``holders``) and IDF (``weight``), keeping positive weights."""
        distinct_terms = materialize_for_join(query_terms.select("term").distinct())
        shard_frequencies = keyed_join(
            self.rows.select("term", "documents"), distinct_terms, ["term"], "left_semi"
        )
        doc_frequencies = shard_frequencies.groupBy("term").agg(
            F.sum("documents").alias("holders")
        )
        idf = floor(1000 * ln(lit(2.0 * num_documents + 2) / (2 * col("holders") + 1)))
        return keyed_join(
            query_terms,
            doc_frequencies.withColumn("weight", idf).where("weight > 0"),
            ["term"],
        )


def accumulate_scores(
    posting_lists: Sequence[Postings], num_documents: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending positions and exact scores for a shard's candidates, which include the top ``k`` and all ties.

    ``posting_lists`` are ordered rarest term first. Every document in them gets an accumulator until the upper bounds
    of the remaining lists sum to less than the k-th best partial score. After that, the lists are only probed for
    candidates that can still reach that score.
    """
    remaining_bound = sum(postings.bound for postings in posting_lists)
    remaining_lists = iter(posting_lists)
    accumulators = np.zeros(num_documents, np.int64)
    is_candidate = np.zeros(num_documents, bool)
    candidates = np.empty(0, np.int64)
    for postings in remaining_lists:
        candidates = np.concatenate(
            [candidates, postings.places[~is_candidate[postings.places]]]
        )
        is_candidate[postings.places] = True
        accumulators[postings.places] += postings.gains
        remaining_bound -= postings.bound
        if remaining_bound < _kth_largest(accumulators[candidates], k):
            break

    candidates.sort()
    scores = accumulators[candidates]
    for postings in remaining_lists:
        can_reach_top_k = scores + remaining_bound >= _kth_largest(scores, k)
        candidates = candidates[can_reach_top_k]
        scores = scores[can_reach_top_k]
        indices = np.minimum(
            postings.places.searchsorted(candidates), len(postings.places) - 1
        )
        scores += np.where(
            postings.places[indices] == candidates, postings.gains[indices], 0
        )
        remaining_bound -= postings.bound
    return candidates, scores


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0


def _group_by_tile(df: DataFrame):
    tile = concat_ws("/", "shard", "block")
    return df.withColumn("tile", tile).drop("shard", "block").groupBy("tile")


def _build_inverted_index(
    shard_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(shard: int, num_rows: int, **columns) -> pa.RecordBatch:
        columns["shard"] = np.full(num_rows, shard)
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in schema
            ],
            schema=schema,
        )

    first_shard = TaskContext.get().partitionId() << 32
    for shard, batch in enumerate(
        rebatch(batches, shard_bytes, MAX_SHARD_DOCUMENTS), first_shard
    ):
        batch, num_documents = batch.sort_by("id"), len(batch)
        text_bytes, text_offsets = texts_to_bytes(batch["text"])
        words = EncodedWords.of(
            bytes_to_texts(TERM_BYTE_TABLE[text_bytes], text_offsets)
        )
        if not len(words.codes):
            continue
        term_doc_keys, term_frequencies = np.unique(
            words.codes.astype(np.int64) * num_documents + words.owners(),
            return_counts=True,
        )
        postings = np.empty(len(term_doc_keys), POSTING_DTYPE)
        postings["place"], postings["occurrences"] = (
            term_doc_keys % num_documents,
            term_frequencies,
        )
        term_offsets = term_doc_keys.searchsorted(
            np.arange(len(words.vocabulary) + 1) * num_documents
        )
        packed = bytes_to_texts(
            postings.view(np.uint8), term_offsets * POSTING_DTYPE.itemsize, pa.binary()
        )
        yield build_batch(
            shard,
            len(packed),
            term=words.vocabulary,
            documents=np.diff(term_offsets),
            postings=packed,
        )
        totals = {
            "documents": [np.count_nonzero(words.per_text)],
            "terms": [len(words.codes)],
        }
        ids = pa.ListArray.from_arrays([0, num_documents], batch["id"])
        yield build_batch(
            shard, 1, lengths=[words.per_text.tolist()], ids=ids, **totals
        )


def _search_tile(
    k: int,
    scoring: Bm25,
    corpus: tuple[int, int],
    schema: pa.Schema,
    tile: pa.Table,
    terms: pa.Table,
) -> pa.Table:
    """Return one shard's top ``k`` documents for each query in one block. Document positions are in id order."""
    if not tile.num_rows or not terms.num_rows:
        return schema.empty_table()
    ids = tile["ids"][0].values
    queries = tile["queries"][0].values
    postings_by_term = _unpack_postings(
        terms, scoring, scoring.length_factors(tile["lengths"][0].as_py(), *corpus)
    )
    query_indices = []
    top_positions = []
    top_scores = []
    for query_index, query_terms in enumerate(queries.field("terms").to_pylist()):
        positions, scores = accumulate_scores(
            [
                postings_by_term[term]
                for term in query_terms
                if term in postings_by_term
            ],
            len(ids),
            k,
        )
        top_k = np.argsort(-scores, kind="stable")[: min(k, np.count_nonzero(scores))]
        query_indices.append(np.full(len(top_k), query_index))
        top_positions.append(positions[top_k])
        top_scores.append(scores[top_k])
    query_indices, positions, scores = map(
        np.concatenate, (query_indices, top_positions, top_scores)
    )
    return pa.table(
        [queries.field("query").take(query_indices), ids.take(positions), scores],
        schema=schema,
    )


def _unpack_postings(
    terms: pa.Table, scoring: Bm25, length_factors: np.ndarray
) -> dict[str, Postings]:
    packed = terms["postings"].to_pylist()
    postings = np.frombuffer(b"".join(packed), POSTING_DTYPE)
    offsets = np.cumsum([0, *map(len, packed)]) // POSTING_DTYPE.itemsize
    positions = postings["place"].astype(np.int64)
    impacts = scoring.impacts(
        postings["occurrences"].astype(np.int64), length_factors[positions]
    )
    gains = impacts * np.repeat(terms["weight"].to_numpy(), np.diff(offsets))
    term_entries = zip(
        terms["term"].to_pylist(),
        pairwise(offsets),
        np.maximum.reduceat(gains, offsets[:-1]).tolist(),
    )
    return {
        term: Postings(positions[start:stop], gains[start:stop], bound)
        for term, (start, stop), bound in term_entries
    }
