"""Perplexity scoring: shuffle tokens to the grid cells that hold their bigrams, then aggregate the scores per text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, octet_length, sequence, size, xxhash64

from tarnworks.functions.numbers import literal_array
from tarnworks.llm.columns import as_text
from tarnworks.llm.packets import (
    Packet,
    Router,
    coalesce_arrays,
    reduce_packets,
    transform_packets,
    map_to_packets,
    split_at_kind,
)
from tarnworks.llm.perplexity.fitting import LanguageModel, ModelSummary
from tarnworks.llm.perplexity.grid import (
    END_TOKEN,
    PacketKind,
    PairRouter,
    blocks,
    find,
    replicate_to_cells,
    word_hashes,
    word_keys,
)
from tarnworks.llm.perplexity.seating import Cell
from tarnworks.session import ship_package

BYTES_PER_TOKEN = 6
SUMS_PER_MERGE = 1 << 18
# Log probabilities are summed in fixed point, as multiples of this unit, so totals don't depend on merge order.
LOG_UNIT = 2.0**-32
KEY_COLUMNS = ["digest", "size"]
SUM_COLUMNS = ["copies", "n_tokens", "n_known", "base_score", "score"]


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` of each row.

    ``score`` is the log10 probability of the whole text, including its end token. ``base_score`` is the same under a
    unigram model with add-one smoothing, and ``n_known`` counts the in-vocabulary tokens. A null text is treated as
    empty and so has one token. Duplicate rows are preserved, and ids may be null.
    """
    spark = documents.sparkSession
    summary = model.summary
    ship_package(spark)
    texts_df = documents.select(
        col(id_column).alias("id"), as_text(text_column).alias("text")
    )
    texts_df = texts_df.withColumns(
        {"digest": xxhash64("id", "text"), "size": octet_length("text").cast("long")}
    )
    target_tasks = (
        (texts_df.agg(F.sum(col("size") + 1)).first()[0] or 0)
        / BYTES_PER_TOKEN
        / summary.tokens_per_cell
    )
    token_router = PairRouter(
        spark, PacketKind.TOKENS, summary.side, _allocate_lanes(model, target_tasks)
    )
    score_router = _TextRouter(
        PacketKind.SCORES, max(summary.side, math.ceil(target_tasks))
    )

    tokens_df = token_router.forwarded(
        map_to_packets(
            texts_df.drop("id"), partial(_route_tokens, token_router, model.common)
        )
    )
    end_key = word_keys(word_hashes([END_TOKEN]), model.common.value)[0]
    score_lane = partial(_score_lane, summary, end_key, token_router, score_router)
    partial_sums_df = score_router.forwarded(
        transform_packets(
            tokens_df.unionByName(_replicate_model_to_lanes(model, token_router)),
            score_lane,
            token_router.places,
        )
    )
    schema_fields = [f"{name} long" for name in KEY_COLUMNS] + [
        f"{name} double" for name in SUM_COLUMNS
    ]
    totals_df = reduce_packets(
        partial_sums_df, _aggregate_bucket, ", ".join(schema_fields)
    )

    count_columns = {
        name: (col(name) / col("copies")).cast("long")
        for name in ("n_tokens", "n_known")
    }
    score_columns = {
        name: col(name) / col("copies") * LOG_UNIT for name in ("base_score", "score")
    }
    scored_df = (
        texts_df.drop("text")
        .join(totals_df, KEY_COLUMNS)
        .withColumns(count_columns | score_columns)
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scored_df.select(
        col("id").alias(id_column), *count_columns, *score_columns, perplexity
    )


class _TextRouter(Router):
    def place_of(self, digests: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return digests % self.places


def _allocate_lanes(model: LanguageModel, target_tasks: float) -> np.ndarray:
    """Return the number of lanes (tasks) for each cell, splitting about ``target_tasks`` by training token count.

    A cell needs several lanes if a very frequent bigram skews it, or if the input is much larger than the training set.
    """
    training_tokens = np.ones(model.summary.side**2)
    cell_loads = (
        model.pairs.filter(size("sums") > 0)
        .select("place", col("sums")[0].alias("tokens"))
        .toArrow()
    )
    training_tokens[cell_loads["place"].to_numpy()] += cell_loads["tokens"].to_numpy()
    return np.maximum(
        1, np.round(target_tasks * training_tokens / training_tokens.sum())
    ).astype(np.int64)


def _replicate_model_to_lanes(model: LanguageModel, route: PairRouter) -> DataFrame:
    """Replicate the model data that each cell needs for prediction to all of that cell's lanes."""
    sweeps = model.summary.sampled_sweeps
    lane_offsets = literal_array(route.first_lanes.value)
    stripes_df = reduce(
        DataFrame.union, [model.words, *model.totals[sweeps.start - 1 : sweeps.stop]]
    )
    cell = col("place").cast("int")
    lane = explode(sequence(lane_offsets[cell], lane_offsets[cell + 1] - 1))
    return model.pairs.union(
        replicate_to_cells(stripes_df, model.summary.side)
    ).withColumn("place", lane)


def _route_tokens(
    route: PairRouter, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Packet]:
    for rows, block in blocks(batches, common.value):
        text_keys = (
            np.repeat(rows[key].to_numpy(), block.per_text) for key in KEY_COLUMNS
        )
        yield from route.post(
            block.words[block.contexts], block.words[block.dishes], *text_keys
        )


class _Predictor:
    """Predictive probabilities for one cell. Each lookup array has an extra last entry for keys unseen in training."""

    def __init__(self, summary: ModelSummary, cell: Cell):
        prior = summary.prior
        parents = summary.parents
        sweeps = summary.sampled_sweeps
        vocab_size = summary.vocabulary + 1
        self._row, context_counts = cell.read(PacketKind.CONTEXT_WORDS, 2)
        self._column, word_counts = cell.read(PacketKind.DISH_WORDS, 2)
        self._seats = np.append(context_counts, 0) + prior.strength
        self._base_scores = np.log10(
            (np.append(word_counts, 0) + 1) / (summary.tokens + vocab_size)
        )

        singleton_pairs = np.cumsum(*cell.read(PacketKind.SINGLE_PAIRS, 1))
        repeated_pairs, pair_counts = cell.repeated_pairs()
        mean_tables = sum(
            cell.reseat(sweep - 1, parents[sweep - 1])[2] for sweep in sweeps
        ) / len(sweeps)
        insert_indices = np.searchsorted(singleton_pairs, repeated_pairs)
        self._pairs = np.insert(singleton_pairs, insert_indices, repeated_pairs)
        singleton_weights = np.append(
            np.full(len(singleton_pairs), 1 - prior.discount), 0
        )
        self._weights = np.insert(
            singleton_weights,
            insert_indices,
            pair_counts - prior.discount * mean_tables,
        )

        self._samples = []
        for sweep in sweeps:
            _, tables = cell.read(PacketKind.CONTEXT_TOTALS, 2, sweep)
            _, parent_customers, parent_tables = cell.read(
                PacketKind.DISH_TOTALS, 3, sweep
            )
            base_mass = (
                prior.strength + prior.discount * parents[sweep].tables
            ) / vocab_size
            discounted_counts = np.append(
                parent_customers - prior.discount * parent_tables, 0
            )
            parent_probs = (discounted_counts + base_mass) / (
                prior.strength + parents[sweep].customers
            )
            backoff_weights = (
                prior.strength + prior.discount * np.append(tables, 0)
            ) / len(sweeps)
            self._samples.append((backoff_weights, parent_probs))

    def sums(self, packet: Packet, end: int) -> list[np.ndarray]:
        """Return the ``KEY_COLUMNS`` and partial ``SUM_COLUMNS`` of each text with tokens in the packet.

        Each occurrence of the ``end`` token counts as one copy of a text.
        """
        contexts, context_codes, words, word_codes, token_counts, digests, sizes = (
            packet.arrays()
        )
        context_idx = find(self._row, contexts)[context_codes]
        word_idx = find(self._column, words)[word_codes]
        pairs, pair_codes = np.unique(
            context_idx * (len(self._column) + 1) + word_idx, return_inverse=True
        )
        backoff_mass = sum(
            backoff_weights[context_idx] * parent_probs[word_idx]
            for backoff_weights, parent_probs in self._samples
        )
        probs = (
            self._weights[find(self._pairs, pairs)][pair_codes] + backoff_mass
        ) / self._seats[context_idx]

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return (
                np.add.reduceat(
                    values, np.cumsum(token_counts) - token_counts, dtype=float
                )
                .round()
                .astype(np.int64)
            )

        is_end = (words == end)[word_codes]
        is_known = word_idx < len(self._column)
        log_probs = self._base_scores[word_idx] / LOG_UNIT, np.log10(probs) / LOG_UNIT
        return [
            digests,
            sizes,
            sum_by_text(is_end),
            token_counts,
            sum_by_text(is_known),
            *map(sum_by_text, log_probs),
        ]


def _score_lane(
    summary: ModelSummary,
    end: int,
    outward: PairRouter,
    back: Router,
    lane: int,
    mail: Iterator[Packet],
) -> Iterator[Packet]:
    model_packets, token_packets = split_at_kind(mail, PacketKind.TOKENS)
    predictor = _Predictor(
        summary, Cell(outward.cell_of(lane), summary.side, summary.prior, model_packets)
    )
    for columns in coalesce_arrays(
        (predictor.sums(packet, end) for packet in token_packets), SUMS_PER_MERGE
    ):
        yield from back.post(*columns)


def _aggregate_bucket(_: int, mail: Iterator[Packet]) -> list[pa.RecordBatch]:
    totals = []
    for digests, sizes, *sums in coalesce_arrays(
        map(Packet.arrays, mail), SUMS_PER_MERGE
    ):
        partial_sums = pa.table(
            [digests, sizes, *(column.astype(float) for column in sums)],
            KEY_COLUMNS + SUM_COLUMNS,
        )
        by_text = pa.concat_tables([*totals, partial_sums]).group_by(
            KEY_COLUMNS, use_threads=False
        )
        totals = [
            by_text.aggregate([(name, "sum") for name in SUM_COLUMNS]).rename_columns(
                KEY_COLUMNS + SUM_COLUMNS
            )
        ]
    return totals[0].to_batches()
