"""Aggregate word and bigram counts into the grid, and fit the model with Gibbs sweeps."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size

from tarnworks.llm.columns import as_text
from tarnworks.llm.packets import (
    Packet,
    group_by_destination,
    coalesce_arrays,
    transform_packets,
    map_to_packets,
    split_at_kind,
)
from tarnworks.llm.perplexity.grid import (
    PacketKind,
    PairRouter,
    blocks,
    find,
    sum_by_key,
    replicate_to_cells,
    word_keys,
)
from tarnworks.llm.perplexity.seating import (
    PARENT_TABLES,
    Cell,
    ParentRestaurant,
    Prior,
    sample_context_intensities,
    sample_table_counts,
    sample_parent_weights,
)
from tarnworks.session import ship_package
from tarnworks.workspace import scratch_table

MIN_GRID_SIZE = 4
WORDS_PER_BATCH = 1 << 20
# One word in a stripe uses about as much task memory as this many tokens in a cell.
TOKENS_PER_WORD = 4
# A word is common if its frequency exceeds one in this many tokens, which caps the common-word hashes at 32 MB.
COMMON_WORD_INVERSE_FREQUENCY = 1 << 22


@dataclass(frozen=True)
class ModelSummary:
    """Lightweight model metadata needed by every task.

    ``parents`` has one entry per sweep, and ``sampled_sweeps`` are the sweeps whose predictions are averaged.
    """

    prior: Prior
    side: int
    tokens: int
    vocabulary: int
    tokens_per_cell: int
    parents: Sequence[ParentRestaurant]
    sampled_sweeps: range


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, stored as packet tables in the shared scratch directory.

    ``words`` and each sweep's ``totals`` are keyed by stripe, and ``pairs`` by cell.
    """

    summary: ModelSummary
    common: Broadcast[np.ndarray]
    words: DataFrame
    totals: Sequence[DataFrame]
    pairs: DataFrame


def fit_language_model(
    documents: DataFrame,
    prior: Prior = Prior(),
    *,
    text_column: str = "text",
    burn_in: int = 3,
    samples: int = 3,
    tokens_per_cell: int = 4_000_000,
) -> LanguageModel:
    """Fit the model on the full text of every row. Nulls are treated as empty text, and duplicate rows all count.

    Sampling starts with one table per bigram, discards ``burn_in`` sweeps and keeps the next ``samples``. The result
    depends only on the texts and these arguments, not on row order or partitioning. With empty input, every token
    has probability 1.

    Each task needs about ``100 * tokens_per_cell`` bytes. Larger cells mean fewer copies of the vocabulary.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("There must be at least one sample, and no negative burn-in")
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(as_text(text_column).alias("text"))
    word_counts = _materialize(
        texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    vocab_size, num_tokens = word_counts.agg(
        count("*"), coalesce(F.sum("n"), lit(0))
    ).first()
    side = math.ceil(
        max(
            MIN_GRID_SIZE,
            math.sqrt(num_tokens / tokens_per_cell),
            TOKENS_PER_WORD * vocab_size / tokens_per_cell,
        )
    )
    common = (
        word_counts.filter(
            col("n") > max(1, num_tokens / COMMON_WORD_INVERSE_FREQUENCY)
        )
        .select("word")
        .toArrow()["word"]
        .to_numpy()
    )
    common = spark.sparkContext.broadcast(np.sort(common))

    words = _materialize(
        transform_packets(
            map_to_packets(word_counts, partial(_route_words_to_stripes, side, common)),
            _sort_stripe,
        )
    )
    words = words.union(words.withColumn("kind", lit(int(PacketKind.DISH_WORDS))))
    router = PairRouter(spark, PacketKind.COUNTS, side)
    counts = router.forwarded(
        map_to_packets(texts, partial(_count_pairs, router, common))
    ).union(replicate_to_cells(words, side))
    cells = _materialize(
        transform_packets(counts, partial(_count_cell, side, prior), tasks=side**2),
        partition_by="kind",
    )

    def filter_by_kind(*kinds: PacketKind) -> DataFrame:
        return cells.filter(col("kind").isin(*map(int, kinds)))

    totals, parents = [], []
    table_counts = filter_by_kind(PacketKind.CONTEXT_TOTALS, PacketKind.DISH_TOTALS)
    for sweep in range(burn_in + samples + 1):
        if sweep:
            totals_and_requests = totals[-1].union(
                filter_by_kind(PacketKind.CONTEXT_NEEDS, PacketKind.DISH_NEEDS)
            )
            factors = transform_packets(
                totals_and_requests,
                partial(_serve_factor_requests, prior, sweep - 1, parents[-1]),
            )
            pairs_and_factors = filter_by_kind(PacketKind.REPEATED_PAIRS).union(factors)
            table_counts = totals[0].union(
                transform_packets(
                    pairs_and_factors,
                    partial(_resample_extra_tables, side, prior, sweep - 1),
                )
            )
        totals.append(
            _materialize(
                transform_packets(
                    table_counts,
                    partial(
                        _aggregate_stripe,
                        prior,
                        sweep,
                        parents[-1].rate if sweep else 0.0,
                    ),
                )
            )
        )
        per_stripe = [
            sums
            for (sums,) in totals[-1].filter(size("sums") > 0).select("sums").collect()
        ]
        sums = [
            math.fsum(stripe_sums[i] for stripe_sums in per_stripe) for i in range(3)
        ]
        parents.append(ParentRestaurant.drawn(prior, sweep, vocab_size + 1, *sums))

    summary = ModelSummary(
        prior,
        side,
        num_tokens,
        vocab_size,
        tokens_per_cell,
        parents,
        range(burn_in + 1, len(totals)),
    )
    return LanguageModel(
        summary,
        common,
        words,
        totals,
        filter_by_kind(PacketKind.SINGLE_PAIRS, PacketKind.REPEATED_PAIRS),
    )


def _materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    return scratch_table(df, partition_by, release_shuffles=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, block in blocks(batches, common=np.zeros(0, np.int64)):
        yield pa.record_batch({"word": block.words, "n": np.bincount(block.dishes)})


def _route_words_to_stripes(
    side: int, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Packet]:
    chunks = (
        (word_keys(batch["word"].to_numpy(), common.value), batch["n"].to_numpy())
        for batch in batches
    )
    for words, counts in coalesce_arrays(chunks, WORDS_PER_BATCH):
        for stripe, indices in group_by_destination(words % side):
            yield Packet.of(
                stripe, PacketKind.CONTEXT_WORDS, words[indices], counts[indices]
            )


def _sort_stripe(stripe: int, mail: Iterator[Packet]) -> Iterator[Packet]:
    words, counts = map(np.concatenate, zip(*map(Packet.arrays, mail)))
    order = np.argsort(words)
    yield Packet.of(stripe, PacketKind.CONTEXT_WORDS, words[order], counts[order])


def _count_pairs(
    route: PairRouter, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Packet]:
    """Pre-aggregate each block's bigram counts before the shuffle."""
    for _, block in blocks(batches, common.value):
        pairs, counts = np.unique(
            block.contexts.astype(np.int64) * len(block.words) + block.dishes,
            return_counts=True,
        )
        contexts, dishes = np.divmod(pairs, len(block.words))
        yield from route.post(block.words[contexts], block.words[dishes], counts)


def _count_cell(
    side: int, prior: Prior, place: int, mail: Iterator[Packet]
) -> Iterator[Packet]:
    """Aggregate a cell's bigram counts, keyed by pair ids derived from the words' positions.

    Emits the distinct bigrams, the initial totals at one table per bigram, and the cell's factor requests.
    """
    stripe_packets, count_packets = split_at_kind(mail, PacketKind.COUNTS)
    cell = Cell(place, side, prior, stripe_packets)
    context_keys = cell.read(PacketKind.CONTEXT_WORDS, 2)[0]
    dish_keys = cell.read(PacketKind.DISH_WORDS, 2)[0]

    def decode_pair_counts(packet: Packet) -> tuple[np.ndarray, np.ndarray]:
        contexts, context_codes, dishes, dish_codes, run_lengths, counts = (
            packet.arrays()
        )
        pair_ids = (
            find(context_keys, contexts)[context_codes] * (len(dish_keys) + 1)
            + find(dish_keys, dishes)[dish_codes]
        )
        return pair_ids, np.repeat(counts, run_lengths)

    pairs, counts = sum_by_key(map(decode_pair_counts, count_packets))
    is_singleton = counts == 1
    yield Packet.of(
        place, PacketKind.SINGLE_PAIRS, np.diff(pairs[is_singleton], prepend=0)
    )
    yield Packet.of(
        place,
        PacketKind.REPEATED_PAIRS,
        np.diff(pairs[~is_singleton], prepend=0),
        counts[~is_singleton],
        sums=[counts.sum()],
    )
    yield from _route_totals_to_stripes(
        cell, *np.divmod(pairs, len(dish_keys) + 1), tables=None
    )
    requested_words = np.divmod(pairs[~is_singleton], len(dish_keys) + 1)
    for stripe, kind, words in zip(
        (cell.row, cell.column),
        (PacketKind.CONTEXT_NEEDS, PacketKind.DISH_NEEDS),
        requested_words,
    ):
        if len(words):
            yield Packet.of(
                stripe,
                kind,
                np.diff(np.flatnonzero(np.bincount(words)), prepend=0),
                step=place,
            )


def _serve_factor_requests(
    prior: Prior,
    after_sweep: int,
    parent: ParentRestaurant,
    stripe: int,
    mail: Iterator[Packet],
) -> Iterator[Packet]:
    """Sample a stripe's factors, and send each cell only the factors for words in its repeated bigrams."""
    totals, requests = split_at_kind(mail, PacketKind.CONTEXT_NEEDS)
    totals = {packet.kind: packet.arrays()[1:] for packet in totals}
    intensities = sample_context_intensities(
        prior, after_sweep, stripe, *totals[PacketKind.CONTEXT_TOTALS]
    )
    shares = parent.shares(
        sample_parent_weights(
            prior, after_sweep, stripe, *totals[PacketKind.DISH_TOTALS]
        )
    )
    responses = {
        PacketKind.CONTEXT_NEEDS: (PacketKind.CONTEXT_FACTORS, intensities),
        PacketKind.DISH_NEEDS: (PacketKind.DISH_FACTORS, shares),
    }
    for request in requests:
        kind, factors = responses[request.kind]
        yield Packet.of(
            request.step,
            kind,
            factors[np.cumsum(*request.arrays())].view(np.int64),
            sums=[len(factors)],
        )


def _resample_extra_tables(
    side: int, prior: Prior, after_sweep: int, place: int, mail: Iterator[Packet]
) -> Iterator[Packet]:
    """Resample a cell's table counts and emit their totals, excluding each bigram's first table."""
    cell = Cell(place, side, prior, list(mail))
    contexts, dishes, tables = cell.reseat_as_told(after_sweep)
    return _route_totals_to_stripes(cell, contexts, dishes, tables - 1)


def _route_totals_to_stripes(
    cell: Cell, contexts: np.ndarray, dishes: np.ndarray, tables: np.ndarray | None
) -> Iterator[Packet]:
    for stripe, kind, words in (
        (cell.row, PacketKind.CONTEXT_TOTALS, contexts),
        (cell.column, PacketKind.DISH_TOTALS, dishes),
    ):
        totals = np.bincount(words, tables)
        positions = np.flatnonzero(totals)
        yield Packet.of(stripe, kind, np.diff(positions, prepend=0), totals[positions])


def _aggregate_stripe(
    prior: Prior, sweep: int, rate: float, stripe: int, mail: Iterator[Packet]
) -> Iterator[Packet]:
    """Sum a stripe's table counts by context and by dish.

    The per-dish totals are the parent restaurant's customer counts, from which its tables are resampled at ``rate``.
    """
    for kind, packets in groupby(mail, attrgetter("kind")):
        totals = np.zeros(0, np.int64)
        for deltas, counts, *_ in map(Packet.arrays, packets):
            positions = np.cumsum(deltas)
            totals = np.pad(
                totals, (0, max(0, positions.max(initial=-1) + 1 - len(totals)))
            )
            totals[positions] += counts
        deltas = np.diff(np.arange(len(totals)), prepend=0)
        if kind == PacketKind.CONTEXT_TOTALS:
            yield Packet.of(stripe, kind, deltas, totals, step=sweep)
            continue
        rng = prior.generator(PARENT_TABLES, sweep, stripe)
        tables = sample_table_counts(
            totals, np.full(len(totals), rate), prior.discount, rng
        )
        sums = [
            totals.sum(),
            tables.sum(),
            sample_parent_weights(prior, sweep, stripe, totals, tables).sum(),
        ]
        yield Packet.of(stripe, kind, deltas, totals, tables, step=sweep, sums=sums)
