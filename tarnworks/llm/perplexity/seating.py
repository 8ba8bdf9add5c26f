"""Blocked Gibbs sampling of Chinese restaurant process seating arrangements.

Predictions depend on a seating only through the table count of each dish (word), so only those counts are sampled. Two
auxiliary variables make the dishes conditionally independent: an intensity ``Gamma(strength / discount + tables)`` for
each restaurant (context), and the parent's distribution over dishes. Given their product ``rate``, a dish with ``c``
customers has ``t`` tables with probability proportional to ``S(c, t) * (discount * rate) ** t``, where ``S`` are the
generalized Stirling numbers. A sweep can therefore resample all grid cells in parallel, shuffling only per-word totals.

Every draw is seeded by its sweep and its partition. Task retries are therefore deterministic, and scoring can
reproduce a draw from the previous sweep's totals, so seatings are never persisted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tarnworks.llm.packets import Packet, group_by_destination
from tarnworks.llm.perplexity.crowds import NODES, sample_large_table_counts
from tarnworks.llm.perplexity.grid import PacketKind
from tarnworks.operators.matrices import product_chunk_slices

# Stirling numbers are precomputed up to this many customers. The cost is quadratic in the customer count, so larger
# counts compute only the values that a draw needs. Both code paths sample from the same distribution.
MAX_TABULATED_CUSTOMERS = 256
INTENSITIES, PARENT_WEIGHTS, TABLES, PARENT_TABLES, PARENT_AUXILIARIES = range(5)


@dataclass(frozen=True)
class Prior:
    """The Pitman-Yor ``discount`` and ``strength`` shared by all restaurants, and the random ``seed`` for sampling."""

    discount: float = 0.8
    strength: float = 10.0
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def generator(
        self, stream_id: int, sweep: int, place: int = 0
    ) -> np.random.Generator:
        return np.random.default_rng([self.seed, stream_id, sweep, place])


class ParentRestaurant(NamedTuple):
    """Parent restaurant state after a sweep: its totals and the auxiliary variables that condition the next sweep.

    A dish's probability is ``(weight + base_weight) / total_weight``. ``rate`` is used to resample the parent's own
    table counts.
    """

    customers: float
    tables: float
    base_weight: float
    total_weight: float
    rate: float

    @classmethod
    def drawn(
        cls,
        prior: Prior,
        sweep: int,
        vocab_size: int,
        customers: float,
        tables: float,
        weight_sum: float,
    ) -> ParentRestaurant:
        rng = prior.generator(PARENT_AUXILIARIES, sweep)
        base_mass = rng.gamma(prior.strength + prior.discount * tables)
        intensity = rng.gamma(prior.strength / prior.discount + tables)
        return cls(
            customers,
            tables,
            base_mass / vocab_size,
            weight_sum + base_mass,
            intensity / vocab_size,
        )

    def shares(self, weights: np.ndarray) -> np.ndarray:
        return (weights + self.base_weight) / self.total_weight


class Cell:
    """One grid cell's bigrams, with the statistics it received for its row and column stripes."""

    def __init__(self, place: int, side: int, prior: Prior, packets: Sequence[Packet]):
        self.place, self.prior = place, prior
        self.row, self.column = divmod(place, side)
        self._packets = {(packet.kind, packet.step): packet for packet in packets}

    def read(
        self, kind: PacketKind, num_arrays: int, sweep: int = 0
    ) -> list[np.ndarray]:
        """Return a packet's arrays, or empty ones if it is missing because a tiny corpus left a stripe or cell empty."""
        packet = self._packets.get((kind, sweep))
        return packet.arrays() if packet else [np.zeros(0, np.int64)] * num_arrays

    def repeated_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and counts of the bigrams seen more than once. Singletons always have exactly one table."""
        deltas, counts = self.read(PacketKind.REPEATED_PAIRS, 2)
        return np.cumsum(deltas), counts

    def reseat(
        self, after_sweep: int, parent: ParentRestaurant
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context index, word index and resampled table count for each of the :meth:`repeated_pairs`."""
        totals = self.read(PacketKind.CONTEXT_TOTALS, 2, after_sweep), self.read(
            PacketKind.DISH_TOTALS, 3, after_sweep
        )
        intensities = sample_context_intensities(
            self.prior, after_sweep, self.row, *totals[0][1:]
        )
        parent_probs = parent.shares(
            sample_parent_weights(self.prior, after_sweep, self.column, *totals[1][1:])
        )
        context_idx, word_idx = np.divmod(
            self.repeated_pairs()[0], len(parent_probs) + 1
        )
        return (
            context_idx,
            word_idx,
            self.tables_at(
                after_sweep, intensities[context_idx] * parent_probs[word_idx]
            ),
        )

    def reseat_as_told(
        self, after_sweep: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the same sample as :meth:`reseat`, using only the factors this cell requested from its stripes."""
        factor_packet = self._packets.get((PacketKind.DISH_FACTORS, 0))
        context_idx, word_idx = np.divmod(
            self.repeated_pairs()[0],
            int(factor_packet.sums[0]) + 1 if factor_packet else 1,
        )
        intensities, parent_probs = (
            self.read(kind, 1)[0].view(np.float64)[
                np.unique(indices, return_inverse=True)[1]
            ]
            for kind, indices in (
                (PacketKind.CONTEXT_FACTORS, context_idx),
                (PacketKind.DISH_FACTORS, word_idx),
            )
        )
        return (
            context_idx,
            word_idx,
            self.tables_at(after_sweep, intensities * parent_probs),
        )

    def tables_at(self, after_sweep: int, rates: np.ndarray) -> np.ndarray:
        rng = self.prior.generator(TABLES, after_sweep, self.place)
        return sample_table_counts(
            self.repeated_pairs()[1], rates, self.prior.discount, rng
        )


def sample_context_intensities(
    prior: Prior, sweep: int, stripe: int, tables: np.ndarray
) -> np.ndarray:
    """Sample the intensity of each context's restaurant in a stripe."""
    return prior.generator(INTENSITIES, sweep, stripe).gamma(
        prior.strength / prior.discount + tables
    )


def sample_parent_weights(
    prior: Prior, sweep: int, stripe: int, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Sample one stripe's unnormalized Dirichlet weights for the parent distribution."""
    return prior.generator(PARENT_WEIGHTS, sweep, stripe).gamma(
        customers - prior.discount * tables
    )


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count ``t`` with probability proportional to ``S(customers, t) (discount rate)^t``."""
    tables = np.ones(len(customers), np.int64)
    for count, indices in group_by_destination(
        np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1)
    ):
        if count > MAX_TABULATED_CUSTOMERS:
            for chunk in product_chunk_slices(len(indices), 32 * len(NODES)):
                tables[indices[chunk]] = sample_large_table_counts(
                    customers[indices[chunk]], rates[indices[chunk]], discount, rng
                )
        elif count > 1:
            for chunk in product_chunk_slices(len(indices), 4 * count):
                log_rates = np.log(np.maximum(discount * rates[indices[chunk]], 1e-300))
                log_weights = (
                    _log_stirling(discount)[count, 1 : count + 1, None]
                    + np.arange(count)[:, None] * log_rates
                )
                cumulative = np.cumsum(
                    np.exp(log_weights - log_weights.max(axis=0)), axis=0
                )
                tables[indices[chunk]] += (
                    cumulative < rng.random(len(log_rates)) * cumulative[-1]
                ).sum(axis=0)
    return tables


@lru_cache(maxsize=2)
def _log_stirling(discount: float) -> np.ndarray:
    """Precompute ``log S(c, t)``, the log generalized Stirling numbers.

    In the recurrence, a new customer opens table ``t``, or joins one of ``t`` tables with weight ``c - discount * t``.
    """
    log_stirling = np.full(
        (MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf
    )
    log_stirling[1, 1] = 0
    for count in range(1, MAX_TABULATED_CUSTOMERS):
        tables = np.arange(1, count + 1)
        log_stirling[count + 1, tables + 1] = log_stirling[count, tables]
        existing_table_term = log_stirling[count, tables] + np.log(
            count - discount * tables
        )
        log_stirling[count + 1, tables] = np.logaddexp(
            log_stirling[count + 1, tables], existing_table_term
        )
    return log_stirling
