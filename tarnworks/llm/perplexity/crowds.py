"""Exact sampling of table counts for dishes with too many customers to tabulate their Stirling numbers.

With ``f(x) = 1 - (1 - x) ** discount``, the probability of ``t`` tables for ``c`` customers is proportional to
``rate ** t / (t - 1)!`` times the coefficient of ``x ** (c - 1)`` in ``f(x) ** (t - 1) * (1 - x) ** (discount - 1)``.
Cauchy's integral formula gives each coefficient independently. The distribution is log-concave in ``t``, so rejection
sampling needs only three or four evaluations, and a draw takes constant time in the number of customers.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(48)
# Truncate the contour at this many widths of the integrand's peak; the remainder is below rounding error.
PATH_WIDTHS = 12
# Choose the contour as if x = 1 were a pole of this order, which keeps it clear of the branch point there.
CLEARANCE = 4

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def sample_large_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count for each dish by rejection sampling. Each dish must have at least three ``customers``.

    By log-concavity, the line through two adjacent log-probabilities is an upper bound on all others. One such line on
    each side of the mode gives an envelope of two geometric segments. Their placement only affects the rejection rate.
    """
    rates = np.maximum(rates, 1e-100)
    mean, stddev = _approximate_moments(customers, rates, discount)
    lower_anchor = np.clip(np.floor(mean - stddev), 1, customers - 2)
    anchors = np.stack(
        [
            lower_anchor,
            np.clip(np.floor(mean + stddev), lower_anchor + 1, customers - 1),
        ]
    )
    anchor_log_probs, slopes = table_count_log_probs(
        customers, anchors, rates, discount
    )
    slopes[slopes == 0] = -1e-100

    split_point = np.clip(np.floor(mean), anchors[0] + 1, anchors[1])
    starts = np.stack([np.ones_like(split_point), split_point + 1])
    ends = np.stack([split_point, customers])
    modes = np.where(slopes > 0, ends, starts)
    decays = -np.abs(slopes)
    truncation_factors = np.expm1(decays * (ends - starts + 1))
    log_masses = (
        anchor_log_probs
        + slopes * (modes - anchors)
        + np.log(truncation_factors / np.expm1(decays))
    )
    upper_segment_prob = np.exp(log_masses[1] - np.logaddexp(*log_masses))

    tables = np.zeros(len(customers), np.int64)
    pending = np.arange(len(customers))
    while len(pending):
        u_segment, u_offset, u_accept = rng.random((3, len(pending)))
        segment = (u_segment < upper_segment_prob[pending]).astype(int), pending
        proposed = modes[segment] - np.sign(slopes[segment]) * np.floor(
            np.log1p(u_offset * truncation_factors[segment]) / decays[segment]
        )
        tables[pending] = proposed = np.clip(proposed, starts[segment], ends[segment])
        log_envelope = anchor_log_probs[segment] + slopes[segment] * (
            proposed - anchors[segment]
        )
        log_probs, _ = table_count_log_probs(
            customers[pending], proposed, rates[pending], discount
        )
        pending = pending[np.log1p(-u_accept) > log_probs - log_envelope]
    return tables


def table_count_log_probs(
    customers: np.ndarray, tables: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-probability of ``tables``, up to a per-dish constant, and its change for one more table."""
    log_x, weights = _path(customers, tables, discount)
    log_one_minus_x = np.log(-np.expm1(log_x))
    f_x = -np.expm1(discount * log_one_minus_x)
    exponents = (
        (tables[..., None] - 1) * np.log(f_x)
        + (discount - 1) * log_one_minus_x
        - (customers[..., None] - 1) * log_x
    )
    max_exponent = exponents.real.max(axis=-1)
    terms = np.exp(exponents - max_exponent[..., None]) * weights
    coefficient = terms.real.sum(axis=-1)
    next_coefficient = (terms * f_x).real.sum(axis=-1)
    log_probs = (
        tables * np.log(rates) - _log_gamma(tables) + max_exponent + np.log(coefficient)
    )
    # With one table per customer, the next coefficient is zero, and rounding error can make it negative.
    return log_probs, np.log(
        rates / tables * np.maximum(next_coefficient / coefficient, 1e-100)
    )


def _path(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature nodes ``log x`` and weights on the upper half of a parabola descending from the saddle point."""

    def mean_table_size(odds: np.ndarray) -> np.ndarray:
        return discount * odds / np.expm1(discount * np.log1p(odds))

    odds = _bisect_odds(
        lambda odds: (tables - 1) * mean_table_size(odds) + CLEARANCE * odds, customers
    )
    table_size = mean_table_size(odds)
    dispersion = 1 + (1 - discount) * odds - table_size
    variance = table_size * dispersion
    pole_variance = odds * (1 + odds)
    third_cumulant = variance * dispersion + table_size * (
        (1 - discount) * pole_variance - variance
    )
    curvature = (tables - 1) * variance + CLEARANCE * pole_variance
    quadratic_coeff = (
        ((tables - 1) * third_cumulant + CLEARANCE * pole_variance * (1 + 2 * odds))
        / (6 * curvature)
    )[..., None]
    max_angle = np.minimum(PATH_WIDTHS / np.sqrt(curvature), np.pi)[..., None]
    angles = max_angle * (NODES + 1) / 2
    log_x = -np.log1p(1 / odds)[..., None] + 1j * angles + quadratic_coeff * angles**2
    return log_x, max_angle * NODE_WEIGHTS * (1 - 2j * quadratic_coeff * angles)


def _approximate_moments(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and standard deviation of the table count.

    Tables are modeled as the jumps of a compound Poisson process, tilted so that its expected total is ``customers``.
    """
    odds = _bisect_odds(
        lambda odds: rates * discount * odds / (1 + odds) ** discount, customers
    )
    mean = -rates * np.expm1(-discount * np.log1p(odds))
    explained_fraction = np.minimum(customers / (1 + (1 - discount) * odds) / mean, 1)
    return mean + 1 - explained_fraction, np.sqrt(mean * (1 - explained_fraction))


def _bisect_odds(
    increasing_fn: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Find the odds ``x / (1 - x)`` at which ``increasing_fn`` reaches ``target``, by bisection."""
    low, high = np.float64(-60), np.float64(300)
    for _ in range(48):
        middle = (low + high) / 2
        too_low = increasing_fn(np.exp(middle)) < target
        low = np.where(too_low, middle, low)
        high = np.where(too_low, high, middle)
    return np.exp(middle)
