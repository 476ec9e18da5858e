"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on a seating arrangement only through the table count of each dish, so only those
counts are sampled. In a restaurant with discount ``d`` and strength ``s``, arrangements with ``t``
tables for a dish's ``c`` customers have weight ``S(c, t)``, a generalised Stirling number, and the
restaurant's ``T`` total tables have weight ``s (s + d) ... (s + (T - 1) d)`` (Teh, "A Bayesian
Interpretation of Interpolated Kneser-Ney", 2006). The latter is a moment of a gamma distribution.
Conditioned on an auxiliary variable from that distribution, the *table rate*, the restaurant's
dishes are independent, so they can be resampled in parallel on different executors.
"""

from __future__ import annotations

import numpy as np

from earshot.llm.stirling import log_gamma, log_stirling, log_stirling_at

# Candidate strengths for each level of the restaurant hierarchy, with a uniform prior.
STRENGTH_GRID = np.logspace(-1, 9, 81)

# Up to this many customers, enumerating every table count is faster than rejection sampling.
_SMALL_CUSTOMER_COUNT = 128

# Stirling numbers use a lookup table up to this many customers and numerical integration above it.
_STIRLING_TABLE_SIZE = 512


def estimate_discount(n_singletons: float, n_doubletons: float) -> float:
    """Return Ney's discount estimate from counts of items seen once and twice, clipped to (0, 1)."""
    return min(
        0.95, max(0.05, (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2))
    )


def sample_table_rates(
    n_tables: np.ndarray | float,
    discount: float,
    strength: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table rate of each restaurant, given its table count."""
    return discount * rng.standard_gamma(strength / discount + n_tables)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count ``t`` per dish, with probability proportional to ``S(c, t) rate^t``.

    A dish's rate is its restaurant's table rate times its probability in the parent. Sampling is
    exact for any number of customers.
    """
    tables = np.minimum(customers, 1)
    stirling = log_stirling(
        min(_STIRLING_TABLE_SIZE, int(customers.max(initial=0))), discount
    )
    pending = np.flatnonzero(customers > 1)
    for count in range(2, min(_SMALL_CUSTOMER_COUNT + 1, len(stirling))):
        has_count = customers[pending] == count
        dishes = pending[has_count]
        pending = pending[~has_count]
        support = np.arange(1, count + 1)
        log_weights = stirling[count, support] + np.outer(
            np.log(rates[dishes]), support
        )
        cdf = np.exp(log_weights - log_weights.max(axis=1, keepdims=True)).cumsum(
            axis=1
        )
        tables[dishes] = 1 + (cdf < rng.random((len(dishes), 1)) * cdf[:, -1:]).sum(1)
    if len(pending):
        pending_args = customers[pending], rates[pending]
        tables[pending] = _rejection_sample(*pending_args, discount, stirling, rng)
    return tables


def _rejection_sample(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    stirling: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by rejection, using an envelope of four geometric segments.

    The log weights are concave in the table count (Kurtz, "A note on concavity properties of
    triangular arrays of numbers", 1972), so a chord is an upper bound outside its endpoints. Two
    chords that meet near the mean therefore bound the log weights everywhere: each covers its own
    tail and the other chord's interval.
    """

    def log_weight(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        log_weights = tables * np.log(rates[dishes])
        counts = customers[dishes]
        tabulated = counts < len(stirling)
        log_weights[tabulated] += stirling[counts[tabulated], tables[tabulated]]
        if not tabulated.all():
            log_weights[~tabulated] += log_stirling_at(
                counts[~tabulated], tables[~tabulated], discount
            )
        return log_weights

    (mean, std), all_dishes = _approximate_moments(
        customers, rates, discount
    ), np.arange(len(rates))
    center = np.clip(np.rint(mean).astype(np.int64), 2, customers - 1)
    center_log_weight = log_weight(all_dishes, center)

    def find_chord(direction: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a chord's outer endpoint and slope, widening it until the log weight drops."""
        width = std.astype(np.int64) + 1
        drop = np.empty(len(rates))
        dishes = all_dishes
        while len(dishes):
            end = np.clip(center + direction * width, 1, customers)
            drop[dishes] = center_log_weight[dishes] - log_weight(dishes, end[dishes])
            dishes = np.flatnonzero((drop < 0.125) & (1 < end) & (end < customers))
            width[dishes] *= 2
        return end, drop / (center - end)

    (low, left_slope), (high, right_slope) = find_chord(-1), find_chord(1)
    edges = np.stack([np.ones_like(low), low + 1, center + 1, high, customers + 1])
    slopes = np.stack([left_slope, right_slope, left_slope, right_slope])
    lengths = np.diff(edges, axis=0)
    peaks = np.where(slopes > 0, edges[1:] - 1, edges[:-1])
    decays = -np.abs(slopes) - 1e-100
    heights = slopes * (peaks - center)
    masses = (
        np.exp(heights - heights.max(axis=0))
        * np.expm1(decays * lengths)
        / np.expm1(decays)
    )
    segment_cdf = masses.cumsum(axis=0)[:-1] / masses.sum(axis=0)

    tables, dishes = np.empty_like(customers), all_dishes
    while len(dishes):
        u_segment, u_offset, u_accept = rng.random((3, len(dishes)))
        segment = (segment_cdf[:, dishes] <= u_segment).sum(axis=0), dishes
        steps = (
            np.log1p(u_offset * np.expm1(decays[segment] * lengths[segment]))
            // decays[segment]
        )
        steps = np.minimum(steps.astype(np.int64), lengths[segment] - 1)
        tables[dishes] = peaks[segment] + np.where(slopes[segment] > 0, -steps, steps)
        log_envelope = (
            center_log_weight[dishes] + slopes[segment] * (tables - center)[dishes]
        )
        dishes = dishes[
            u_accept >= np.exp(log_weight(dishes, tables[dishes]) - log_envelope)
        ]
    return tables


def _approximate_moments(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and standard deviation of the table count.

    The saddle point ``z`` solves ``rate z (1 - z)^(d - 1) = customers - 1`` and is found by
    bisection on its logit.
    """
    logit = np.zeros(len(customers))
    target = np.log((customers - 1) / rates)
    for step in 256 / 2 ** np.arange(40):
        value = (1 - discount) * np.logaddexp(0, logit) - np.logaddexp(0, -logit)
        logit += np.where(value < target, step, -step)
    log_1mz = -np.logaddexp(0, logit)
    n_extra_tables = -rates / discount * np.expm1(discount * log_1mz)
    variance = n_extra_tables - (customers - 1) / (
        discount + (1 - discount) * np.exp(-log_1mz)
    )
    return 1 + n_extra_tables, np.sqrt(np.maximum(variance, 0))


def strength_log_likelihood(
    customers: np.ndarray, n_tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the restaurants' log-likelihood at each `STRENGTH_GRID` value, up to a constant."""

    def sum_log_rising_factorials(
        start: np.ndarray, n_factors: np.ndarray
    ) -> np.ndarray:
        distinct, counts = np.unique(n_factors, return_counts=True)
        return counts @ (log_gamma(distinct[:, None] + start) - log_gamma(start))

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, n_tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)


def draw_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    """Sample a strength from the posterior over `STRENGTH_GRID` with the Gumbel-max trick."""
    return float(
        STRENGTH_GRID[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID)))]
    )
