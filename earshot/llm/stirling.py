"""Generalised Stirling numbers ``S(c, t)``: the weight of seating ``c`` customers at ``t`` tables.

Small values are computed by recurrence. Large values are power series coefficients, evaluated as
contour integrals at a cost independent of the number of customers. With discount ``d``,

    S(c, t) = (c - 1)! / (t - 1)! · [z^c] z (1 - z)^(d - 1) ((1 - (1 - z)^d) / d)^(t - 1).

In terms of ``s = -log z``, the contour is a parabola through the saddle point (Weideman and
Trefethen, "Parabolic and hyperbolic contours for computing the Bromwich integral", 2007). The
integrand is sharply peaked there, and Gauss-Legendre quadrature is accurate to rounding error.
"""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)

# The integrand is negligible beyond this many standard deviations from the saddle point.
_REACH = 12


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute the log-gamma function element-wise."""
    return np.vectorize(math.lgamma, otypes=[float])(values)


def log_stirling(n_customers: int, discount: float) -> np.ndarray:
    """Build a lookup table of ``log S(c, t)`` for ``c`` up to ``n_customers``."""
    table = np.full((n_customers + 1, n_customers + 1), -np.inf)
    table[0, 0] = 0
    for n_seated in range(n_customers):
        table_counts = np.arange(1, n_seated + 1)
        log_join_weights = table[n_seated, table_counts] + np.log(
            n_seated - discount * table_counts
        )
        table[n_seated + 1, 1:] = table[n_seated, :-1]
        table[n_seated + 1, table_counts] = np.logaddexp(
            table[n_seated + 1, table_counts], log_join_weights
        )
    return table


def log_stirling_at(c: np.ndarray, t: np.ndarray, d: float) -> np.ndarray:
    """Compute ``log S(c, t)`` by contour integration, for ``c >= 100`` and ``1 <= t <= c``."""

    def log_integrand(s: np.ndarray) -> np.ndarray:
        log_1mz = _log1mexp(s)
        log_table_factor = np.log(-np.expm1(d * log_1mz) / d) + s
        return (c - t) * s + (d - 1) * log_1mz + (t - 1) * log_table_factor

    def expected_extra_customers(s: np.ndarray) -> np.ndarray:
        """Return ``c - t`` (customers beyond one per table) for which ``s`` is the saddle point."""
        return (1 - d + (t - 1) * d / np.expm1(-d * _log1mexp(s))) / np.expm1(s) - (
            t - 1
        )

    saddle = np.full(len(c), math.exp(-28))
    for step in 16 / 2 ** np.arange(32):
        saddle *= np.where(
            expected_extra_customers(saddle) > np.maximum(c - t, 1),
            *np.exp([step, -step]),
        )
    variance = (
        expected_extra_customers(0.999 * saddle)
        - expected_extra_customers(1.001 * saddle)
    ) / (0.002 * saddle)
    max_angle = np.minimum(np.pi, _REACH / np.sqrt(variance))

    angle = np.outer(_NODES + 1, max_angle / 2)
    log_peak = log_integrand(saddle)
    integrand = np.exp(
        log_integrand(saddle + 1j * angle - angle**2 / (4 * saddle)) - log_peak
    )
    integral = (
        _WEIGHTS
        @ (integrand * (1 + 1j * angle / (2 * saddle))).real
        * max_angle
        / (2 * np.pi)
    )
    return log_gamma(c) - log_gamma(t) + log_peak + np.log(integral)


def _log1mexp(s: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - z)`` for ``z = exp(-s)`` without losing precision near 0 or 1."""
    values = np.log(-np.expm1(-s))
    is_small_z = s.real > 1
    z = np.exp(-s[is_small_z])
    values.real[is_small_z] = np.log1p(np.abs(z) ** 2 - 2 * z.real) / 2
    return values
