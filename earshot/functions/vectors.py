"""Expressions over ``array<double>`` columns of a known length.

Sums are spelled out term by term because Spark compiles them, whereas it interprets the
higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str, dim: int) -> Column:
    """Check that the array contains exactly ``dim`` finite numbers."""
    return F.expr(
        f"size({column}) = {dim} AND forall({column}, x -> abs(x) < double('inf'))"
    )


def dot(left: str, right: str, dim: int, start: int = 0) -> Column:
    """Compute the dot product of ``dim`` elements from ``start``; null if either vector is null."""
    terms = (f"get({left}, {i}) * get({right}, {i})" for i in range(start, start + dim))
    return F.expr(" + ".join(terms))


def weighted_sum(weight: str, column: str, dim: int) -> Column:
    """Aggregate vectors to their element-wise sum weighted by ``weight``, ignoring null vectors."""
    sums = (f"coalesce(sum({weight} * get({column}, {i})), 0D)" for i in range(dim))
    return F.expr(f"array({', '.join(sums)})")


def zero_vector(dim: int) -> Column:
    """Return a vector of ``dim`` zeros."""
    return F.array_repeat(F.lit(0.0), dim)
