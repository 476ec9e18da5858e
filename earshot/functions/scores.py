"""Column expressions for ratings, similarities, error metrics and ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_BINS = 5

# Floating-point summation order can make mathematically equal scores differ slightly, so
# rankings compare them at nine decimal places.
RANKING_SCALE = 1e9


def rating_bin(
    count: Column, min_count: Column, max_count: Column, bins: int = RATING_BINS
) -> Column:
    """Return the 1-based equal-width bin of ``count`` between ``min_count`` and ``max_count``.

    A count on a boundary falls in the lower bin, and a zero-width range maps to the middle bin.
    The ceiling uses integer arithmetic to avoid rounding errors at the boundaries.
    """
    width = max_count - min_count
    ceiling = F.call_function("div", bins * (count - min_count) + width - 1, width)
    return (
        F.when(width == 0, (bins + 1) // 2)
        .otherwise(F.greatest(ceiling, F.lit(1)))
        .cast("int")
    )


def cosine_similarity(dot: Column, sq_norm_a: Column, sq_norm_b: Column) -> Column:
    """Compute cosine similarity from a dot product and squared norms; 0 if either norm is zero."""
    return F.coalesce(
        F.try_divide(dot, F.sqrt(sq_norm_a) * F.sqrt(sq_norm_b)), F.lit(0.0)
    )


def ranking_key(score: Column | str) -> Column:
    """Return the sort key for a score: scaled by ``RANKING_SCALE`` and rounded to an integer."""
    return F.rint((F.col(score) if isinstance(score, str) else score) * RANKING_SCALE)


def root_mean_square(error: Column) -> Column:
    """Aggregate the non-null errors to their root mean square, or null if there are none."""
    return F.sqrt(F.avg(F.pow(error, 2)))
