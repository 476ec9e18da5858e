"""Per-key rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.scores import ranking_key


def first_n(
    df: DataFrame, partition_by: str | Sequence[str], n: int, *order: Column | str
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a one-based ``rank``.

    Spark limits each key to ``n`` rows per task before the shuffle, so no task receives an entire
    group.
    """
    rank = F.row_number().over(Window.partitionBy(partition_by).orderBy(*order))
    return df.withColumn("rank", rank).where(f"rank <= {n}")


def top_n(
    df: DataFrame, partition_by: str | Sequence[str], n: int, score: str, tie: str
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per key, breaking ties by ascending ``tie``."""
    return first_n(df, partition_by, n, ranking_key(score).desc(), tie)
