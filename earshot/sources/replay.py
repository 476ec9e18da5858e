"""Helpers for replaying archived rows as the batches and files they were captured from.

Batch boundaries depend only on the archive, so they are deterministic across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.runtime import new_scratch_path
from earshot.sources.lines import append_lines


def split_into_batches(archive_df: DataFrame, n_batches: int = 3) -> list[DataFrame]:
    """Split a Parquet-backed DataFrame into batches, each covering one row index range of every file."""
    row_index = F.col("_metadata.row_index")
    (max_index,) = (
        archive_df.select(row_index.alias("place")).agg(F.max("place")).first()
    )
    size = (max_index or 0) // n_batches + 1
    return [
        archive_df.where(row_index.between(i * size, (i + 1) * size - 1))
        for i in range(n_batches)
    ]


def split_by_period(
    events_df: DataFrame, event_time: Column, period: str
) -> list[DataFrame]:
    """Return one batch per non-empty calendar ``period``, such as ``"hour"``, in time order."""
    period_start = F.unix_seconds(F.date_trunc(period, event_time)).alias("start")
    period_rows = events_df.select(period_start).distinct().orderBy("start").collect()
    return [events_df.where(period_start.eqNullSafe(row.start)) for row in period_rows]


def restore_lines(lines_df: DataFrame) -> str:
    """Write each archived ``line`` to scratch text files, in order, and return their directory."""
    output_dir = new_scratch_path(lines_df.sparkSession)
    append_lines(lines_df, output_dir)
    return output_dir
