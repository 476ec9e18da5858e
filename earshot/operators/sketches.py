"""Approximate size and skew statistics for a play log, computed cheaply from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.plays import play_counts
from earshot.runtime import materialize

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers give a standard error of about 0.8%. Small cardinalities are almost exact.
_HLL_PRECISION = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000

_KEY_COLUMNS = ["user_key", "track_key"]


def _distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of the distinct values of ``columns``.

    Hashing first supports composite keys, and empty keys, which the sketch would otherwise skip.
    """
    return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_PRECISION)


def approx_dataset_stats(plays: DataFrame) -> DataFrame:
    """Count plays and estimate distinct users, tracks and cells, per month and for ``all``."""
    month_expr = (
        "lpad(year(played_at), 4, '0') || '-' || lpad(month(played_at), 2, '0')"
    )
    measures = {
        "n_users": ["user_key"],
        "n_tracks": ["track_key"],
        "n_cells": _KEY_COLUMNS,
    }
    monthly = (
        plays.dropna(subset=_KEY_COLUMNS)
        .groupBy(F.expr(f"coalesce({month_expr}, 'unknown') AS month"))
        .agg(
            F.expr("count(*) AS n_plays"),
            *[
                _distinct_sketch(*columns).alias(name)
                for name, columns in measures.items()
            ],
        )
    )
    return (
        monthly.withColumn("period", F.expr("explode(array(month, 'all'))"))
        .groupBy("period")
        .agg(
            F.expr("sum(n_plays) AS n_plays"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in measures
            ],
        )
    )


def approx_track_audience(plays: DataFrame) -> DataFrame:
    """Return each track's exact ``n_plays`` and estimated ``n_listeners``."""
    approx_listeners = F.hll_sketch_estimate(_distinct_sketch("user_key"))
    return (
        plays.dropna(subset=_KEY_COLUMNS)
        .groupBy("track_key")
        .agg(
            F.count("*").alias("n_plays"),
            F.least(approx_listeners, F.count("*")).alias("n_listeners"),
        )
    )


def approx_skew_quantiles(
    plays: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of plays per cell, tracks per user and users per track."""
    cells = materialize(play_counts(plays, _KEY_COLUMNS))
    values = cells.selectExpr("'plays_per_cell' AS measure", "play_count AS value")
    for measure, key in (
        ("tracks_per_user", "user_key"),
        ("users_per_track", "track_key"),
    ):
        values = values.union(
            cells.groupBy(key).count().select(F.lit(measure), "count")
        )
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = values.groupBy("measure").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", probabilities, _PERCENTILE_ACCURACY).alias(
            "value"
        ),
        F.lit(list(percentiles)).alias("percentile"),
    )
    exploded = summary.selectExpr(
        "measure", "n", "inline(arrays_zip(percentile, value))"
    )
    return exploded.select("measure", "percentile", "n", "value")
