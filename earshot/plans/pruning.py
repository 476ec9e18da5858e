"""K-core filtering job that removes users and tracks with too few ratings to train on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.pruning import MIN_CORE_DEGREE, filter_k_core
from earshot.operators.ratings import dataset_stats, dedupe_ratings
from earshot.runtime import run_in_parallel, materialize
from earshot.sources.ratings_file import read_ratings, write_ratings
from earshot.sources.schemas import RATINGS_SCHEMA
from earshot.sources.versions import publish_record

log = logging.getLogger(__name__)


def prune_ratings_job(
    spark: SparkSession, source: str, output: str, minimum: int = MIN_CORE_DEGREE
) -> DataFrame:
    """Write the k-core of a ratings file or ``.parquet`` table, and return its rows.

    In the k-core every user has at least ``minimum`` tracks, and every track at least ``minimum``
    users. Ratings are deduplicated by keeping the latest row unchanged. The k-core is written to
    ``<output>/ratings`` as a ratings file, and the rating, user and track counts to
    ``<output>/report``.
    """
    if source.rstrip("/").endswith(".parquet"):
        ratings, order_col = spark.read.schema(RATINGS_SCHEMA).parquet(source), "row_id"
    else:
        ratings, order_col = read_ratings(spark, source), "line_no"
    deduped = materialize(dedupe_ratings(ratings, order_col))
    core_row_ids = filter_k_core(deduped, minimum, minimum).select(order_col)
    core = materialize(ratings.join(core_row_ids, order_col, "left_semi"))

    def collect_counts(df: DataFrame) -> dict:
        return (
            dataset_stats(df)
            .select("n_ratings", "n_users", "n_tracks")
            .first()
            .asDict()
        )

    before, after, _ = run_in_parallel(
        spark,
        lambda: collect_counts(deduped),
        lambda: collect_counts(core),
        lambda: write_ratings(core.orderBy(order_col), f"{output}/ratings"),
    )
    publish_record(spark, f"{output}/report", {"before": before, "after": after})
    for label, counts in ("Before", before), ("After", after):
        log.info(
            "%s pruning: %d ratings by %d listeners of %d tracks",
            label,
            *counts.values(),
        )
    return core.drop("line_no")
