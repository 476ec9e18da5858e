"""End-to-end k-NN and ALS recommendation jobs that read a ratings file or raw play logs."""

from __future__ import annotations

import dataclasses
import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.hashing import DEFAULT_SEED
from earshot.operators.als import AlsSettings, als_fit, training_curve
from earshot.operators.evaluation import knn_sweep
from earshot.operators.factors import als_recommend
from earshot.operators.knn import NUM_NEIGHBORS, knn_recommend, top_neighbors
from earshot.operators.matrix import SparseMatrix
from earshot.operators.plays import attach_keys
from earshot.operators.ratings import (
    attach_names,
    current_ratings,
    filter_by_users,
    split_ratings,
    track_names,
)
from earshot.plans.ingest import prepare_if_stale
from earshot.runtime import run_in_parallel, materialize
from earshot.sources.models import save_model
from earshot.sources.ratings_file import read_ratings
from earshot.sources.versions import (
    publish,
    publish_record,
    read_published,
    read_record,
)

log = logging.getLogger(__name__)


def _to_user_filter(user_id: int | None) -> list[int] | None:
    return None if user_id is None else [user_id]


def knn_recommend_job(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    user_id: int | None = None,
    max_neighbors: int = NUM_NEIGHBORS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend five tracks for every user, or only ``user_id``, from their nearest neighbours.

    The model is trained on 70% of the ratings. Its holdout error for 10 to 120 neighbours is
    written to ``<output>/holdout_error``, and the result to ``<output>/recommendations``.
    """
    ratings = read_ratings(spark, ratings_path)
    train, test = split_ratings(
        materialize(current_ratings(ratings, "line_no")), seed=seed
    )
    matrix = SparseMatrix.of(train)
    neighbors = materialize(top_neighbors(matrix, max_neighbors))

    recs = knn_recommend(matrix, filter_by_users(neighbors, _to_user_filter(user_id)))
    named_recs = attach_names(
        recs.select("user_id", "rank", "track_id", "score"),
        track_names(ratings, "last", "line_no"),
    )
    recommendations, _ = run_in_parallel(
        spark,
        lambda: publish(named_recs, f"{output}/recommendations"),
        lambda: publish(knn_sweep(matrix, neighbors, test), f"{output}/holdout_error"),
    )
    return recommendations


def als_recommend_job(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    user_id: int | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Recommend the top track for every user, or only ``user_id``, using ALS on all ratings.

    Under ``output``, the job publishes the input counts as ``report``, then ``training_error``,
    the indexed ``model`` and ``recommendations``. Interrupted training resumes from saved progress.
    """
    ratings = read_ratings(spark, ratings_path)
    matrix = SparseMatrix.of(current_ratings(ratings, "line_no"))
    counts = {
        "n_rows": ratings.count(),
        "n_users": matrix.rows.size,
        "n_tracks": matrix.columns.size,
    }
    publish_record(spark, f"{output}/report", counts)
    log.info(
        "Read %(n_rows)d ratings by %(n_users)d listeners of %(n_tracks)d tracks",
        counts,
    )

    fit = als_fit(matrix, settings, progress_path=f"{output}/progress")
    model = fit.model.indexed()
    recs, _, _ = run_in_parallel(
        spark,
        lambda: als_recommend(model, matrix.cells, _to_user_filter(user_id)),
        lambda: publish(
            training_curve(spark, fit).drop("converged"), f"{output}/training_error"
        ),
        lambda: save_model(model, f"{output}/model", dataclasses.asdict(settings)),
    )
    named_recs = attach_names(
        recs.select("user_id", "track_id", "score"),
        track_names(ratings, "first", "line_no"),
    )
    return publish(named_recs, f"{output}/recommendations")


def recommend_from_play_log(
    spark: SparkSession, log_path: str, output: str, method: Literal["knn", "als"]
) -> DataFrame:
    """Prepare ratings from play logs and return recommendations under the logs' original keys.

    The stages write to ``<output>/prepared`` and ``<output>/<method>``. Each records its input
    lineage on completion, so a restart skips stages that are complete and up to date.
    """
    job = {"knn": knn_recommend_job, "als": als_recommend_job}[method]
    prepared = prepare_if_stale(spark, log_path, f"{output}/prepared")
    stage_dir = f"{output}/{method}"
    if read_record(spark, f"{stage_dir}/made_from") == prepared._asdict():
        return read_published(spark, f"{stage_dir}/recommendations_by_key")

    recs_by_id = job(spark, prepared.ratings_folder, stage_dir)
    recs_with_keys = attach_keys(recs_by_id, spark.read.parquet(prepared.ids_folder))
    columns = [name.replace("_id", "_key") for name in recs_by_id.columns]
    recs_by_key = publish(
        recs_with_keys.select(*columns), f"{stage_dir}/recommendations_by_key"
    )
    publish_record(spark, f"{stage_dir}/made_from", prepared._asdict())
    return recs_by_key
