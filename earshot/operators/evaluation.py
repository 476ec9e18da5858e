"""Evaluation of recommenders against held-out ratings and plays."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import DEFAULT_SEED, seeded_bucket
from earshot.functions.scores import root_mean_square
from earshot.functions.vectors import dot
from earshot.operators.als import AlsSettings, als_fit, als_fit_many
from earshot.operators.factors import FactorModel, als_predict
from earshot.operators.hits import has_popular_tracks
from earshot.operators.knn import (
    NUM_RECOMMENDATIONS,
    NUM_NEIGHBORS,
    knn_predict,
    knn_predict_variants,
    top_neighbors,
)
from earshot.operators.matrix import SparseMatrix
from earshot.operators.ranking import top_n
from earshot.operators.ratings import RATING_KEY, audiences, user_means
from earshot.operators.similarity import similar_pairs, symmetrize
from earshot.operators.skew import attach
from earshot.runtime import (
    checkpoint,
    shuffle_cleanup,
    run_in_parallel,
    materialize,
    scratch_scope,
)

SWEEP_SIZES = range(10, 121, 10)

# Relative tolerance below which a variance or determinant is treated as rounding error.
_EPSILON = 1e-12


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Compute ``n_test``, ``rmse`` and ``mae`` from the ``rating`` and ``prediction`` columns."""
    error = F.col("rating") - F.col("prediction")
    return predictions.agg(
        F.count("*").alias("n_test"),
        root_mean_square(error).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def holdout_rmse(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute `prediction_error` over the cells that have both a prediction and an actual rating."""
    matched = predictions.select(*RATING_KEY, "prediction").join(
        actual.select(*RATING_KEY, "rating"), RATING_KEY
    )
    return prediction_error(matched)


def _union_with_labels(results: Mapping[object, DataFrame], label: str) -> DataFrame:
    labeled_dfs = [
        df.select(F.lit(value).alias(label), "*") for value, df in results.items()
    ]
    return functools.reduce(DataFrame.union, labeled_dfs)


def _variant_errors(
    train: SparseMatrix,
    neighbors: DataFrame,
    test: DataFrame,
    conditions: Mapping[int, str],
    label: str,
) -> DataFrame:
    """Compute coverage and RMSE for each neighbor filter in one pass over the test ratings."""
    variants = {f"v{value}": condition for value, condition in conditions.items()}
    summaries = [f"""struct(
            {value} AS {label},
            count(*) AS n_test,
            count_if(v{value}.n_raters > 0) AS n_covered,
            sqrt(avg(pow(rating - v{value}.prediction, 2))) AS rmse
        )""" for value in conditions]
    predictions = knn_predict_variants(train, neighbors, test, variants)
    return predictions.selectExpr(f"array({', '.join(summaries)}) rows").selectExpr(
        "inline(rows)"
    )


def knn_sweep(
    train: SparseMatrix,
    neighbors: DataFrame,
    test: DataFrame,
    sizes: Sequence[int] = SWEEP_SIZES,
) -> DataFrame:
    """Compute the holdout ``rmse`` using the top ``k`` neighbors, for each ``k`` in ``sizes``."""
    conditions = {k: f"rank <= {k}" for k in sizes}
    nearest_neighbors = neighbors.where(f"rank <= {max(sizes)}")
    return _variant_errors(train, nearest_neighbors, test, conditions, "k").drop(
        "n_covered"
    )


def knn_support_sweep(
    train: SparseMatrix,
    test: DataFrame,
    minimums: Sequence[int],
    k: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Compute the holdout ``rmse`` and ``n_covered`` for each minimum number of common tracks.

    Without popular tracks there are few pairs, so they are computed once, at the lowest minimum.
    Otherwise there may be too many to enumerate, so one search per minimum is run sequentially.
    """
    if not has_popular_tracks(train):
        edges = symmetrize(similar_pairs(train, min(minimums)))
        candidates = edges.withColumn("minimum", F.explode(F.lit(list(minimums))))
        candidates = candidates.where("n_common >= minimum")
        selected = top_n(
            candidates, ["user_id", "minimum"], k, "similarity", "neighbor_id"
        )
    else:
        with shuffle_cleanup(test.sparkSession):
            neighbors_by_minimum = {
                m: materialize(top_neighbors(train, k, m)) for m in minimums
            }
        selected = _union_with_labels(neighbors_by_minimum, "minimum").repartition(
            "user_id"
        )
    neighbors = selected.groupBy("user_id", "neighbor_id", "similarity").agg(
        *[F.expr(f"max(minimum = {m}) AS chosen_at_{m}") for m in minimums]
    )
    conditions = {m: f"chosen_at_{m}" for m in minimums}
    return _variant_errors(train, neighbors, test, conditions, "min_common")


def knn_cross_validation(
    ratings: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the error on each ``fold`` of a kNN model trained on the other folds.

    Folds run sequentially and clean up their files, so peak disk usage is that of a single fold.
    """
    spark = ratings.sparkSession
    fold_col = seeded_bucket(folds, seed, *RATING_KEY)

    def evaluate_fold(fold: int) -> DataFrame:
        with scratch_scope(spark), shuffle_cleanup(spark):
            train = SparseMatrix.of(ratings.where(fold_col != fold))
            predictions = knn_predict(
                train, top_neighbors(train), ratings.where(fold_col == fold)
            )
            return checkpoint(materialize(prediction_error(predictions).drop("mae")))

    return _union_with_labels(
        {fold: evaluate_fold(fold) for fold in range(folds)}, "fold"
    )


def als_parameter_sweep(
    train: SparseMatrix, test: DataFrame, ranks: Sequence[int], regs: Sequence[float]
) -> DataFrame:
    """Compute the holdout ``rmse`` of zero-filled ALS for each rank and regularization strength.

    All trials are trained together and scored in one pass. Cells with missing factors predict 0.
    """
    trials = [
        AlsSettings(rank=rank, reg=reg)
        for rank in sorted(ranks)
        for reg in sorted(regs)
    ]
    summaries, offset = [], 0
    for trial_number, trial in enumerate(trials, start=1):
        prediction = F.coalesce(
            dot("user_vector", "track_vector", trial.rank, offset), F.lit(0.0)
        )
        labels = {
            "trial": trial_number,
            "n_factors": trial.rank,
            "reg": float(trial.reg),
        }
        rmse = root_mean_square(F.col("rating") - prediction).alias("rmse")
        summaries.append(
            F.struct(*[F.lit(v).alias(name) for name, v in labels.items()], rmse)
        )
        offset += trial.rank
    test_with_vectors = als_fit_many(train, trials).with_vectors(test, how="left")
    return test_with_vectors.agg(F.array(*summaries).alias("rows")).selectExpr(
        "inline(rows)"
    )


def compare_models(train: SparseMatrix, test: DataFrame) -> DataFrame:
    """Compute the errors of the user-mean baseline, the kNN model and the ALS model on ``test``."""

    def evaluate_knn() -> DataFrame:
        return checkpoint(
            prediction_error(knn_predict(train, top_neighbors(train), test))
        )

    def evaluate_als() -> DataFrame:
        predictions = als_predict(als_fit(train).model, test, how="left")
        return prediction_error(predictions.fillna({"prediction": 0.0}))

    test_with_means = attach(test, user_means(train.cells), "user_id", "left")
    baseline_metrics = prediction_error(
        test_with_means.withColumn("prediction", F.expr("coalesce(mean_rating, 0D)"))
    )
    knn_metrics, als_metrics = run_in_parallel(
        test.sparkSession, evaluate_knn, evaluate_als
    )
    return _union_with_labels(
        {"user_mean": baseline_metrics, "knn": knn_metrics, "als": als_metrics}, "model"
    )


def ranking_quality(
    lists: DataFrame, test: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Compute precision and recall at ``n`` for each user with held-out ratings."""
    flagged = test.join(
        lists.selectExpr(*RATING_KEY, "true AS listed"), RATING_KEY, "left"
    )
    counts = flagged.groupBy("user_id").agg(
        F.expr("count(*) AS n_test"), F.expr("count(listed) AS n_hits")
    )
    return counts.selectExpr(
        "*", f"n_hits / {n} AS precision_at_{n}", f"n_hits / n_test AS recall_at_{n}"
    )


def catalog_coverage(lists: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each rated track's audience size and recommendation counts.

    ``n_lists`` counts the lists that contain the track, and ``n_new`` those where it is unseen.
    """
    recommendation_counts = lists.groupBy("track_id").agg(
        F.expr("count(*) AS n_lists"), F.expr("count_if(NOT seen) AS n_new")
    )
    return audiences(ratings).join(recommendation_counts, "track_id", "left").fillna(0)


def mark_played(
    lists: DataFrame, plays: DataFrame, out: str = "played_later"
) -> DataFrame:
    """Add a boolean column for whether the user played each recommended track in ``plays``."""
    join_keys = ["user_key", "track_key"]
    played = plays.select(*join_keys).distinct().withColumn(out, F.lit(True))
    return (
        lists.join(played, join_keys, "left")
        .select(*lists.columns, out)
        .fillna({out: False})
    )


def fit_blend_weights(predictions: DataFrame, model: FactorModel) -> DataFrame:
    """Fit a least-squares blend of the kNN ``prediction`` and the ALS score, returning one row.

    The coefficients are null if the system is singular (constant or collinear predictors).
    """
    scored = als_predict(model, predictions, out="als").withColumnRenamed(
        "prediction", "knn"
    )
    moments = scored.selectExpr(
        "count(*) AS n",
        "sqrt(avg(pow(rating - knn, 2))) AS knn_rmse",
        "covar_pop(knn, als) AS knn_als",
        *[f"avg({name}) AS mean_{name}" for name in ("rating", "knn", "als")],
        *[f"var_pop({name}) AS var_{name}" for name in ("rating", "knn", "als")],
        *[f"covar_pop({name}, rating) AS {name}_rating" for name in ("knn", "als")],
    )
    determinant = f"""CASE
        WHEN var_knn > pow({_EPSILON} * mean_knn, 2)
         AND var_als > pow({_EPSILON} * mean_als, 2)
         AND knn_als * knn_als < (1 - {_EPSILON}) * var_knn * var_als
        THEN var_knn * var_als - knn_als * knn_als END"""
    weights = moments.withColumn("determinant", F.expr(determinant)).selectExpr(
        "*",
        "(knn_rating * var_als - als_rating * knn_als) / determinant AS knn_weight",
        "(als_rating * var_knn - knn_rating * knn_als) / determinant AS als_weight",
    )
    residual_variance = "var_rating - knn_weight * knn_rating - als_weight * als_rating"
    return weights.selectExpr(
        "n",
        "mean_rating - knn_weight * mean_knn - als_weight * mean_als AS intercept",
        "knn_weight",
        "als_weight",
        "knn_rmse",
        f"nvl2(determinant, least(knn_rmse, sqrt(greatest(0, {residual_variance}))), NULL) AS blend_rmse",
    )
