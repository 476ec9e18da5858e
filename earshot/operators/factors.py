"""Scoring, evaluation and fold-in for matrix factorization models."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.vectors import dot, is_valid_vector, weighted_sum
from earshot.operators.blocks import join_in_blocks
from earshot.operators.linalg import gram, multiply_by_matrix
from earshot.operators.ranking import top_n
from earshot.operators.ratings import RATING_KEY, filter_by_users, seen_tracks
from earshot.operators.search import TrackIndex, max_inner_product_search
from earshot.operators.skew import Sizing
from earshot.runtime import run_in_parallel, materialize

RANK = 15

# Subtracted from the score of tracks the user has already seen. Equals the maximum rating.
SEEN_PENALTY = 5.0


def filter_valid_vectors(vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """Keep the rows whose ``features`` contain exactly ``rank`` finite values."""
    return vectors.where(is_valid_vector("features", rank))


@dataclass(frozen=True)
class FactorModel:
    """Latent ``features`` per ``user_id`` and ``track_id``, whose dot product is the score.

    The optional track ``index`` avoids rebuilding one for every recommendation call.
    """

    users: DataFrame
    tracks: DataFrame
    rank: int = RANK
    index: TrackIndex | None = None

    @classmethod
    def from_tables(
        cls, users: DataFrame, tracks: DataFrame, rank: int = RANK
    ) -> FactorModel:
        """Build a model from stored factor tables, dropping invalid vectors."""
        return cls(
            filter_valid_vectors(users, rank), filter_valid_vectors(tracks, rank), rank
        )

    def indexed(self) -> FactorModel:
        """Return the model with a track index, which is saved and loaded along with it."""
        return (
            self
            if self.index
            else replace(self, index=TrackIndex.of(self.tracks, self.rank))
        )

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join each user-track pair to its ``user_vector`` and ``track_vector``."""
        users = self.users.selectExpr("user_id", "features AS user_vector")
        tracks = self.tracks.selectExpr("track_id", "features AS track_vector")
        return pairs.join(users, "user_id", how).join(tracks, "track_id", how)

    def entries(self) -> DataFrame:
        """Return all factors in long format: ``side``, ``id``, ``factor`` and ``value``."""
        users = self.users.selectExpr("'user' AS side", "user_id AS id", "features")
        tracks = self.tracks.selectExpr("'track' AS side", "track_id AS id", "features")
        return explode_vectors(users.union(tracks))


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per zero-based ``factor`` index and its ``value``."""
    return vectors.selectExpr("*", "posexplode(features) AS (factor, value)").drop(
        "features"
    )


def als_predict(
    model: FactorModel, pairs: DataFrame, how: str = "inner", out: str = "prediction"
) -> DataFrame:
    """Add the model's predicted score to user-track ``pairs``.

    Pairs with a missing vector are dropped, or kept with a null score if ``how`` is ``"left"``.
    """
    score = dot("user_vector", "track_vector", model.rank)
    return model.with_vectors(pairs, how).select(*pairs.columns, score.alias(out))


def als_recommend(
    model: FactorModel,
    ratings: DataFrame,
    users: DataFrame | list[int] | None = None,
    n: int = 1,
    seen_penalty: float = SEEN_PENALTY,
) -> DataFrame:
    """Return each user's top ``n`` tracks after subtracting ``seen_penalty`` from seen tracks.

    The returned ``score`` excludes the penalty, and ``seen`` indicates whether it was applied.
    """
    user_factors = filter_by_users(model.users, users)
    seen = filter_by_users(seen_tracks(ratings), users)
    return max_inner_product_search(
        user_factors, model.index or model.tracks, model.rank, n, seen, seen_penalty
    )


def als_recommend_new(
    model: FactorModel, history: DataFrame, n: int = 5, recall: float = 1.0
) -> DataFrame:
    """Return each user's top ``n`` tracks, excluding the distinct user-track pairs in ``history``.

    A ``recall`` below 1 trades accuracy for speed; see `max_inner_product_search`.
    """
    tracks = model.index or model.tracks
    seen = history.select(*RATING_KEY)
    return max_inner_product_search(
        model.users, tracks, model.rank, n, seen, math.inf, recall
    ).drop("seen")


def rerank(candidates: DataFrame, model: FactorModel, n: int = 5) -> DataFrame:
    """Rerank each user's candidate tracks by ``model_score`` and keep the top ``n``.

    Candidates are collected into one array per user to avoid shuffling the user vector with each.
    """
    users = model.users.selectExpr("user_id", "features AS user_vector")
    tracks = model.tracks.selectExpr("track_id", "features AS track_vector")
    candidate_list = F.collect_list(
        F.struct(*candidates.drop("user_id").columns)
    ).alias("_list")
    grouped = materialize(
        candidates.groupBy("user_id").agg(candidate_list).join(users, "user_id")
    )
    limits = Sizing.of(candidates.sparkSession)
    joined = join_in_blocks(grouped, tracks, ["track_id"], limits, cost=str(model.rank))
    score = dot("user_vector", "track_vector", model.rank).alias("model_score")
    scored = joined.where("track_vector IS NOT NULL").select(*candidates.columns, score)
    return top_n(scored, "user_id", n, score="model_score", tie="track_id")


def ridge_inverse(gram_matrix: np.ndarray, penalty: float) -> np.ndarray:
    """Return the inverse of ``G + penalty * I``, or its pseudoinverse if it is singular."""
    return np.linalg.pinv(
        gram_matrix + penalty * np.eye(len(gram_matrix)), hermitian=True
    )


@dataclass(frozen=True)
class RidgeSolver:
    """Solves for one side's factors given the ``fixed`` side's, treating missing ratings as 0.

    All solved vectors share one normal matrix, so it is inverted once and reused across calls.
    """

    fixed: DataFrame
    solve_for: str
    inverse: np.ndarray

    @classmethod
    def of(
        cls, fixed: DataFrame, solve_for: str, penalty: float, rank: int = RANK
    ) -> RidgeSolver:
        """Build a solver for the key column ``solve_for`` with L2 regularization ``penalty``."""
        return cls(fixed, solve_for, ridge_inverse(gram(fixed, rank), penalty))

    def __call__(self, ratings: DataFrame) -> DataFrame:
        """Solve for each key in ``ratings``. Ratings without a fixed vector contribute nothing."""
        (fixed_key,) = set(RATING_KEY) - {self.solve_for}
        sums = (
            ratings.join(self.fixed, fixed_key, "left")
            .groupBy(self.solve_for)
            .agg(
                weighted_sum("rating", "features", len(self.inverse)).alias("features")
            )
        )
        return sums.withColumn("features", multiply_by_matrix("features", self.inverse))


def explain_best_tracks(
    ratings: DataFrame, tracks: DataFrame, reg: float, rank: int = RANK, n: int = 3
) -> DataFrame:
    """Return each user's top track and the ``n`` rated tracks that contribute most to its score.

    With track factors fixed, a user's vector is linear in their ratings, so a score decomposes
    into one ``contribution`` per rated track (Hu, Koren and Volinsky, 2008).
    """
    ratings = materialize(ratings)
    n_users = ratings.select("user_id").distinct().count()
    solver = RidgeSolver.of(tracks, "user_id", reg * n_users, rank)
    users = materialize(solver(ratings.join(tracks, "track_id", "left_semi")))
    top_tracks = als_recommend(FactorModel(users, tracks, rank), ratings).join(
        tracks, "track_id"
    )
    top_tracks = top_tracks.select(
        *RATING_KEY,
        "score",
        multiply_by_matrix("features", solver.inverse).alias("pull"),
    )

    sources = ratings.join(tracks, "track_id").withColumnRenamed(
        "track_id", "source_track_id"
    )
    contribution = F.col("rating") * dot("features", "pull", rank)
    contributions = sources.join(materialize(top_tracks), "user_id").withColumn(
        "contribution", contribution
    )
    top_sources = top_n(
        contributions, "user_id", n, score="contribution", tie="source_track_id"
    )
    return top_sources.select(
        *RATING_KEY, "score", "rank", "source_track_id", "contribution"
    )


def reconstruction_rmse(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return one row with the RMSE over all cells (missing ratings as 0) and over rated cells.

    The sum of all squared scores is ``trace(X.T @ X @ Y.T @ Y)``, so only rated cells are scored.
    """
    n_users, n_tracks, user_gram, track_gram = run_in_parallel(
        ratings.sparkSession,
        model.users.count,
        model.tracks.count,
        lambda: gram(model.users, model.rank),
        lambda: gram(model.tracks, model.rank),
    )
    correction = F.expr("coalesce(sum(rating * (rating - 2 * prediction)), 0D)")
    squared_error = F.greatest(
        correction + float(np.sum(user_gram * track_gram)), F.lit(0.0)
    )
    return als_predict(model, ratings).agg(
        F.lit(n_users).cast("bigint").alias("n_users"),
        F.lit(n_tracks).cast("bigint").alias("n_tracks"),
        F.count("*").alias("n_rated"),
        F.sqrt(F.try_divide(squared_error, F.lit(float(n_users * n_tracks)))).alias(
            "rmse_all"
        ),
        F.expr("sqrt(avg(pow(rating - prediction, 2))) AS rmse_rated"),
    )
