"""Streaming jobs that consume the rating updates feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.als import REG_PARAM
from earshot.operators.factors import RANK, FactorModel, RidgeSolver, als_predict
from earshot.operators.ratings import is_valid_rating
from earshot.plans.stores import RatingStore
from earshot.sources.schemas import RATING_UPDATES_SCHEMA, TABLE_SCHEMAS
from earshot.sources.table import DeduplicatedTable, KeyedTable
from earshot.streaming.job import StreamJob


class LiveUserMeans(StreamJob):
    """Upserts rating updates into ``ratings`` and maintains each user's mean rating in ``means``."""

    def __init__(self, ratings: DataFrame, output: str):
        super().__init__(ratings.sparkSession, output)
        schema = (
            "user_id bigint, n_ratings bigint, rating_sum bigint, mean_rating double"
        )
        self.ratings = RatingStore(self.spark, output)
        self.means = KeyedTable(self.spark, f"{output}/means", schema, key=["user_id"])
        self._adjust_means(self.ratings.seed(ratings), 0)

    def process(self, batch_df: DataFrame, step: int) -> None:
        self._adjust_means(self.ratings.apply(batch_df, step), step)

    def _adjust_means(self, changes_df: DataFrame, step: int) -> None:
        """Apply deltas to each user's exact count and sum, without rescanning their rating history."""
        existing_df = self.means.read(matching=changes_df.select("user_id"))
        deltas_df = changes_df.selectExpr(
            "user_id",
            "IF(previous_rating IS NULL, 1, 0) AS n_ratings",
            "bigint(rating) - coalesce(previous_rating, 0) AS rating_sum",
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")]
        totals_df = (
            existing_df.drop("mean_rating")
            .union(deltas_df)
            .groupBy("user_id")
            .agg(*agg_exprs)
        )
        self.means.write(
            totals_df.withColumn("mean_rating", F.expr("rating_sum / n_ratings")), step
        )

    def result(self) -> DataFrame:
        return self.means.read().drop("rating_sum")


class LiveUserVectors(StreamJob):
    """Recomputes the factor vector in ``user_factors`` for each user whose ratings change.

    The track factors stay fixed and the ridge penalty is derived from the initial ratings, so each
    vector depends only on that user's ratings.
    """

    def __init__(
        self,
        ratings: DataFrame,
        tracks: DataFrame,
        output: str,
        reg: float = REG_PARAM,
        rank: int = RANK,
    ):
        super().__init__(ratings.sparkSession, output)
        self.ratings = RatingStore(self.spark, output)
        self.vectors = KeyedTable(
            self.spark,
            f"{output}/user_factors",
            TABLE_SCHEMAS["user_factors"],
            key=["user_id"],
        )
        n_users = self.ratings.seed(ratings).select("user_id").distinct().count()
        self._solve = RidgeSolver.of(tracks, "user_id", reg * n_users, rank)

    def process(self, batch_df: DataFrame, step: int) -> None:
        changed_users_df = self.ratings.apply(batch_df, step).select("user_id")
        self.vectors.write(
            self._solve(self.ratings.read(matching=changed_users_df)), step
        )

    def result(self) -> DataFrame:
        return self.vectors.read()


class ModelErrorMonitor(StreamJob):
    """Maintains a model's daily RMSE on rating updates in ``daily_error``.

    Updates are deduplicated against the ``updates`` table. New ones are scored and added to the
    running totals for their event date, so a late update corrects the day it belongs to.
    """

    _SUMS = ["n_updates", "n_scored", "squared_error"]

    def __init__(self, model: FactorModel, output: str):
        super().__init__(model.users.sparkSession, output)
        schema = "day date, n_updates bigint, n_scored bigint, squared_error double, rmse double"
        self.model = model
        self.updates = DeduplicatedTable(
            self.spark,
            f"{output}/updates",
            RATING_UPDATES_SCHEMA,
            ["update_id"],
            time="updated_at",
        )
        self.days = KeyedTable(self.spark, f"{output}/daily_error", schema, key=["day"])

    def process(self, batch_df: DataFrame, step: int) -> None:
        new_updates_df = self.updates.add(batch_df.where(is_valid_rating()), step)
        new_updates_df = new_updates_df.withColumn("day", F.to_date("updated_at"))
        errors_df = als_predict(self.model, new_updates_df, how="left").selectExpr(
            "day", "1", "int(prediction IS NOT NULL)", "pow(rating - prediction, 2)"
        )
        existing_df = self.days.read(matching=new_updates_df.select("day")).drop("rmse")
        totals_df = (
            existing_df.union(errors_df)
            .groupBy("day")
            .agg(*(F.sum(c).alias(c) for c in self._SUMS))
        )
        rmse = F.expr("sqrt(try_divide(squared_error, n_scored))")
        self.days.write(totals_df.withColumn("rmse", rmse), step)

    def result(self) -> DataFrame:
        return self.days.read().drop("squared_error")
