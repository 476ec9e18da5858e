"""Train both recommenders once and serve individual users from the stored models.

The storage layout is optimised for serving. Neighbours, ratings and vectors are partitioned by
user, track names by track, and the search index by shard. Serving one user reads only their own
partitions, those of their neighbours' ratings, and those of the few shards and names required.
Ratings added since training can be applied in the same way, through a `RatingIndex`.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.als import AlsSettings, als_fit, training_curve
from earshot.operators.evaluation import SWEEP_SIZES, knn_sweep
from earshot.operators.factors import (
    SEEN_PENALTY,
    FactorModel,
    RidgeSolver,
    als_predict,
    ridge_inverse,
)
from earshot.operators.knn import (
    NUM_NEIGHBORS,
    knn_predict,
    knn_recommend,
    top_neighbors,
)
from earshot.operators.linalg import gram
from earshot.operators.matrix import SparseMatrix
from earshot.operators.rating_index import RatingIndex
from earshot.operators.ratings import (
    RATING_KEY,
    attach_names,
    first_and_last_names,
    filter_by_users,
    range_partition_ratings,
    seen_tracks,
    split_ratings,
)
from earshot.operators.search import TrackIndex, max_inner_product_search
from earshot.runtime import run_in_parallel, materialize, create_small_dataframe
from earshot.sources.models import load_index, save_index
from earshot.sources.partitions import LookupTable
from earshot.sources.versions import write_version, publish_record, read_record


@dataclasses.dataclass(frozen=True)
class Recommenders:
    """The stored k-NN and ALS models. ``manifest`` lists the tables of one training run."""

    spark: SparkSession
    manifest: dict

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommenders:
        """Load the models from the latest completed training run at ``path``."""
        manifest = read_record(spark, f"{path}/manifest")
        if manifest is None:
            raise FileNotFoundError(f"No recommenders have been trained at {path}")
        return cls(spark, manifest)

    def holdout_errors(self) -> DataFrame:
        """Return the k-NN model's holdout ``rmse`` for ``k`` from 10 to 120."""
        return self._report("holdout_error").where(F.col("k").isin(list(SWEEP_SIZES)))

    def training_errors(self) -> DataFrame:
        """Return the ALS model's ``rmse`` after each ``iteration``, and the mean of those values."""
        return self._report("training_error")

    def answer(
        self, users: DataFrame | Sequence[int], updates: DataFrame | None = None
    ) -> DataFrame:
        """Return each model's recommendations for ``users``, with track names and its ``rmse``.

        Only these users are scored; no training or indexing is run. Unknown users get no rows.

        Given the feed of rating ``updates`` since training, the k-NN results match a full retrain.
        Users with updates, including new users, have their vectors recomputed from the stored
        track vectors. New tracks have no name and no vector.
        """
        if not isinstance(users, DataFrame):
            users = create_small_dataframe(
                self.spark, [(user,) for user in users], "user_id bigint"
            )
        ratings = self._ratings if updates is None else self._ratings.after(updates)
        knn_error = (
            self._report("holdout_error")
            .where(F.col("k") == NUM_NEIGHBORS)
            .select("rmse")
        )
        als_error = self.training_errors().select(F.max_by("rmse", "iteration"))
        knn_recs, als_recs = run_in_parallel(
            self.spark,
            lambda: self._named(self._by_neighbors(users, ratings), "knn", knn_error),
            lambda: self._named(self._by_factors(users, ratings), "als", als_error),
        )
        return knn_recs.union(als_recs)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict a rating with both models for each distinct (user, track) pair.

        Only the relevant partitions are read. ``knn_prediction`` and ``n_raters`` come from
        `knn_predict`. ``als_prediction`` is null if the user or the track has no vector. Pairs
        with a null id are dropped.
        """
        pairs = materialize(pairs.select(*RATING_KEY).dropna().distinct())
        neighbors = filter_by_users(self._table("neighbors"), pairs)
        required_users = pairs.select("user_id").union(neighbors.select("neighbor_id"))
        histories = SparseMatrix.of(
            _knn_training_ratings(self._ratings.histories(required_users))
        )
        knn_predictions = knn_predict(histories, neighbors, pairs)

        vectors = (self._table(name).look_up(pairs) for name in ("users", "tracks"))
        model = FactorModel(*vectors, self.manifest["rank"])
        predictions = als_predict(model, knn_predictions, "left", "als_prediction")
        return predictions.withColumnRenamed("prediction", "knn_prediction")

    @cached_property
    def _ratings(self) -> RatingIndex:
        return RatingIndex.open(self.spark, self.manifest)

    @cached_property
    def _index(self) -> TrackIndex:
        return load_index(self.spark, self.manifest["index"], self.manifest["rank"])

    def _report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.manifest[name])

    def _table(self, name: str) -> LookupTable:
        return LookupTable.open(self.spark, self.manifest[name])

    def _by_neighbors(self, users: DataFrame, ratings: RatingIndex) -> DataFrame:
        if ratings.changes is not None:
            return knn_recommend(
                *ratings.neighborhoods(users, counted=_knn_training_ratings)
            )
        neighbors = filter_by_users(self._table("neighbors"), users)
        neighbor_ratings = ratings.histories(
            neighbors.selectExpr("neighbor_id AS user_id")
        )
        return knn_recommend(
            SparseMatrix.of(_knn_training_ratings(neighbor_ratings)), neighbors
        )

    def _by_factors(self, users: DataFrame, ratings: RatingIndex) -> DataFrame:
        vectors = filter_by_users(self._table("users"), users)
        histories = ratings.histories(users)
        if ratings.changes is not None:
            histories = materialize(histories)
            updated_vectors = materialize(
                self._solved(filter_by_users(histories, ratings.changes))
            )
            vectors = vectors.join(updated_vectors, "user_id", "left_anti").unionByName(
                updated_vectors
            )
        rank = self.manifest["rank"]
        seen = seen_tracks(histories)
        return max_inner_product_search(
            vectors, self._index, rank, 1, seen, SEEN_PENALTY
        )

    def _solved(self, histories: DataFrame) -> DataFrame:
        """Solve for the vector of each user who has rated a track with a stored vector."""
        tracks = self._table("tracks").look_up(histories)
        solver = RidgeSolver(
            tracks, "user_id", np.array(self.manifest["ridge_inverse"])
        )
        return solver(histories.join(tracks, "track_id", "left_semi"))

    def _named(self, recs: DataFrame, model: str, rmse_df: DataFrame) -> DataFrame:
        columns = "user_id", f"'{model}' AS model", "rank", "track_id", "score"
        model_recs = materialize(recs.selectExpr(*columns))
        named_recs = attach_names(
            model_recs, self._table(f"{model}_names").look_up(model_recs)
        )
        return named_recs.withColumn("rmse", rmse_df.scalar())


def _knn_training_ratings(ratings: DataFrame) -> DataFrame:
    """Return the training split used by the k-NN model."""
    return split_ratings(ratings).train


def train_recommenders(
    ratings: DataFrame,
    output: str,
    order_by: str = "row_id",
    settings: AlsSettings = AlsSettings(),
) -> Recommenders:
    """Train the k-NN model on 70% of the ratings and the ALS model on all of them, and save both.

    The manifest is written last, so concurrent readers keep using the previous models until then.
    """
    spark = ratings.sparkSession
    matrix = SparseMatrix.of(range_partition_ratings(ratings, order_by))
    names = materialize(
        first_and_last_names(ratings.where("song IS NOT NULL"), order_by)
    )

    def write_lookup_table(name: str, key: str, df: DataFrame) -> dict:
        return {name: LookupTable.write(df, f"{output}/{name}", key).record()}

    def write_report(name: str, df: DataFrame) -> dict:
        return {
            name: write_version(spark, f"{output}/{name}", df.write.format("parquet"))
        }

    def save_all(*steps: Callable[[], dict]) -> dict:
        return dict(
            entry
            for entries in run_in_parallel(spark, *steps)
            for entry in entries.items()
        )

    def train_knn() -> dict:
        train, test = split_ratings(matrix.cells)
        train = SparseMatrix.of(train)
        neighbors = materialize(top_neighbors(train))
        errors = knn_sweep(train, neighbors, test, [*SWEEP_SIZES, NUM_NEIGHBORS])
        return save_all(
            partial(write_lookup_table, "neighbors", "user_id", neighbors),
            lambda: RatingIndex.write(matrix.cells, output).record(),
            partial(
                write_lookup_table,
                "knn_names",
                "track_id",
                names.selectExpr("track_id", "last AS song"),
            ),
            partial(write_report, "holdout_error", errors),
        )

    def train_als() -> dict:
        fit = als_fit(matrix, settings)
        inverse = ridge_inverse(
            gram(fit.model.tracks, settings.rank), settings.reg * fit.n_users
        )
        return {"ridge_inverse": inverse.tolist()} | save_all(
            lambda: {
                "index": save_index(spark, fit.model.indexed().index, f"{output}/index")
            },
            partial(write_lookup_table, "users", "user_id", fit.model.users),
            partial(write_lookup_table, "tracks", "track_id", fit.model.tracks),
            partial(
                write_lookup_table,
                "als_names",
                "track_id",
                names.selectExpr("track_id", "first AS song"),
            ),
            partial(
                write_report,
                "training_error",
                training_curve(spark, fit).drop("converged"),
            ),
        )

    manifest = dataclasses.asdict(settings) | save_all(train_knn, train_als)
    publish_record(spark, f"{output}/manifest", manifest)
    return Recommenders(spark, manifest)
