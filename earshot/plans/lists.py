"""Precomputed recommendations of unrated tracks for every user, served by key lookup."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.factors import FactorModel, als_recommend_new
from earshot.operators.knn import NUM_RECOMMENDATIONS, knn_recommend, top_neighbors
from earshot.operators.matrix import SparseMatrix
from earshot.operators.popularity import chart, most_popular_unrated
from earshot.operators.ranking import first_n
from earshot.operators.ratings import (
    RATING_KEY,
    attach_names,
    current_ratings,
    filter_by_users,
    track_names,
)
from earshot.runtime import run_in_parallel, materialize
from earshot.sources.partitions import LookupTable
from earshot.sources.versions import write_version, publish_record, read_record

_OUTPUT_COLUMNS = ["user_id", "rank", "track_id", "song", "source", "score"]


@dataclass(frozen=True)
class ListenerLists:
    """The per-user ``lists`` of one run, and the path of the cold-start list (``newcomers``).

    A user with no tracks left to recommend has a single placeholder row with a null rank.
    """

    lists: LookupTable
    newcomers: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ListenerLists:
        """Load the latest fully published recommendations at ``path``."""
        manifest = read_record(spark, f"{path}/manifest")
        if manifest is None:
            raise FileNotFoundError(f"No lists have been published at {path}")
        return cls(LookupTable.open(spark, manifest["lists"]), manifest["newcomers"])

    def read(self) -> DataFrame:
        """Return the recommendations for all users."""
        return self.lists.read().where("rank IS NOT NULL")

    def of(self, user_id: int) -> DataFrame:
        """Read one user's list from one partition. Unknown users get the most popular tracks."""
        user_recs = filter_by_users(self.lists, [user_id])
        if user_recs.isEmpty():
            user_recs = self.lists.spark.read.schema(self.lists.schema).parquet(
                self.newcomers
            )
            user_recs = user_recs.withColumn("user_id", F.lit(user_id).cast("bigint"))
        return user_recs.where("rank IS NOT NULL")


def publish_user_recommendations(
    ratings: DataFrame,
    requests: DataFrame,
    model: FactorModel,
    output: str,
    n: int = NUM_RECOMMENDATIONS,
) -> ListenerLists:
    """Publish up to ``n`` unrated tracks, with names, per user with a rating, vector or request.

    Lists are filled from the k-NN model (``knn``), falling back to the factor model (``als``) and
    then to the most widely rated tracks (``popular``). Each ``source`` is queried only for users
    whose lists are still incomplete. All-zero vectors carry no signal and are treated as missing.
    The manifest is written last, so an interrupted run leaves the previous lists in place.
    """
    spark = ratings.sparkSession
    is_nonzero = "exists(features, x -> x != 0)"
    users = model.users.where(is_nonzero)
    tracks = model.tracks.where(is_nonzero)
    model, matrix = FactorModel(users, tracks, model.rank), SparseMatrix.of(
        current_ratings(ratings)
    )
    known_users = matrix.cells.select("user_id").union(users.select("user_id"))
    all_users, popularity, names, recs = run_in_parallel(
        spark,
        lambda: materialize(
            known_users.union(requests.select("user_id")).dropna().distinct()
        ),
        lambda: chart(matrix.cells),
        lambda: materialize(track_names(ratings.where("song IS NOT NULL"), "last")),
        lambda: _materialize_candidates(
            knn_recommend(matrix, top_neighbors(matrix), n, exclude_seen=True), "knn"
        ),
    )

    def recommend_als(target_users: DataFrame) -> DataFrame:
        history = materialize(filter_by_users(matrix.cells, target_users))
        return als_recommend_new(
            replace(model, users=filter_by_users(users, target_users)), history, n
        )

    def recommend_popular(target_users: DataFrame) -> DataFrame:
        popular_recs = most_popular_unrated(matrix.cells, popularity, target_users, n)
        return popular_recs.withColumnRenamed("n_users", "score")

    for source, recommend in ("als", recommend_als), ("popular", recommend_popular):
        pending_users = materialize(
            all_users.join(recs.where(f"rank = {n}"), "user_id", "left_anti")
        )
        recs = materialize(
            _append_candidates(
                recs, _materialize_candidates(recommend(pending_users), source), n
            )
        )

    named_recs = all_users.join(attach_names(recs, names), "user_id", "left").select(
        *_OUTPUT_COLUMNS
    )
    top_tracks = popularity.where(f"place < {n}").selectExpr(
        "bigint(NULL) AS user_id",
        "int(place + 1) AS rank",
        "track_id",
        "n_users AS score",
    )
    cold_start_writer = attach_names(
        _materialize_candidates(top_tracks, "popular"), names
    ).write.format("parquet")
    manifest = {
        "lists": LookupTable.write(
            materialize(named_recs), f"{output}/lists", "user_id"
        ).record(),
        "newcomers": write_version(spark, f"{output}/newcomers", cold_start_writer),
    }
    publish_record(spark, f"{output}/manifest", manifest)
    return ListenerLists.load(spark, output)


def _materialize_candidates(ranked: DataFrame, source: str) -> DataFrame:
    columns = "rank", f"'{source}' AS source", "double(score) AS score"
    return materialize(ranked.selectExpr(*RATING_KEY, *columns))


def _append_candidates(recs: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Append candidates to each user's list, skipping duplicates, and keep the first ``n``."""
    new_recs = candidates.join(recs, RATING_KEY, "left_anti").withColumn(
        "rank", F.col("rank") + n
    )
    return first_n(recs.unionByName(new_recs), "user_id", n, "rank")
