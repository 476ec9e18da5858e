"""State stores that are updated incrementally by both batch and streaming jobs.

Each update has a step number and writes only the rows it changes. A table skips steps it has
already reached, so updates are idempotent. Step 0 is the initial state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.scores import rating_bin
from earshot.operators.matrix import SparseMatrix
from earshot.operators.plays import COUNT_KEY, distinct_keys, encode_ids
from earshot.operators.ratings import RATING_KEY, is_valid_rating, latest_updates
from earshot.operators.similarity import similar_pairs, score_affected_pairs
from earshot.operators.skew import HotKeys, Sizing
from earshot.runtime import run_in_parallel, materialize
from earshot.sources.schemas import RATING_UPDATES_SCHEMA
from earshot.sources.table import DeduplicatedTable, AppendOnlyTable, KeyedTable

# Each salt bucket of play counts is written as its own file, so scale up the usual bucket size.
_SALT_THRESHOLD_MULTIPLIER = 16


class RatingStore:
    """Stores the latest rating per user and track under ``<path>/ratings``.

    Each row also keeps ``old_rating``, its initial value, and ``previous_rating``, its value before
    the last update. Updates with a missing field are deduplicated into ``<path>/quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "user_id bigint, track_id bigint, rating int, old_rating int, previous_rating int, "
            "updated_at timestamp_ntz, update_id bigint"
        )
        self.table = KeyedTable(spark, f"{path}/ratings", schema, key=RATING_KEY)
        self.quarantine = DeduplicatedTable(
            spark,
            f"{path}/quarantine",
            RATING_UPDATES_SCHEMA,
            ["update_id"],
            time="updated_at",
        )

    def seed(self, ratings: DataFrame) -> DataFrame:
        """Write the initial ratings if they are not already stored, and return them."""
        self.table.write(
            ratings.selectExpr(*RATING_KEY, "rating", "rating AS old_rating"), 0
        )
        initial = self.table.read().where("old_rating IS NOT NULL")
        return initial.selectExpr(
            *RATING_KEY, "old_rating AS rating", "int(NULL) AS previous_rating"
        )

    def apply(self, updates: DataFrame, step: int) -> DataFrame:
        """Upsert a batch of updates and return the rows written. Stale updates are ignored."""
        latest = latest_updates(updates)
        existing = self.table.read(matching=latest.select(*RATING_KEY)).selectExpr(
            *RATING_KEY,
            "old_rating",
            "rating previous_rating",
            "struct(updated_at, update_id) as_of",
        )
        upserts = latest.join(existing, RATING_KEY, "left").where(
            "as_of.updated_at IS NULL OR struct(updated_at, update_id) > as_of"
        )
        written, _ = run_in_parallel(
            self.table.spark,
            lambda: self.table.write(upserts, step),
            lambda: self.quarantine.add(updates.where(~is_valid_rating()), step),
        )
        return written

    def next_step(self) -> int:
        """Return the first step for which neither table has any data."""
        return max(self.table.next_step(), self.quarantine.next_step())

    def changed(self) -> DataFrame:
        """Return the keys of the ratings that the last step inserted or changed in value."""
        return (
            self.table.changes()
            .where("rating IS DISTINCT FROM previous_rating")
            .select(*RATING_KEY)
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current ratings, optionally filtered to the given users or tracks."""
        return self.table.read(matching).select(*RATING_KEY, "rating")


class PlayCountStore:
    """Stores the cumulative ``play_count`` and its ``rating`` per user, track and song label."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "user_key string, track_key string, song string, play_count bigint, "
            "old_rating int, rating int"
        )
        self.table = KeyedTable(spark, f"{path}/ratings", schema, key=COUNT_KEY)

    def add(
        self,
        counts: DataFrame,
        step: int,
        callback: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Add new play counts, and return the rows whose count or rating changed.

        New plays can change a user's min and max play counts, so all of that user's ratings are
        recomputed. Aggregation, rating and the write share a single shuffle. For ``callback``,
        see `Table.rewrite`.
        """
        if self.table.has(step):
            return self.table.changes()
        existing, layout = self.table.around(counts)
        combined = existing.unionByName(
            counts.select(*COUNT_KEY, "play_count"), allowMissingColumns=True
        )
        hot_users = _find_hot_users(combined)
        partition_cols = ["part", *hot_users.lane]
        partitioned = (
            hot_users.salt(combined, by="track_key")
            .withColumn("part", layout.part)
            .repartition(*partition_cols)
        )

        bound_aggs = {"lowest": F.min("play_count"), "highest": F.max("play_count")}
        user_window = Window.partitionBy(*partition_cols, "user_key")
        bounds = {name: agg.over(user_window) for name, agg in bound_aggs.items()}
        totals = _merge_counts(partitioned, *partition_cols)
        if hot_users.counts is not None:
            hot_groups = _merge_counts(
                hot_users.apart(combined, "user_key")[1]
            ).groupBy("user_key")
            hot_bounds = hot_groups.agg(
                *(agg.alias(name) for name, agg in bound_aggs.items())
            )
            totals = totals.join(
                F.broadcast(materialize(hot_bounds)), "user_key", "left"
            )
            bounds = {name: F.coalesce(name, bound) for name, bound in bounds.items()}
        rated = (
            totals.withColumns(bounds)
            .withColumn("rating", rating_bin(*map(F.col, ["play_count", *bound_aggs])))
            .withColumn("is_changed", F.expr("played OR rating != stored_rating"))
            .withColumn(
                "old_rating", F.expr("IF(is_changed, stored_rating, old_rating)")
            )
        )
        return self.table.rewrite(rated, layout, step, callback)


def _find_hot_users(counts: DataFrame) -> HotKeys:
    """Find the users with too many rows to process in a single partition."""
    threshold = _SALT_THRESHOLD_MULTIPLIER * Sizing.of(counts.sparkSession).lane_rows
    row_counts = counts.groupBy("user_key").agg(F.expr("count(*) AS n_rows"))
    hot_counts = materialize(row_counts.where(f"n_rows > {threshold}"))
    return HotKeys(
        "user_key",
        threshold,
        counts.count(),
        None if hot_counts.isEmpty() else hot_counts,
    )


def _merge_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the stored and new play counts per key. New rows are identified by a null rating."""
    return counts.groupBy(*extra_keys, *COUNT_KEY).agg(
        F.expr("sum(play_count) AS play_count"),
        F.expr("max(old_rating) AS old_rating"),
        F.expr("max(rating) AS stored_rating"),
        F.expr("max(rating IS NULL) AS played"),
    )


class SimilarityStore:
    """The similar pairs ``user_a < user_b``. Ratings are never removed, so neither are pairs."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "user_a bigint, user_b bigint, "
            "old_similarity double, similarity double, n_common bigint"
        )
        self.table = KeyedTable(
            spark, f"{path}/similar_users", schema, key=["user_a", "user_b"]
        )

    def seed(self, ratings: DataFrame) -> None:
        """Write the similar pairs for the initial ratings if they are not already stored."""
        if not self.table.has(0):
            self.table.write(similar_pairs(SparseMatrix.of(ratings)), 0)

    def refresh(self, rating_store: RatingStore, step: int) -> DataFrame:
        """Recompute and return the pairs affected by the rating store's last step.

        Existing pairs include their ``old_similarity``. Only tracks rated by users whose ratings
        changed can affect the result, so the comparison is limited to those tracks.
        """
        if self.table.has(step):
            return self.table.changes()
        changed = rating_store.changed()
        key = self.table.key
        changed_user_ratings = rating_store.read(matching=changed.select("user_id"))
        relevant_ratings = rating_store.read(
            matching=changed_user_ratings.select("track_id")
        )
        affected = materialize(
            score_affected_pairs(SparseMatrix.of(relevant_ratings), changed)
        )
        existing = self.table.read(affected.select(*key)).selectExpr(
            *key, "similarity AS old_similarity"
        )
        return self.table.write(affected.join(existing, key, "left"), step)

    def read(self) -> DataFrame:
        """Return all pairs with their current similarity."""
        return self.table.read().drop("old_similarity")


class IdDictionaries:
    """Maps user and track keys to numeric ids. An id never changes once assigned."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendOnlyTable(
            spark, path, "kind string, raw_key string, id bigint, load_no int"
        )

    def extend(self, plays: DataFrame) -> int:
        """Assign the next sequential ids of each kind to new keys, and return the load number.

        Reloading the same plays adds no rows.
        """
        load_no = self.table.next_step()
        existing = self.table.read()
        id_offsets = dict(existing.groupBy("kind").count().collect())
        new_keys = distinct_keys(plays).join(existing, ["kind", "raw_key"], "left_anti")
        self.table.write(
            encode_ids(new_keys, id_offsets).withColumn("load_no", F.lit(load_no)),
            load_no,
        )
        return load_no
