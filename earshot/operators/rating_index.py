"""A ratings index for finding the exact neighbors of a few users without a full scan.

Ratings are stored twice, partitioned by user and by track. A neighbor shares at least ten tracks,
and therefore at least six outside the user's four most popular. The ratings of those four tracks
usually dominate the read volume, so they are skipped. Users who appear at least six times for the
remaining tracks are looked up by user id, and the similarity join runs on only their histories.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.knn import NUM_NEIGHBORS, top_neighbors
from earshot.operators.matrix import SparseMatrix
from earshot.operators.ranking import first_n
from earshot.operators.ratings import RATING_KEY, audiences, latest_updates
from earshot.operators.similarity import MIN_COMMON
from earshot.operators.skew import attach, skew_safe_semi_join
from earshot.runtime import run_in_parallel, materialize
from earshot.sources.partitions import LookupTable

# Partition key of each stored table.
_PARTITION_KEYS = {
    "ratings": "user_id",
    "audiences": "track_id",
    "audience_sizes": "track_id",
}


@dataclass(frozen=True)
class RatingIndex:
    """Ratings partitioned ``by_user`` and ``by_track``, with per-track user counts in ``sizes``.

    Later ``changes`` are merged on read, so the stored tables are never rewritten.
    """

    by_user: LookupTable
    by_track: LookupTable
    sizes: LookupTable
    changes: DataFrame | None = None

    @classmethod
    def write(cls, ratings: DataFrame, path: str) -> RatingIndex:
        """Write the index. ``ratings`` must have no nulls or duplicates, and is read repeatedly."""
        writers = (
            partial(LookupTable.write, df, f"{path}/{name}", key)
            for df, (name, key) in zip(
                [ratings, ratings, audiences(ratings)], _PARTITION_KEYS.items()
            )
        )
        return cls(*run_in_parallel(ratings.sparkSession, *writers))

    @classmethod
    def open(cls, spark: SparkSession, metadata: dict) -> RatingIndex:
        """Open an index from the metadata returned by `record`, without listing or reading files."""
        return cls(
            *(LookupTable.open(spark, metadata[name]) for name in _PARTITION_KEYS)
        )

    def record(self) -> dict:
        """Return the manifest metadata needed to reopen the stored tables."""
        tables = self.by_user, self.by_track, self.sizes
        return {name: table.record() for name, table in zip(_PARTITION_KEYS, tables)}

    def after(self, updates: DataFrame) -> RatingIndex:
        """Return the index with ``updates`` upserted, keeping the latest per user and track."""
        if self.changes is not None:
            updates = self.changes.union(updates.select(*self.changes.columns))
        return replace(self, changes=materialize(latest_updates(updates)))

    def histories(self, users: DataFrame) -> DataFrame:
        """Return each ``user_id``'s current ratings, ignoring null, unknown and duplicate ids."""
        return self._look_up(self.by_user, users)

    def neighborhoods(
        self,
        users: DataFrame,
        k: int = NUM_NEIGHBORS,
        min_common: int = MIN_COMMON,
        counted: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> tuple[SparseMatrix, DataFrame]:
        """Return a matrix of full user and candidate histories, and the exact `top_neighbors`.

        These are all that `knn_recommend` and `knn_predict` need for the given users. ``counted``
        is a row-level filter, for models trained on a subset of the ratings.
        """
        users = materialize(users.select("user_id").distinct())
        n_skipped = (min_common - 1) // 2
        user_ratings = materialize(counted(self.histories(users)))
        # Sizes only determine which tracks are skipped, so stale counts do not affect correctness.
        with_sizes = attach(user_ratings, self.sizes.look_up(user_ratings), "track_id")
        most_popular = first_n(
            with_sizes, "user_id", n_skipped, F.desc("n_users"), "track_id"
        )
        probe_tracks = materialize(
            user_ratings.join(most_popular, RATING_KEY, "left_anti")
            .select("track_id")
            .distinct()
        )

        overlap_counts = (
            counted(self._look_up(self.by_track, probe_tracks))
            .groupBy("user_id")
            .count()
        )
        candidates = materialize(
            overlap_counts.where(f"count >= {min_common - n_skipped}")
        )
        matrix = SparseMatrix.of(
            counted(self.histories(candidates.select("user_id").union(users)))
        )
        return matrix, materialize(top_neighbors(matrix, k, min_common, only=users))

    def _look_up(self, table: LookupTable, keys: DataFrame) -> DataFrame:
        stored = table.look_up(keys)
        if self.changes is None:
            return stored
        updates = skew_safe_semi_join(
            self.changes.select(*stored.columns), keys.select(table.layout.key)
        )
        return stored.join(updates, RATING_KEY, "left_anti").unionByName(updates)
