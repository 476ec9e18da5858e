"""Streaming jobs that serve recommendation requests and track conversions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.factors import FactorModel, als_recommend, als_recommend_new
from earshot.operators.knn import NUM_NEIGHBORS, knn_recommend, top_neighbors
from earshot.operators.matrix import SparseMatrix
from earshot.operators.ratings import RATING_KEY, is_valid_rating
from earshot.operators.similarity import MIN_COMMON
from earshot.operators.skew import attach
from earshot.plans.stores import RatingStore
from earshot.runtime import run_in_parallel, materialize
from earshot.sources.schemas import REQUESTS_SCHEMA
from earshot.sources.table import DeduplicatedTable, AppendOnlyTable, KeyedTable
from earshot.streaming.job import StreamJob

# Minimum number of ratings in a full neighbourhood. If a batch's neighbourhoods could cover the
# whole table, filtering down to them costs more in shuffles than it saves.
_RATINGS_PER_ASKER = NUM_NEIGHBORS * MIN_COMMON


def merge_feeds(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Union requests and rating updates into one stream, filling missing columns with nulls."""
    return requests.unionByName(updates, allowMissingColumns=True)


def _filter_updates(events: DataFrame) -> DataFrame:
    return events.where("update_id IS NOT NULL")


def _filter_requests(events: DataFrame) -> DataFrame:
    return events.where("request_id IS NOT NULL")


def _create_request_table(job: StreamJob, name: str, schema: str) -> DeduplicatedTable:
    return DeduplicatedTable(
        job.spark, f"{job.output}/{name}", schema, ["request_id"], "requested_at"
    )


def _precompute_recommendations(
    job: StreamJob, recommend: Callable[[], DataFrame]
) -> DataFrame:
    """Precompute recommendations for all users. The model is static, so serving is only a lookup."""
    schema = "user_id bigint, rank int, track_id bigint, score double"
    table = AppendOnlyTable(job.spark, f"{job.output}/lists", schema)
    return table.written(0) if table.has(0) else table.write(recommend(), 0)


class RequestServer(StreamJob):
    """Writes the user's top-ranked track from a model to ``answers``, once per request."""

    def __init__(self, model: FactorModel, ratings: DataFrame, output: str):
        super().__init__(ratings.sparkSession, output)
        schema = f"{REQUESTS_SCHEMA}, track_id bigint, score double"
        self.answers = _create_request_table(self, "answers", schema)
        self._best = _precompute_recommendations(
            self, lambda: als_recommend(model, materialize(ratings))
        )

    def process(self, batch: DataFrame, step: int) -> None:
        self.answers.add(batch.join(self._best, "user_id", "left"), step)

    def result(self) -> DataFrame:
        return self.answers.read()


class ConversionTracker(StreamJob):
    """Serves five new tracks per request and flags those rated within ``days`` of the request.

    Consumes the stream from `merge_feeds`; a request and its matching update may arrive in either
    order. Time is bucketed into periods of ``days``, and only the earliest and latest update times
    are stored per (user, track, period). A request's attribution window spans the end of one period
    and the start of the next, so two lookups suffice however often the user requests or re-rates.
    """

    _PERIOD_KEY = [*RATING_KEY, "period"]

    def __init__(
        self, model: FactorModel, ratings: DataFrame, output: str, days: int = 7
    ):
        super().__init__(ratings.sparkSession, output)
        self.days = days
        self.requests = _create_request_table(self, "requests", REQUESTS_SCHEMA)
        self.periods = KeyedTable(
            self.spark,
            f"{output}/update_periods",
            "user_id bigint, track_id bigint, period bigint, "
            "earliest timestamp_ntz, latest timestamp_ntz",
            key=self._PERIOD_KEY,
        )
        self.served = KeyedTable(
            self.spark,
            f"{output}/served",
            f"{REQUESTS_SCHEMA}, rank int, track_id bigint, taken_up boolean",
            key=[*RATING_KEY, "request_id", "rank"],
        )
        self._lists = _precompute_recommendations(
            self, lambda: als_recommend_new(model, materialize(ratings))
        )

    def process(self, batch: DataFrame, step: int) -> None:
        requests, updated_periods = run_in_parallel(
            self.spark,
            lambda: self.requests.add(_filter_requests(batch), step),
            lambda: self._note_updates(_filter_updates(batch), step),
        )
        unconverted = self.served.read(
            matching=updated_periods.select(*RATING_KEY)
        ).where("NOT taken_up")
        newly_served = requests.join(self._lists, "user_id").drop("score")
        self._decide(
            materialize(unconverted.drop("taken_up").unionByName(newly_served)), step
        )

    def _period(self, time: str) -> str:
        return f"floor(unix_date(date({time})) / {self.days})"

    def _note_updates(self, updates: DataFrame, step: int) -> DataFrame:
        period = self._period("updated_at")
        update_times = updates.where(is_valid_rating()).selectExpr(
            *RATING_KEY,
            f"{period} AS period",
            "updated_at AS earliest",
            "updated_at AS latest",
        )
        existing = self.periods.read(matching=update_times.select(*self._PERIOD_KEY))
        min_max_aggs = F.min("earliest").alias("earliest"), F.max("latest").alias(
            "latest"
        )
        merged = (
            existing.union(update_times).groupBy(self._PERIOD_KEY).agg(*min_max_aggs)
        )
        return self.periods.write(merged, step)

    def _decide(self, served: DataFrame, step: int) -> None:
        request_period = self._period("requested_at")
        lookups = served.selectExpr(
            "*", f"explode(array({request_period}, {request_period} + 1)) AS period"
        )
        periods = self.periods.read(matching=served.select(*RATING_KEY))
        window_end = f"requested_at + INTERVAL {self.days} DAY"
        in_window = f"latest >= requested_at AND earliest <= {window_end}"
        conversion_flags = (
            attach(lookups, periods, self._PERIOD_KEY, "left")
            .groupBy(*served.columns)
            .agg(F.expr(f"count_if({in_window}) > 0 AS taken_up"))
        )
        self.served.write(conversion_flags, step)

    def result(self) -> DataFrame:
        return self.served.read().select("request_id", "rank", *RATING_KEY, "taken_up")


class LiveNeighborServer(StreamJob):
    """Serves k-NN recommendations from ratings that are updated by the stream.

    Consumes the stream from `merge_feeds`. Each new request gets up to five unrated tracks in
    ``answers``, or one row with a null track. Requests are served from ``ratings`` as of the start
    of the batch, so they never wait for an update or use one made after the request. The batch's
    updates are upserted afterwards. Neighbours are computed only for the requesting users; when
    there are few of them, this reads a second copy of the ratings that is partitioned by track.
    """

    def __init__(self, ratings: DataFrame, output: str):
        super().__init__(ratings.sparkSession, output)
        schema = f"{REQUESTS_SCHEMA}, rank int, track_id bigint, score double"
        self.requests = _create_request_table(self, "requests", REQUESTS_SCHEMA)
        self.answers = AppendOnlyTable(self.spark, f"{output}/answers", schema)
        self.ratings = RatingStore(self.spark, output)
        rating_schema = "track_id bigint, user_id bigint, rating int"
        self.audiences = KeyedTable(
            self.spark, f"{output}/audiences", rating_schema, ["track_id", "user_id"]
        )
        self.audiences.write(self.ratings.seed(ratings), 0)

    def process(self, batch: DataFrame, step: int) -> None:
        if not self.answers.has(step):
            self._answer(self.requests.add(_filter_requests(batch), step), step)
        self.audiences.write(self.ratings.apply(_filter_updates(batch), step), step)

    def _answer(self, requests: DataFrame, step: int) -> None:
        rating_matrix, neighbors = self._neighborhoods(requests.select("user_id"))
        recommendations = knn_recommend(rating_matrix, neighbors, exclude_seen=True)
        self.answers.write(attach(requests, recommendations, "user_id", "left"), step)

    def _neighborhoods(self, users: DataFrame) -> tuple[SparseMatrix, DataFrame]:
        """Return a rating matrix covering ``users`` and their neighbours, and the neighbour pairs."""
        all_ratings = self.ratings.read()
        if users.distinct().count() * _RATINGS_PER_ASKER >= all_ratings.count():
            matrix = SparseMatrix.of(all_ratings)
            return matrix, top_neighbors(matrix, only=users)
        rated_tracks = self.ratings.read(matching=users).select("track_id").distinct()
        candidate_matrix = SparseMatrix.of(
            self.audiences.read(matching=materialize(rated_tracks))
        )
        neighbors = materialize(top_neighbors(candidate_matrix, only=users))
        users_and_neighbors = neighbors.selectExpr(
            "explode(array(user_id, neighbor_id)) AS user_id"
        )
        return (
            SparseMatrix.of(self.ratings.read(matching=users_and_neighbors)),
            neighbors,
        )

    def result(self) -> DataFrame:
        return self.answers.read()
