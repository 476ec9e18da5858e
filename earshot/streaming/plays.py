"""Streaming jobs that consume the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.text import parse_utc_timestamp
from earshot.operators.plays import clean_plays, classify_line, play_counts
from earshot.operators.ranking import first_n
from earshot.plans.stores import PlayCountStore
from earshot.runtime import run_in_parallel, materialize
from earshot.sources.play_log import parse_play_lines
from earshot.sources.schemas import PLAYS_SCHEMA
from earshot.sources.table import DeduplicatedTable, AppendOnlyTable, KeyedTable
from earshot.streaming.job import StreamJob

PLAY_KEY = ["user_key", "played_at", "track_key"]

_HAS_PLAY_KEY = " AND ".join(f"{name} IS NOT NULL" for name in PLAY_KEY)


class PlayLogIngest(StreamJob):
    """Parses a stream of log lines and appends the cleaned, labelled plays to ``plays``.

    Rejected lines are written to ``quarantine`` with the rejection reason.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "user_key string, played_at timestamp_ntz, track_key string, song string"
        )
        self.plays = AppendOnlyTable(spark, f"{output}/plays", schema)
        self.quarantine = AppendOnlyTable(
            spark, f"{output}/quarantine", "line string, outcome string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_play_lines(stream_df).withColumn("outcome", classify_line())

    def process(self, batch_df: DataFrame, step: int) -> None:
        valid_df = clean_plays(batch_df.where("outcome = 'kept'"), keep=["played_at"])
        plays_df = valid_df.withColumn(
            "played_at", parse_utc_timestamp(F.col("played_at"))
        )
        run_in_parallel(
            self.spark,
            lambda: self.plays.write(plays_df, step),
            lambda: self.quarantine.write(batch_df.where("outcome != 'kept'"), step),
        )

    def result(self) -> DataFrame:
        return self.plays.read()


class PlayDeduplicator(StreamJob):
    """Deduplicates play events into ``plays``, regardless of how late duplicates arrive.

    Rows with a null user, timestamp or track cannot be deduplicated and go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.plays = DeduplicatedTable(
            spark, f"{output}/plays", PLAYS_SCHEMA, PLAY_KEY, time="played_at"
        )
        self.quarantine = AppendOnlyTable(spark, f"{output}/quarantine", PLAYS_SCHEMA)

    def process(self, batch_df: DataFrame, step: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.plays.add(batch_df.where(_HAS_PLAY_KEY), step),
            lambda: self.quarantine.write(
                batch_df.where(f"NOT ({_HAS_PLAY_KEY})"), step
            ),
        )

    def result(self) -> DataFrame:
        return self.plays.read()


class LiveRatings(StreamJob):
    """Incrementally updates the play counts and ratings in ``ratings`` as plays arrive."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.store = PlayCountStore(spark, output)

    def process(self, batch_df: DataFrame, step: int) -> None:
        self.store.add(materialize(play_counts(clean_plays(batch_df))), step)

    def result(self) -> DataFrame:
        return self.store.table.read().drop("old_rating")


class WeeklyChart(StreamJob):
    """Maintains each week's most played tracks in ``chart``, updating past weeks for late plays."""

    _TRACK_WEEK = ["week_start", "track_key"]

    def __init__(self, spark: SparkSession, output: str, length: int = 10):
        super().__init__(spark, output)
        self.length = length
        key_ddl = "week_start date, track_key string"
        counts_ddl = "n_plays bigint, n_listeners bigint"
        self.listeners = DeduplicatedTable(
            spark,
            f"{output}/listeners",
            f"{key_ddl}, user_key string",
            key=[*self._TRACK_WEEK, "user_key"],
            time="week_start",
        )
        self.totals = KeyedTable(
            spark, f"{output}/totals", f"{key_ddl}, {counts_ddl}", self._TRACK_WEEK
        )
        self.chart = KeyedTable(
            spark,
            f"{output}/chart",
            f"week_start date, rank int, track_key string, {counts_ddl}",
            key=["week_start", "rank"],
        )

    def process(self, batch_df: DataFrame, step: int) -> None:
        weekly_df = batch_df.withColumn("week_start", F.trunc("played_at", "week"))
        counts_df = materialize(play_counts(weekly_df, self.listeners.key))
        self._rank(
            self._add_up(counts_df, self.listeners.add(counts_df, step), step), step
        )

    def _add_up(
        self, counts_df: DataFrame, new_listeners_df: DataFrame, step: int
    ) -> DataFrame:
        key_cols = self._TRACK_WEEK
        union_df = (
            self.totals.read(matching=counts_df.select(*key_cols))
            .union(counts_df.selectExpr(*key_cols, "play_count", "0"))
            .union(new_listeners_df.selectExpr(*key_cols, "0", "1"))
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("n_plays", "n_listeners")]
        return self.totals.write(union_df.groupBy(*key_cols).agg(*agg_exprs), step)

    def _rank(self, updated_totals_df: DataFrame, step: int) -> None:
        """Re-rank only the current chart and the updated tracks, which suffices as totals never decrease."""
        current_chart_df = self.chart.read(
            matching=updated_totals_df.select("week_start")
        )
        unchanged_df = current_chart_df.drop("rank").join(
            updated_totals_df, self._TRACK_WEEK, "left_anti"
        )
        candidates_df = unchanged_df.unionByName(updated_totals_df)
        ranked_df = first_n(
            candidates_df, "week_start", self.length, F.desc("n_plays"), "track_key"
        )
        self.chart.write(ranked_df, step)

    def result(self) -> DataFrame:
        return self.chart.read()
