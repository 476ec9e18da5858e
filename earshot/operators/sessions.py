"""Sessionize plays and compute track-to-track transitions within sessions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.ranking import first_n
from earshot.runtime import materialize

SESSION_GAP_MINUTES = 30

_TRANSITION_KEY = ["track_key", "next_track_key"]


class SessionTables(NamedTuple):
    """Sessionization output: one row per session, and one row per track change within a session."""

    sessions: DataFrame
    transitions: DataFrame


def sessionize(
    plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> SessionTables:
    """Split each user's deduplicated plays into sessions at gaps longer than ``gap_minutes``.

    Plays are sorted by time and track only within time buckets of ``gap_minutes``, which cannot
    contain a session boundary. The per-bucket aggregates are then merged into sessions, so no task
    sorts a user's full history.
    """
    gap_interval = f"INTERVAL {gap_minutes} MINUTE"
    epoch_minute = (
        "1440L * unix_date(date(played_at)) + 60 * hour(played_at) + minute(played_at)"
    )
    bucket_window = Window.partitionBy("user_key", "slot").orderBy(
        "played_at", "track_key"
    )
    bucketed_plays = materialize(
        plays.select("user_key", "played_at", "track_key")
        .dropna()
        .distinct()
        .withColumn("slot", F.expr(f"floor(({epoch_minute}) / {gap_minutes})"))
        .withColumn("next_track_key", F.lead("track_key").over(bucket_window))
    )

    play_struct = F.struct("played_at", "track_key")
    user_window = Window.partitionBy("user_key")
    buckets = materialize(
        bucketed_plays.groupBy("user_key", "slot")
        .agg(
            F.min(play_struct).alias("head"),
            F.max(play_struct).alias("tail"),
            F.count("*").alias("n_plays"),
        )
        .withColumn("before", F.lag("tail").over(user_window.orderBy("slot")))
        .withColumn(
            "opens",
            F.expr(
                f"(head.played_at <= before.played_at + {gap_interval}) IS NOT TRUE"
            ),
        )
        .withColumn("session", F.count_if("opens").over(user_window.orderBy("slot")))
    )
    sessions = buckets.groupBy("user_key", "session").agg(
        F.min("head.played_at").alias("first_played_at"),
        F.max("tail.played_at").alias("last_played_at"),
        F.sum("n_plays").alias("n_plays"),
    )
    cross_bucket_transitions = buckets.where("NOT opens").select(
        "user_key", "before.track_key", "head.track_key"
    )
    transitions = bucketed_plays.select("user_key", *_TRANSITION_KEY).union(
        cross_bucket_transitions
    )
    return SessionTables(sessions, transitions.where("track_key != next_track_key"))


def top_next_tracks(transitions: DataFrame, n: int = 5) -> DataFrame:
    """Return each track's top ``n`` next tracks by user count, with their ``share`` of its transitions."""
    user_counts = transitions.groupBy(*_TRANSITION_KEY, "user_key").count()
    transition_counts = materialize(
        user_counts.groupBy(*_TRANSITION_KEY).agg(
            F.count("*").alias("n_users"), F.sum("count").alias("n_transitions")
        )
    )
    outgoing_totals = transition_counts.groupBy("track_key").agg(
        F.sum("n_transitions").alias("n_exits")
    )
    ranked = first_n(
        transition_counts,
        "track_key",
        n,
        F.desc("n_users"),
        F.desc("n_transitions"),
        _TRANSITION_KEY[1],
    )
    shares = ranked.join(outgoing_totals, "track_key").withColumn(
        "share", F.expr("n_transitions / n_exits")
    )
    return shares.select(
        "track_key", "rank", "next_track_key", "n_users", "n_transitions", "share"
    )
