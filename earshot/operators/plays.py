"""Clean raw plays and derive play counts, ratings and integer ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.scores import RATING_BINS, rating_bin
from earshot.functions.text import strip_non_ascii, has_ascii, song_label
from earshot.operators.numbering import number_rows
from earshot.operators.skew import attach
from earshot.runtime import materialize

NAME_COLUMNS = ("artist_name", "track_name")
REQUIRED_COLUMNS = ("user_key", "track_key", *NAME_COLUMNS)
COUNT_KEY = ("user_key", "track_key", "song")


def _is_complete() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def _has_ascii_names() -> Column:
    return has_ascii(F.col("artist_name")) & has_ascii(F.col("track_name"))


def drop_incomplete(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop plays with a null user key, track key, artist name or track name.

    Other columns, such as the timestamp and artist key, are not checked for nulls and are omitted
    unless listed in ``keep``.
    """
    return plays.where(_is_complete()).select(*REQUIRED_COLUMNS, *keep)


def clean_names(plays: DataFrame) -> DataFrame:
    """Strip non-ASCII characters from both names, dropping plays where either becomes empty."""
    cleaned = {name: strip_non_ascii(F.col(name)) for name in NAME_COLUMNS}
    return plays.where(_has_ascii_names()).withColumns(cleaned)


def label_tracks(plays: DataFrame) -> DataFrame:
    """Add the ``song`` label."""
    return plays.withColumn(
        "song", song_label(F.col("track_name"), F.col("artist_name"))
    )


def clean_plays(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete plays, clean the names and add a label. Supports streaming DataFrames."""
    return label_tracks(clean_names(drop_incomplete(plays, keep)))


def classify_line() -> Column:
    """Classify a parsed log line as ``kept`` or by the first cleaning rule that it fails."""
    return (
        F.when(~F.col("well_formed"), "malformed")
        .when(~_is_complete(), "incomplete")
        .when(~_has_ascii_names(), "no_ascii_name")
        .otherwise("kept")
    )


def quality_report(parsed_lines: DataFrame) -> DataFrame:
    """Return the count and fraction of lines with each outcome, per ``file_name``."""
    counts = parsed_lines.groupBy("file_name", classify_line().alias("outcome")).count()
    return counts.selectExpr(
        "file_name",
        "outcome",
        "count AS n_lines",
        "count / sum(count) OVER (PARTITION BY file_name) AS share",
    )


def play_counts(plays: DataFrame, group_cols: Sequence[str] = COUNT_KEY) -> DataFrame:
    """Compute ``play_count`` by ``group_cols``, ignoring plays with a null in any of them."""
    return (
        plays.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("play_count"))
    )


def bin_play_counts(
    counts: DataFrame,
    user_col: str = "user_key",
    bins: int = RATING_BINS,
    output_col: str = "rating",
) -> DataFrame:
    """Convert ``play_count`` to a rating using equal-width bins between each user's min and max.

    The bounds are aggregated and joined back, because a window would send all rows of a heavy
    user, such as a shared account, to one task.
    """
    with_bounds = attach(counts, _play_count_bounds(counts, user_col), user_col)
    return with_bounds.select(*counts.columns, _rating_expr(bins).alias(output_col))


def _play_count_bounds(counts: DataFrame, user_col: str) -> DataFrame:
    return counts.groupBy(user_col).agg(
        F.min("play_count").alias("_lowest"), F.max("play_count").alias("_highest")
    )


def _rating_expr(bins: int) -> Column:
    return rating_bin(F.col("play_count"), F.col("_lowest"), F.col("_highest"), bins)


def distinct_keys(
    df: DataFrame, user_col: str = "user_key", track_col: str = "track_key"
) -> DataFrame:
    """Return distinct non-null user and track keys as ``kind`` and ``raw_key``, in one scan."""
    keys = df.selectExpr(
        f"stack(2, 'user', {user_col}, 'track', {track_col}) AS (kind, raw_key)"
    )
    return keys.where("raw_key IS NOT NULL").distinct()


def encode_ids(
    keys: DataFrame, start_ids: Mapping[str, int] | None = None
) -> DataFrame:
    """Assign consecutive ids per ``kind`` in code-point order, from 0 or ``start_ids``."""
    return number_rows(keys, ["raw_key"], "id", per="kind", start=start_ids)


def materialize_ids(df: DataFrame) -> DataFrame:
    """Encode the keys of ``df`` like `encode_ids`, but unsorted and from one compressed copy."""
    return number_rows(
        distinct_keys(df), ["raw_key"], "id", per="kind", store=materialize
    )


def dictionary(ids: DataFrame, kind: str) -> DataFrame:
    """Return the key-to-id mapping for one kind as ``<kind>_key`` and ``<kind>_id``."""
    return ids.where(F.col("kind") == kind).selectExpr(
        f"raw_key AS {kind}_key", f"id AS {kind}_id"
    )


def attach_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add the ``user_id`` and ``track_id`` for each row's keys.

    Tracks are joined first, which avoids reshuffling their keys and leaves each user's rows
    co-located.
    """
    users = dictionary(ids, "user")
    tracks = dictionary(ids, "track")
    other_cols = (name for name in df.columns if name not in ("track_key", "user_key"))
    joined = df.join(tracks, "track_key").join(users, "user_key")
    return joined.select("track_key", "user_key", *other_cols, "user_id", "track_id")


def rate_with_ids(counts: DataFrame, ids: DataFrame) -> DataFrame:
    """Combine `attach_ids` and `bin_play_counts`, adding user ids and bounds in a single join."""
    user_bounds = _play_count_bounds(counts, "user_key").join(
        dictionary(ids, "user"), "user_key"
    )
    with_bounds = attach(
        counts.join(dictionary(ids, "track"), "track_key"), user_bounds, "user_key"
    )
    return with_bounds.select(
        "user_id", "track_id", _rating_expr(RATING_BINS).alias("rating")
    )


def attach_keys(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add the original ``user_key`` and ``track_key`` for each row's ids."""
    users = dictionary(ids, "user")
    tracks = dictionary(ids, "track")
    return df.join(users, "user_id").join(tracks, "track_id")


class PreparedRatings(NamedTuple):
    """The ordered rows of a ratings file and their key-to-id mappings."""

    rated: DataFrame
    ids: DataFrame


def prepare_ratings(plays: DataFrame, bins: int = RATING_BINS) -> PreparedRatings:
    """Clean and aggregate raw plays into numbered rating rows, scanning the input once."""
    counts = materialize(play_counts(clean_plays(plays)))
    ids = materialize(encode_ids(distinct_keys(counts)))
    ratings = number_rows(
        attach_ids(bin_play_counts(counts, bins=bins), ids), COUNT_KEY, "row_id"
    )
    return PreparedRatings(
        ratings.select("row_id", "song", "play_count", "user_id", "track_id", "rating"),
        ids,
    )
