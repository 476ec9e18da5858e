"""Backfill missing track keys in plays by matching on artist and title."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAME_KEY = ["artist", "title"]


def recovered_keys(plays: DataFrame) -> DataFrame:
    """Infer a ``track_key`` for each artist and title that has plays with a null key.

    If other plays with that artist and title have exactly one distinct key, it is reused. If they
    have several, the result is null. If they have none, a surrogate key is hashed from the names.
    """
    by_key = (
        _add_normalized_names(plays)
        .dropna(subset=_NAME_KEY)
        .groupBy(*_NAME_KEY, "track_key")
        .count()
    )
    by_name = by_key.groupBy(*_NAME_KEY).agg(
        F.expr("sum(count) FILTER (WHERE track_key IS NULL) AS n_plays"),
        F.expr("count(track_key) AS n_candidates"),
        F.expr("min(track_key) AS track_key"),
    )
    surrogate_key = "'name:' || md5(artist || char(9) || title)"
    resolved_key = F.expr(
        f"CASE n_candidates WHEN 0 THEN {surrogate_key} WHEN 1 THEN track_key END"
    )
    return by_name.where("n_plays > 0").withColumn("track_key", resolved_key)


def fill_missing_keys(plays: DataFrame, key_lookup: DataFrame) -> DataFrame:
    """Return all plays with null keys filled from `recovered_keys`. Only those rows are joined."""
    null_key_plays = _add_normalized_names(plays.where("track_key IS NULL")).drop(
        "track_key"
    )
    repaired = null_key_plays.join(
        key_lookup.select(*_NAME_KEY, "track_key"), _NAME_KEY, "left"
    )
    return plays.where("track_key IS NOT NULL").union(repaired.select(*plays.columns))


def _add_normalized_names(plays: DataFrame) -> DataFrame:
    """Add ``artist`` and ``title``, trimmed and ASCII-lowercased, with empty strings set to null."""
    for target_col, source_col in zip(_NAME_KEY, ("artist_name", "track_name")):
        normalized = F.translate(
            F.trim(source_col), string.ascii_uppercase, string.ascii_lowercase
        )
        plays = plays.withColumn(target_col, F.nullif(normalized, F.lit("")))
    return plays
