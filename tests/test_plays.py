"""Tests for cleaning, counting, binning and numbering plays."""

import hashlib
import math
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from earshot.functions.text import parse_utc_timestamp
from earshot.operators.numbering import number_rows
from earshot.operators.plays import bin_play_counts, clean_plays, prepare_ratings
from earshot.operators.ratings import (
    audit_ratings,
    current_ratings,
    split_ratings,
    track_names,
)
from earshot.operators.repair import fill_missing_keys, recovered_keys
from earshot.operators.sessions import sessionize
from earshot.runtime import create_small_dataframe
from earshot.session import session_settings
from earshot.sources.schemas import PLAYS_SCHEMA, RATINGS_SCHEMA
from tests.support.frames import rows

SAMPLE_PLAYS = [
    *[("u_b", None, "a1", "Zoë", "t2", "Café")] * 3,
    ("u_b", None, None, "Ann", "t1", "Run"),
    *[("u_b", None, "a3", "Bo", "t3", "Yes, No")] * 2,
    *[("u_a", None, "a2", "Ann", "t1", "Run")] * 2,
    *[("u_a", None, "a2", "Ann", "t1", "Run (live)")] * 2,
    ("u_a", None, "a4", "東京", "t4", "Song"),
    ("u_a", None, "a2", "Ann", None, "Walk"),
    ("u_c", None, "a5", "東 京", "t5", "Song"),
]


def test_prepare_ratings_matches_hand_computed_example(spark):
    ratings = prepare_ratings(
        create_small_dataframe(spark, SAMPLE_PLAYS, PLAYS_SCHEMA)
    ).rated
    assert list(map(tuple, ratings.collect())) == [
        (0, "Run (live) :by Ann", 2, 0, 0, 3),
        (1, "Run :by Ann", 2, 0, 0, 3),
        (2, "Run :by Ann", 1, 1, 0, 1),
        (3, "Caf :by Zo", 3, 1, 1, 5),
        (4, "Yes, No :by Bo", 2, 1, 2, 3),
        (5, "Song :by  ", 1, 2, 3, 3),
    ]
    assert current_ratings(ratings).count() == 5
    assert rows(track_names(ratings, "first"))[0] == (0, "Run (live) :by Ann")
    assert rows(track_names(ratings, "last"))[0] == (0, "Run :by Ann")


def test_clean_plays_is_idempotent(spark):
    cleaned = clean_plays(create_small_dataframe(spark, SAMPLE_PLAYS, PLAYS_SCHEMA))
    assert rows(clean_plays(cleaned)) == rows(cleaned)


@pytest.mark.parametrize("bins", [4, 5])
def test_binning_is_exact_at_bin_boundaries(spark, bins):
    ranges = [(low, low + width) for low in (1, 7, 10**15) for width in range(36)]
    counts = [
        (f"{low}-{high}", count)
        for low, high in ranges
        for count in range(low, high + 1)
    ]
    ratings = bin_play_counts(
        create_small_dataframe(spark, counts, "user_key string, play_count bigint"),
        bins=bins,
    )
    for user, count, rating in rows(ratings):
        low, high = map(int, user.split("-"))
        position = Fraction(count - low, high - low) if high > low else Fraction(1, 2)
        assert rating == max(1, math.ceil(bins * position))


def test_row_numbers_are_consecutive_per_group_across_partitions(spark):
    keys = spark.range(3000).selectExpr(
        "IF(id < 1000, 'a', 'b') AS kind", "md5(string(id)) AS key"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = number_rows(keys, ["key"], "id", per="kind", start={"b": 50})
    assert numbered.rdd.getNumPartitions() > 1
    assert [row[-1] for row in rows(numbered)] == [*range(1000), *range(50, 2050)]


def test_split_is_complete_and_independent_of_partitioning(spark):
    cells = spark.range(2000).selectExpr("id DIV 40 AS user_id", "id AS track_id")
    train, test = split_ratings(cells)
    assert sorted(rows(train) + rows(test)) == rows(cells)
    assert train.count() == pytest.approx(1400, abs=60)
    assert rows(split_ratings(cells.repartition(3)).train) == rows(train)
    assert rows(split_ratings(cells, seed=1).train) != rows(train)


def test_audit_handles_extreme_counts_without_overflow(spark):
    records = [(0, "a", -(2**63), 1, 1, 1), (1, "a", 2**63 - 1, 1, 2, 4)]
    findings = audit_ratings(create_small_dataframe(spark, records, RATINGS_SCHEMA))
    assert rows(findings, "row_id", "problem") == [(1, "count_mismatch")]


def test_parses_only_valid_timestamps_in_strict_format(spark):
    texts = [
        "2024-02-29T23:59:59Z",
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "0000-01-01T00:00:00Z",
        "2024-01-01T00:00:00Z\n",
        "2024-1-01T00:00:00Z",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00+00:00",
    ]
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    parsed = df.select(parse_utc_timestamp(df.text).cast("string")).collect()
    assert [row[0] for row in parsed] == ["2024-02-29 23:59:59", *[None] * 8]


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    times = [
        datetime(2024, 1, 1, 23, 20) + timedelta(seconds=s)
        for s in (0, 1800, 3600, 5401)
    ]
    plays = [("u", time, track) for time, track in zip([times[0], *times], "baccd")]
    schema = "user_key string, played_at timestamp_ntz, track_key string"
    sessionized = sessionize(
        create_small_dataframe(spark, [*plays, *plays, ("u", None, "e")], schema)
    )
    assert rows(sessionized.sessions) == [
        ("u", 1, times[0], times[2], 4),
        ("u", 2, times[3], times[3], 1),
    ]
    assert rows(sessionized.transitions) == [("u", "a", "b"), ("u", "b", "c")]


def test_fill_missing_keys_changes_only_missing_keys(spark):
    def create_plays_df(*keys):
        titles = ["Run", " RUN ", "Two", "Two", "two", "New", " ", None]
        records = [
            (str(n), None, None, "Ann", *play)
            for n, play in enumerate(zip(keys, titles))
        ]
        return create_small_dataframe(spark, records, PLAYS_SCHEMA)

    new_key = "name:" + hashlib.md5(b"ann\tnew").hexdigest()
    repaired = create_plays_df("t1", "t1", "t2", "t3", None, new_key, None, None)
    for input_df in (
        create_plays_df("t1", None, "t2", "t3", None, None, None, None),
        repaired,
    ):
        assert rows(fill_missing_keys(input_df, recovered_keys(input_df))) == rows(
            repaired
        )
