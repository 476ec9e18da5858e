"""Check that streaming jobs recover from a mid-batch crash without losing or duplicating data."""

import pathlib
from datetime import datetime, timedelta
from unittest import mock

import pytest
from numpy.testing import assert_allclose

from earshot.operators.factors import explode_vectors
from earshot.queries import inputs, inputs_sql, preparation_sql, streams, streams_sql
from earshot.runtime import create_small_dataframe
from earshot.sources.datasets import read_table
from earshot.sources.lines import append_lines, read_line_stream
from earshot.sources.replay import split_into_batches
from earshot.sources.schemas import RATING_UPDATES_SCHEMA, REQUESTS_SCHEMA
from earshot.streaming.plays import (
    LiveRatings,
    PlayDeduplicator,
    PlayLogIngest,
    WeeklyChart,
)
from earshot.streaming.ratings import LiveUserMeans, LiveUserVectors, ModelErrorMonitor
from earshot.streaming.serving import (
    LiveNeighborServer,
    RequestServer,
    ConversionTracker,
    merge_feeds,
)
from tests.support import dense
from tests.support.batch import parametrize_query_results
from tests.support.failures import stop_at
from tests.support.frames import (
    CELLS_SCHEMA,
    assert_same_rows,
    build_rank_one_model,
    rows,
    run_duckdb_query,
)


@pytest.fixture
def feed(spark, odd_dir):
    return lambda table: split_into_batches(read_table(spark, odd_dir, table), 2)


def run_with_crash_and_restart(create_job, batches, table):
    """Crash a job while it writes the second batch to ``table``, then resume with a new instance.

    Also check that no batch leaves behind streaming state or a DataFrame checkpoint.
    """
    failing_job = create_job()
    with stop_at(table, 2):
        failing_job.backfill(batches)
    job = create_job()
    with mock.patch.object(type(batches[0]), "checkpoint", side_effect=AssertionError):
        job.run(
            job.spark.readStream.schema(batches[0].schema).parquet(
                f"{job.output}/inbox"
            )
        )
    assert not pathlib.Path(job.output, "checkpoint", "state").exists()
    return job


def test_ingest_recovers_after_crash(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "play_log_lines")
    for batch in split_into_batches(lines):
        append_lines(batch, f"{tmp_path}/inbox")
    stream = read_line_stream(spark, f"{tmp_path}/inbox", files_per_batch=1)
    with stop_at("quarantine", 2):
        PlayLogIngest(spark, str(tmp_path)).run(stream)
    job = PlayLogIngest(spark, str(tmp_path))
    assert_same_rows(
        job.run(stream), run_duckdb_query(streams_sql.INGESTED_PLAYS, odd_dir)
    )
    assert job.result().count() + job.quarantine.read().count() == lines.count()


def test_running_job_picks_up_new_files(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    job = PlayLogIngest(spark, f"{tmp_path}/out")
    query = job.start(read_line_stream(spark, str(input_dir)), every="100 milliseconds")
    try:
        for count, name in enumerate("ab", start=1):
            (tmp_path / name).write_text(f"{name}\t\t\tAnn\tt1\tRun\n")
            (input_dir / name).hardlink_to(tmp_path / name)
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().count() == count
    finally:
        query.stop()


def test_ratings_recover_after_crash(spark, odd_dir, tmp_path, feed):
    job = run_with_crash_and_restart(
        lambda: LiveRatings(spark, str(tmp_path)), feed("plays"), "ratings"
    )
    assert_same_rows(
        job.result(), run_duckdb_query(preparation_sql.BINNED_COUNTS, odd_dir)
    )


def test_deduplication_recovers_after_crash(spark, odd_dir, tmp_path, feed):
    job = run_with_crash_and_restart(
        lambda: PlayDeduplicator(spark, str(tmp_path)), feed("plays"), "quarantine"
    )
    keys_df = job.result().select("user_key", "played_at", "track_key")
    assert_same_rows(keys_df, run_duckdb_query(streams_sql.DISTINCT_PLAYS, odd_dir))

    input_rows = rows(read_table(spark, odd_dir, "plays"))
    assert set(rows(job.result())) <= set(input_rows)
    assert rows(job.quarantine.read()) == [
        row for row in input_rows if None in (*row[:2], row[4])
    ]


def test_weekly_chart_recovers_after_crash(spark, odd_dir, tmp_path, feed):
    job = run_with_crash_and_restart(
        lambda: WeeklyChart(spark, str(tmp_path)), feed("plays"), "chart"
    )
    assert_same_rows(job.result(), run_duckdb_query(streams_sql.WEEKLY_CHART, odd_dir))


def test_user_means_recover_after_crash(spark, odd_dir, tmp_path, feed):
    ratings = inputs.ratings(spark, odd_dir)
    job = run_with_crash_and_restart(
        lambda: LiveUserMeans(ratings, str(tmp_path)), feed("rating_updates"), "means"
    )
    assert_same_rows(
        job.result(), run_duckdb_query(streams_sql.UPDATED_USER_MEANS, odd_dir)
    )


def test_user_vectors_recover_after_crash(spark, odd_dir, tmp_path, feed):
    job_args = (
        inputs.ratings(spark, odd_dir),
        inputs.load_current_model(spark, odd_dir).tracks,
    )
    updates = feed("rating_updates")
    job = run_with_crash_and_restart(
        lambda: LiveUserVectors(*job_args, str(tmp_path)), updates, "user_factors"
    )

    users, x = dense.entries_to_matrix(explode_vectors(job.result()), "user_id")
    tracks, y = dense.load_saved_vectors(odd_dir, "track")
    updated_ratings = dense.matrix(
        dense.view(odd_dir, "updated"), users, tracks
    ).ratings
    penalty = 0.001 * dense.view(odd_dir, "cells").user_id.nunique()
    assert_allclose(x, dense.solve_ridge(updated_ratings, y, penalty), atol=1e-10)


def test_error_monitor_recovers_after_crash(spark, odd_dir, tmp_path, feed):
    model = inputs.load_current_model(spark, odd_dir)
    updates = feed("rating_updates")
    job = run_with_crash_and_restart(
        lambda: ModelErrorMonitor(model, str(tmp_path)), updates, "daily_error"
    )
    assert_same_rows(
        job.result(), run_duckdb_query(streams_sql.DAILY_MODEL_ERROR, odd_dir)
    )


def test_request_server_recovers_after_crash(spark, odd_dir, tmp_path, feed):
    job_args = (
        inputs.load_current_model(spark, odd_dir),
        inputs.ratings(spark, odd_dir),
        str(tmp_path),
    )
    job = run_with_crash_and_restart(
        lambda: RequestServer(*job_args), feed("rec_requests"), "answers"
    )
    assert_same_rows(
        job.result(), run_duckdb_query(streams_sql.ANSWERED_REQUESTS, odd_dir)
    )


@pytest.mark.parametrize("arrives_last", ["request_id", "update_id"])
def test_conversion_window_bounds_are_inclusive(spark, tmp_path, arrives_last):
    requested_at = datetime(2024, 7, 3, 12)
    epsilon = timedelta(microseconds=1)
    week = timedelta(days=7)
    update_times = [
        requested_at - epsilon,
        requested_at,
        requested_at + week,
        requested_at + week + epsilon,
    ]
    events = merge_feeds(
        create_small_dataframe(
            spark,
            [(i, requested_at, 1 if i == 0 else None) for i in range(4)],
            REQUESTS_SCHEMA,
        ),
        create_small_dataframe(
            spark,
            [(i, time, 1, i, 3) for i, time in enumerate(update_times)],
            RATING_UPDATES_SCHEMA,
        ),
    )
    batches = [
        events.where(f"{arrives_last} {null_check}")
        for null_check in ("IS NULL", "IS NOT NULL")
    ]
    model = build_rank_one_model(spark, {1: 1}, dict.fromkeys(range(4), 1))
    job_args = model, create_small_dataframe(spark, [], CELLS_SCHEMA), str(tmp_path)

    job = run_with_crash_and_restart(
        lambda: ConversionTracker(*job_args), batches, "served"
    )
    assert rows(job.result(), "track_id", "taken_up") == list(
        enumerate([False, True, True, False])
    )


def expected_live_responses(data_dir, update_filter, request_filter):
    """Return responses to the matching requests, fully recomputed after the matching updates."""
    return run_duckdb_query(
        inputs_sql.query(
            inputs_sql.CURRENT_RATINGS_CTE,
            inputs_sql.UPDATED_RATINGS_CTE.replace(
                "rating_updates", f"(FROM rating_updates WHERE {update_filter})"
            ),
            inputs_sql.lists("updated", unrated=True),
            f"""SELECT DISTINCT r.*, rank, track_id, score FROM rec_requests r
                LEFT JOIN updated_lists USING (user_id) WHERE {request_filter}""",
        ),
        data_dir,
    )


def test_live_responses_reflect_only_updates_from_earlier_batches(
    spark, odd_dir, tmp_path
):
    feeds = [
        read_table(spark, odd_dir, table)
        for table in ("rec_requests", "rating_updates")
    ]
    events = merge_feeds(*feeds)

    def create_job():
        return LiveNeighborServer(inputs.ratings(spark, odd_dir), f"{tmp_path}/out")

    batches = [events.where("request_id < 30 OR update_id IS NOT NULL"), events]
    responses = run_with_crash_and_restart(create_job, batches, "answers").result()

    for update_filter, request_filter in [
        ("false", "request_id < 30"),
        ("true", "request_id >= 30"),
    ]:
        assert_same_rows(
            responses.where(request_filter),
            expected_live_responses(odd_dir, update_filter, request_filter),
        )


@parametrize_query_results(streams.stream_live_knn_recs, on=["sample"])
def test_live_query_responds_exactly_once_without_using_future_events(
    spark, result, data_dir
):
    requests = read_table(spark, data_dir, "rec_requests").distinct()
    assert rows(result.where("coalesce(rank, 1) = 1"), *requests.columns) == rows(
        requests
    )

    for monday in range(1, 28, 7):
        start, end = (f"'2024-07-{day:02d}'" for day in (monday, monday + 7))
        week_filter = f"requested_at >= {start} AND requested_at < {end}"
        expected = expected_live_responses(
            data_dir, f"updated_at < {start}", week_filter
        )
        assert_same_rows(result.where(week_filter), expected)
