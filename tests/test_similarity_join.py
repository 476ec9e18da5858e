"""Check the overlap and top-k joins against brute force, and bound their computational cost."""

from contextlib import contextmanager
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from earshot.operators import hits, knn, overlap, similarity
from earshot.operators.candidates import count_steps, nearby_pairs
from earshot.operators.crowds import HotBuckets
from earshot.operators.hits import PopularTracks
from earshot.operators.knn import (
    approx_neighbors,
    knn_predict,
    knn_recommend,
    top_neighbors,
)
from earshot.operators.matrix import SparseMatrix
from earshot.operators.overlap import PrefixBuckets, Groups
from earshot.operators.similarity import (
    co_ratings,
    likely_pairs,
    similar_pairs,
    symmetrize,
    score_affected_pairs,
)
from earshot.runtime import materialize, create_small_dataframe
from earshot.session import session_settings
from tests.support import dense
from tests.support.frames import rows


@contextmanager
def results_of(owner, name, keep=lambda result: result):
    """Spy on ``owner.name`` and collect its return values, passing each through ``keep``."""
    results, original = [], getattr(owner, name)

    def spy(*args, **kwargs):
        results.append(keep(original(*args, **kwargs)))
        return results[-1]

    with mock.patch.object(owner, name, spy):
        yield results


def skewed_ratings():
    """Generate ratings with power-law track popularity and two users who rate every track."""
    rng = np.random.default_rng(4)
    rated = rng.random((120, 90)) < 4 / (1 + np.arange(90))
    rated[[0, 77]] = True
    return rated * rng.integers(0, 6, rated.shape), rated


def to_sparse_matrix(spark, ratings, rated, lane_rows=None):
    cells = pa.table(
        [*np.nonzero(rated), ratings[rated]], ["user_id", "track_id", "rating"]
    )
    with session_settings(
        spark, {"spark.earshot.laneRows": str(lane_rows)} if lane_rows else {}
    ):
        return SparseMatrix.of(spark.createDataFrame(cells))


def cosine_similarities(ratings, rated):
    ratings = ratings.astype(float)
    rated = rated.astype(float)
    norms = np.sqrt(ratings**2 @ rated.T)
    denominator = norms * norms.T
    return (
        ratings @ ratings.T / np.where(denominator > 0, denominator, 1),
        rated @ rated.T,
    )


def brute_force_pairs(ratings, rated, pair_filter):
    scores, n_common = cosine_similarities(ratings, rated)
    return [
        (a, b, scores[a, b], n_common[a, b])
        for a, b in np.argwhere(pair_filter(n_common))
    ]


def brute_force_top_k(ratings, rated, k, min_common=10):
    scores, n_common = cosine_similarities(ratings, rated)
    eligible = (n_common >= min_common) & ~np.eye(len(n_common), dtype=bool)
    return [
        (a, rank, b, scores[a, b], n_common[a, b])
        for a, top_ids in enumerate(
            dense.top_n_columns(np.where(eligible, scores, -np.inf), k)
        )
        for rank, b in enumerate(top_ids, 1)
        if eligible[a, b]
    ]


def sample_popular_tracks(n_users, tracks_per_user, n_tracks):
    return np.random.default_rng(8).permuted(
        np.tile(np.arange(n_tracks) < tracks_per_user, (n_users, 1)), axis=1
    )


def find_pairs_sharing_ten_tracks(rated):
    rated, all_pairs = rated.astype(np.float32), []
    for offset in range(0, len(rated), 1000):
        pairs = offset + np.argwhere(
            rated[offset : offset + 1000] @ rated[offset:].T >= 10
        )
        all_pairs += [(a, b) for a, b in pairs.tolist() if a < b]
    return all_pairs


def listeners(spark, user_ids):
    return create_small_dataframe(
        spark, [(user_id,) for user_id in user_ids], "user_id long"
    )


@pytest.mark.parametrize("min_common", range(1, 40))
def test_min_overlap_guarantees_one_group_reaches_depth(min_common):
    groups = Groups.of(min_common)
    assert groups.count * (groups.depth - 1) < min_common


@pytest.mark.parametrize("min_common", [1, 4, 10])
def test_popular_track_pruning_preserves_all_pairs(spark, either_plan, min_common):
    ratings, rated = skewed_ratings()
    with session_settings(spark, {"spark.earshot.laneRows": "24"}):
        matrix = to_sparse_matrix(spark, ratings, rated)
    assert (
        matrix.columns.hot.counts.count() > 10 and matrix.rows.hot.counts.count() >= 2
    )
    expected = brute_force_pairs(ratings, rated, lambda n: np.triu(n >= min_common, 1))
    assert_allclose(rows(similar_pairs(matrix, min_common)), expected)


@pytest.fixture(scope="module")
def all_kinds(spark):
    """Ratings with niche tracks and a mix of user types.

    Covers casual, mainstream and heavy users, a dense cluster, and identical rating histories.
    """
    rng = np.random.default_rng(9)
    rated = rng.random((900, 400)) < np.where(np.arange(400) < 90, 0.17, 0.02)
    rated[:200, :90] &= rng.random((200, 90)) < 0.4
    rated[200:360, :14] |= rng.random((160, 14)) < 0.93
    rated[[5, 400, 899]] |= rng.random((3, 400)) < 0.6
    rated[6, 90:] = True
    ratings = rated * rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 5], rated.shape)
    ratings[210] = 0
    for source, duplicates in (
        (205, slice(600, 650)),
        (210, slice(650, 654)),
        (700, slice(10, 13)),
    ):
        ratings[duplicates], rated[duplicates] = ratings[source], rated[source]
    return to_sparse_matrix(spark, ratings, rated, lane_rows=48), ratings, rated


@pytest.mark.parametrize("min_common, row_cost, n_words", [(10, 1, 16), (6, 16, 1)])
def test_prefix_buckets_preserve_all_pairs_across_user_types(
    all_kinds, monkeypatch, min_common, row_cost, n_words
):
    matrix, ratings, rated = all_kinds
    monkeypatch.setattr(overlap, "_ROW_COST", row_cost)
    monkeypatch.setattr(overlap, "_LEAST_WORK", 0)
    monkeypatch.setattr(hits, "_MAX_WORDS", n_words)
    with results_of(PrefixBuckets, "of") as bucket_results:
        actual = rows(similar_pairs(matrix, min_common))
    assert_allclose(
        actual, brute_force_pairs(ratings, rated, lambda n: np.triu(n >= min_common, 1))
    )
    depths = rows(bucket_results[0].members.select("depth").distinct())
    assert bucket_results[0].largest > 48 and (len(depths) >= 3 or row_cost > 1)


def test_returns_all_pairs_for_query_users(spark, all_kinds):
    matrix, ratings, rated = all_kinds
    query_users = [*range(0, 900, 5), 6]
    query_mask = np.isin(np.arange(900), query_users)[:, None] & ~np.eye(
        900, dtype=bool
    )
    actual = similar_pairs(
        matrix, only=listeners(spark, [*query_users, 5, None, 12345])
    )
    assert_allclose(
        rows(actual),
        brute_force_pairs(ratings, rated, lambda n: (n >= 10) & query_mask),
    )


@pytest.mark.parametrize(
    "askers", [None, [5, 11, 201, 210, 620, 651, 800]], ids=["all", "some"]
)
def test_top_neighbors_match_brute_force_across_user_types(spark, all_kinds, askers):
    matrix, ratings, rated = all_kinds
    actual = top_neighbors(matrix, k=7, only=askers and listeners(spark, askers))
    expected = [
        row
        for row in brute_force_top_k(ratings, rated, 7)
        if not askers or row[0] in askers
    ]
    assert_allclose(rows(actual), expected)


def test_recommendations_and_predictions_match_brute_force_across_user_types(
    spark, all_kinds
):
    matrix, ratings, rated = all_kinds
    neighbors = materialize(top_neighbors(matrix, k=7))
    weights = np.zeros((900, 900))
    for a, _, b, score, _ in brute_force_top_k(ratings, rated, 7):
        weights[a, b] = score
    has_support = weights @ rated > 0
    weight_sums = np.where(has_support, weights @ rated, 1)

    scores = np.where(has_support & ~rated, weights @ ratings / weight_sums, -np.inf)
    expected_recs = [
        (a, rank, track, scores[a, track])
        for a, top_tracks in enumerate(dense.top_n_columns(scores, 5))
        for rank, track in enumerate(top_tracks, 1)
        if scores[a, track] > -np.inf
    ]
    actual = knn_recommend(matrix, neighbors, exclude_seen=True)
    assert_allclose(rows(actual, "user_id", "rank", "track_id", "score"), expected_recs)

    means = ratings.sum(axis=1, keepdims=True) / rated.sum(axis=1, keepdims=True)
    predictions = means + weights @ ((ratings - means) * rated) / weight_sums
    query_df = spark.range(900 * 40).selectExpr(
        "id DIV 40 AS user_id", "id % 40 * 10 AS track_id"
    )
    actual = rows(
        knn_predict(matrix, neighbors, query_df), "user_id", "track_id", "prediction"
    )
    assert_allclose(np.array(actual)[:, 2], predictions[:, ::10].ravel(), atol=1e-9)


@pytest.fixture(scope="module")
def busy(spark):
    """Every track is popular, but none is a hot key. Thirty users also share forty tracks."""
    rated = sample_popular_tracks(8000, 25, 300)
    rated[:30, 3:283:7] = True
    ratings = rated * np.random.default_rng(2).integers(1, 6, rated.shape)
    return (
        to_sparse_matrix(spark, ratings, rated),
        ratings,
        find_pairs_sharing_ten_tracks(rated),
    )


def test_uniformly_popular_tracks_use_buckets_instead_of_self_join(busy):
    matrix, _, expected = busy
    assert matrix.columns.hot.counts is None
    with results_of(PrefixBuckets, "of") as bucket_results:
        actual = rows(symmetrize(similar_pairs(matrix)), "user_id", "neighbor_id")
    assert actual == sorted(expected + [(b, a) for a, b in expected])
    assert bucket_results[0].n_rows < count_steps(matrix.cells, matrix) / 50


def test_pairs_sharing_many_buckets_are_emitted_once_per_group(busy):
    matrix, _, expected = busy
    pair_counts = rows(
        PrefixBuckets.of(PopularTracks.of(matrix), 10)
        .pairs()
        .groupBy("user_a", "user_b")
        .count()
    )
    assert [(a, b) for a, b, _ in pair_counts] == expected
    assert max(n for _, _, n in pair_counts) == Groups.of(10).count


def test_bitmap_collisions_do_not_emit_false_positive_pairs(spark, monkeypatch):
    monkeypatch.setattr(hits, "_MAX_WORDS", 1)
    monkeypatch.setattr(hits, "_BUSY_AUDIENCE", 0)
    rated = sample_popular_tracks(1000, 60, 1500)
    rated[:20, :200:4] = True
    popular_tracks = PopularTracks.of(to_sparse_matrix(spark, rated.astype(int), rated))
    track_groups = np.array(rows(popular_tracks.numbers, "track_id", "hit"))[:, 1] % 3
    blocks = (rated[:, track_groups == group_id].astype(float) for group_id in range(3))
    n_groups = np.triu(sum(block @ block.T >= 4 for block in blocks), 1)

    pair_counts = rows(
        PrefixBuckets.of(popular_tracks, 10).pairs().groupBy("user_a", "user_b").count()
    )
    assert pair_counts == [(a, b, n_groups[a, b]) for a, b in np.argwhere(n_groups)]
    assert n_groups.sum() < np.count_nonzero(np.triu(rated @ rated.T, 1)) / 20


@pytest.fixture(scope="module")
def chart_followers():
    """Each user rates about half of the top twelve tracks, plus twelve of 600 less popular ones."""
    rng = np.random.default_rng(5)
    rated = np.hstack(
        [rng.random((4000, 12)) < 0.6, sample_popular_tracks(4000, 12, 600)]
    )
    return rated * rng.integers(1, 6, rated.shape), rated


@pytest.mark.parametrize("n_words", [16, 1])
def test_top_track_buckets_are_split_by_tracks_from_other_groups(
    spark, chart_followers, monkeypatch, n_words
):
    monkeypatch.setattr(hits, "_MAX_WORDS", n_words)
    monkeypatch.setattr(overlap, "_CROWD_SHARE", 0.8)
    matrix = to_sparse_matrix(spark, *chart_followers, lane_rows=40)
    with results_of(PrefixBuckets, "of") as bucket_results:
        actual = rows(similar_pairs(matrix))
    assert_allclose(
        actual, brute_force_pairs(*chart_followers, lambda n: np.triu(n >= 10, 1))
    )

    # About 520 users rate all four top tracks in a group.
    (buckets,) = bucket_results
    sizes = rows(buckets.members.where("depth > 4").select("n_members").distinct())
    assert min(sizes)[0] <= buckets.crowd_size < max(sizes)[0] and buckets.largest < 260


def test_co_ratings_on_popular_tracks_include_only_qualifying_pairs(busy):
    matrix, ratings, expected_pairs = busy
    assert rows(co_ratings(matrix)) == [
        (a, b, track, ratings[a, track], ratings[b, track])
        for a, b in expected_pairs
        for track in np.flatnonzero(ratings[a] * ratings[b])
    ]


def test_prunes_most_candidates_for_heavy_users_with_saturated_bitmaps(
    spark, monkeypatch
):
    monkeypatch.setattr(hits, "_MAX_WORDS", 1)
    rated = sample_popular_tracks(3000, 20, 400)
    rated[:4] = sample_popular_tracks(4, 90, 400)
    matrix = to_sparse_matrix(spark, rated.astype(int), rated, lane_rows=80)
    with results_of(similarity, "_met_by_giants", keep=materialize) as candidate_dfs:
        actual = rows(
            similar_pairs(matrix, only=listeners(spark, range(4))), "user_a", "user_b"
        )
    n_common = rated[:4].astype(int) @ rated.T
    assert actual == [(a, b) for a, b in np.argwhere(n_common >= 10) if a != b]
    assert candidate_dfs[0].count() < np.count_nonzero(n_common) / 5


def test_bucketing_is_cheaper_than_self_join_for_users_with_many_popular_tracks(spark):
    rated = sample_popular_tracks(40_000, 25, 300)
    matrix = to_sparse_matrix(spark, rated.astype(int), rated)
    with results_of(PrefixBuckets, "of") as bucket_results:
        actual = rows(similar_pairs(matrix), "user_a", "user_b")
    assert actual == find_pairs_sharing_ten_tracks(rated)

    # A self-join takes this many steps even after pruning nine popular tracks per user.
    n_steps = count_steps(matrix.cells, matrix) * (16 / 25) ** 2
    assert (
        bucket_results[0].n_rows < n_steps / 100
        and bucket_results[0].n_comparisons < n_steps / 10
    )


def test_identical_histories_get_neighbors_without_pairwise_comparison(spark):
    cells = spark.range(20_000 * 12).selectExpr(
        "id DIV 12 user_id", "id % 12 track_id", "3 rating"
    )
    with results_of(knn, "nearest_pairs") as pair_dfs:
        actual = top_neighbors(SparseMatrix.of(cells))
    assert pair_dfs[0].isEmpty()
    is_correct = "neighbor_id = rank - int(rank <= user_id) AND n_common = 12 AND similarity > 0.999"
    totals = actual.selectExpr(
        "count(*)", f"count_if({is_correct})", "max(rank)", "sum(user_id)"
    )
    assert rows(totals) == [(4_000_000, 4_000_000, 200, 200 * sum(range(20_000)))]


def test_hot_bucket_emits_only_pairs_that_outrank_the_kth_neighbor(spark):
    rated = np.ones((3000, 10), dtype=bool)
    ratings = np.random.default_rng(3).integers(1, 6, rated.shape)
    with results_of(HotBuckets, "challengers", keep=materialize) as round_dfs:
        actual = rows(
            top_neighbors(to_sparse_matrix(spark, ratings, rated, lane_rows=190), k=5)
        )
    assert_allclose(actual, brute_force_top_k(ratings, rated, 5))
    # Without score thresholds, each of a user's sixteen tiles would emit five rows.
    assert (
        len(round_dfs) == 4
        and sum(df.count() for df in round_dfs) < 3000 * 16 * 5 / 1.8
    )


def test_search_stops_early_for_users_with_k_perfect_matches(spark):
    cells = spark.range(20_000 * 13).selectExpr(
        "id DIV 13 AS user_id",
        "IF(id % 13 = 12, id, id % 13) AS track_id",
        "3 AS rating",
    )
    with results_of(HotBuckets, "challengers", keep=materialize) as round_dfs:
        actual = top_neighbors(SparseMatrix.of(cells), k=5)
    assert [df.count() for df in round_dfs] == [pytest.approx(100_000, rel=0.02)]
    is_correct = "neighbor_id = rank - int(rank <= user_id) AND n_common = 12"
    assert rows(actual.selectExpr("count(*)", f"count_if({is_correct})")) == [
        (100_000, 100_000)
    ]


@pytest.fixture(scope="module")
def collectors(spark):
    """Every 25th user rates nearly all of 60 popular tracks; the others rate only a few."""
    rng = np.random.default_rng(6)
    rated = rng.random((500, 60)) < np.where(np.arange(500) % 25, 0.12, 0.9)[:, None]
    ratings = rated * rng.integers(1, 6, rated.shape)
    with session_settings(spark, {"spark.earshot.laneRows": "40"}):
        return to_sparse_matrix(spark, ratings, rated), ratings, rated


def test_heavy_users_are_not_joined_with_users_below_min_overlap(collectors):
    matrix, ratings, rated = collectors
    with mock.patch.object(
        similarity, "count_steps", wraps=count_steps
    ) as count_steps_spy:
        similar_pairs(matrix, only=matrix.cells.where("user_id % 25 = 0"))
    probe_df, candidate_matrix = count_steps_spy.call_args_list[0].args
    assert count_steps(probe_df, candidate_matrix) < count_steps(probe_df, matrix) / 3
    candidate_users = rows(candidate_matrix.cells.select("user_id").distinct())
    assert candidate_users == [
        (user,) for user in np.flatnonzero(rated.sum(axis=1) >= 10)
    ]
    expected = brute_force_pairs(ratings, rated, lambda n: np.triu(n >= 10, 1))
    assert_allclose(rows(similar_pairs(matrix)), expected)


def test_affected_pairs_include_users_whose_changed_track_was_pruned(spark, collectors):
    matrix, ratings, rated = collectors
    track = int(min(np.flatnonzero(rated[0]), key=lambda track: rated[:, track].sum()))
    changed_df = create_small_dataframe(
        spark, [(0, track)], "user_id long, track_id long"
    )
    pairs = brute_force_pairs(ratings, rated, lambda n: np.triu(n >= 10, 1))
    expected = [pair for pair in pairs if pair[0] == 0 and rated[pair[1], track]]
    assert_allclose(rows(score_affected_pairs(matrix, changed_df)), expected)


@pytest.fixture(scope="module")
def mainstream(spark):
    """12,000 users who each rate 11 of 34 popular tracks, and the pairs sharing at least ten."""
    rated = sample_popular_tracks(12_000, 11, 34)
    return to_sparse_matrix(
        spark, rated.astype(int), rated
    ), find_pairs_sharing_ten_tracks(rated)


def test_avoids_all_pairs_join_when_all_tracks_are_popular(mainstream):
    matrix, expected = mainstream
    buckets = PrefixBuckets.of(PopularTracks.of(matrix), 10)
    assert buckets.largest <= buckets.crowd_size
    assert buckets.pairs().count() < 12_000**2 / 2 / 1000
    assert rows(similar_pairs(matrix), "user_a", "user_b") == expected


def test_approximate_pairs_have_high_recall_when_all_tracks_are_popular(mainstream):
    matrix, expected = mainstream
    assert nearby_pairs(matrix, 10, 64).count() < 12_000**2 / 2 / 50
    actual = set(rows(likely_pairs(matrix, 10, 64), "user_a", "user_b"))
    assert actual <= set(expected) and len(actual) >= 0.8 * len(expected)


def test_approximate_search_compares_a_small_fraction_of_pairs(mainstream):
    matrix, expected = mainstream
    with (
        results_of(PrefixBuckets, "of") as bucket_results,
        results_of(similarity, "nearby_pairs", keep=materialize) as candidate_dfs,
        results_of(knn, "borrowed_pairs", keep=materialize) as expansion_dfs,
    ):
        neighbors = approx_neighbors(matrix)
    actual = rows(neighbors.where("user_id < neighbor_id"), "user_id", "neighbor_id")
    assert set(actual) <= set(expected) and len(actual) >= 0.8 * len(expected)
    (sample_buckets,) = bucket_results
    assert sample_buckets.members.where("asks").select("user").distinct().count() < 450
    n_candidates = sum(pairs.count() for pairs in candidate_dfs + expansion_dfs)
    assert sample_buckets.n_comparisons + n_candidates < 12_000**2 / 2 / 15


def test_small_groups_are_resampled_until_recall_is_high(spark):
    rated = sample_popular_tracks(1500, 11, 20)
    matrix = to_sparse_matrix(spark, rated.astype(int), rated)
    expected = {
        (a, b) for a, b in np.argwhere(rated.astype(int) @ rated.T >= 10) if a != b
    }
    actual = set(rows(approx_neighbors(matrix, group_size=8), "user_id", "neighbor_id"))
    assert actual < expected and len(actual) >= 0.85 * len(expected)


def test_neighbor_expansion_reaches_high_recall_in_dense_cluster_without_exact_join(
    spark,
):
    rated = np.ones((2000, 10), dtype=bool)
    ratings = np.random.default_rng(3).integers(1, 6, rated.shape)
    with (
        results_of(knn, "nearest_pairs") as exact_dfs,
        results_of(knn, "likely_pairs", keep=materialize) as group_pair_dfs,
    ):
        neighbors = approx_neighbors(
            to_sparse_matrix(spark, ratings, rated), k=30, group_size=8
        )
    expected = {(a, b) for a, _, b, _, _ in brute_force_top_k(ratings, rated, 30)}
    assert len(expected & set(rows(neighbors, "user_id", "neighbor_id"))) >= 0.85 * len(
        expected
    )

    # The exact join ran only for the sampled users, and grouping alone had low recall.
    group_pairs = {
        pair for pairs in group_pair_dfs for pair in rows(pairs, "user_a", "user_b")
    }
    assert (
        len(exact_dfs) == 1
        and sum(tuple(sorted(pair)) in group_pairs for pair in expected)
        < len(expected) / 3
    )
