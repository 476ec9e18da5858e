"""Nearest-neighbor collaborative filtering: neighborhoods, predictions and recommendations."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.candidates import borrowed_pairs
from earshot.operators.hits import has_popular_tracks
from earshot.operators.matrix import SparseMatrix
from earshot.operators.plays import (
    play_counts,
    rate_with_ids,
    materialize_ids,
    attach_keys,
)
from earshot.operators.probing import lookup_cells
from earshot.operators.ranking import top_n
from earshot.operators.ratings import RATING_KEY, user_means
from earshot.operators.similarity import (
    MIN_COMMON,
    PAIR_KEY,
    add_reversed_pairs,
    top_k_pairs,
    likely_pairs,
    nearest_pairs,
    score_candidate_pairs,
)
from earshot.operators.skew import attach
from earshot.operators.twins import DuplicateUserGroups
from earshot.operators.voting import AggregationSpec, VoteVolume, tally
from earshot.runtime import shuffle_cleanup, materialize

log = logging.getLogger(__name__)

NUM_NEIGHBORS = 200
NUM_TRACK_NEIGHBORS = 20
NUM_RECOMMENDATIONS = 5

# Target recall of the approximate search, measured on a random sample of about this many users.
TARGET_RECALL = 0.9
RECALL_SAMPLE_SIZE = 400

# Maximum fraction of users to sample, and minimum pairs needed to rely on the sample alone.
_RECALL_SAMPLE_FRACTION = 0.1
_MIN_SAMPLE_PAIRS = 100
_MAX_PASSES = 16


def top_neighbors(
    matrix: SparseMatrix,
    k: int = NUM_NEIGHBORS,
    min_common: int = MIN_COMMON,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return each user's ``k`` most similar users with at least ``min_common`` shared tracks.

    ``only`` restricts the query users; their neighbors are still drawn from all users.
    """
    # A group of duplicate users is no larger than the user count of any of its tracks.
    duplicates = (
        DuplicateUserGroups.of(matrix, min_common)
        if has_popular_tracks(matrix)
        else None
    )
    if duplicates is None:
        return _format_neighbors(matrix, nearest_pairs(matrix, k, min_common, only))
    top_pairs = nearest_pairs(
        duplicates.distinct, k, min_common, duplicates.leaders_of(only)
    )
    return _format_neighbors(matrix, duplicates.share_out(top_pairs, k, only))


def _format_neighbors(matrix: SparseMatrix, top_pairs: DataFrame) -> DataFrame:
    return top_pairs.selectExpr(
        f"user_a AS {matrix.rows.key}",
        "rank",
        "user_b AS neighbor_id",
        "similarity",
        "n_common",
    )


def approx_neighbors(
    matrix: SparseMatrix,
    k: int = NUM_NEIGHBORS,
    min_common: int = MIN_COMMON,
    group_size: int = 64,
    recall: float = TARGET_RECALL,
    sample_size: int = RECALL_SAMPLE_SIZE,
) -> DataFrame:
    """Approximate `top_neighbors` by comparing only within small groups of each track's users.

    Each pass draws new groups of ``group_size`` and merges in its results. From the second pass
    on, neighbors of neighbors are also scored, which extends the search to clusters far larger
    than the groups. Iteration stops once the target ``recall`` is reached on the exact neighbors
    of a user sample. The sample is drawn once: about ``sample_size`` users, and at most 10% of
    those eligible. If it has too few pairs to be reliable, a fraction ``recall`` of the pairs from
    the current pass's groups must also have been found in earlier passes.

    If the search does not converge in 16 passes, it logs a warning and falls back to exact search
    rather than return low-recall results.
    """
    if not 0 <= recall <= 1 or group_size < 2 or sample_size < 1:
        raise ValueError(
            "recall must be from 0 to 1, group_size above 1 and n_trials positive"
        )
    duplicates = DuplicateUserGroups.of(matrix, min_common)
    deduplicated = duplicates.distinct if duplicates else matrix
    ground_truth = materialize(
        _sample_exact_pairs(deduplicated, k, min_common, sample_size)
    )
    has_enough_samples, top_pairs = ground_truth.count() >= _MIN_SAMPLE_PAIRS, None

    def meets_recall(pairs: DataFrame) -> bool:
        return (
            pairs.join(top_pairs, PAIR_KEY, "left_semi").count()
            >= recall * pairs.count()
        )

    for seed in range(_MAX_PASSES):
        with shuffle_cleanup(matrix.cells.sparkSession):
            pairs = add_reversed_pairs(
                likely_pairs(deduplicated, min_common, group_size, seed)
            )
            new_pairs = materialize(top_k_pairs(pairs, k))
            can_stop = has_enough_samples or (
                top_pairs is not None and meets_recall(new_pairs)
            )
            if top_pairs is not None:
                two_hop_pairs = score_candidate_pairs(
                    deduplicated,
                    borrowed_pairs(deduplicated, top_pairs, seed),
                    min_common,
                )
                merged = (
                    top_pairs.union(new_pairs)
                    .drop("rank")
                    .unionByName(add_reversed_pairs(two_hop_pairs))
                )
                new_pairs = materialize(top_k_pairs(merged.dropDuplicates(PAIR_KEY), k))
        top_pairs = new_pairs
        if can_stop and meets_recall(ground_truth):
            break
    else:
        log.warning(
            "Groups of %d miss too many neighbours; finding them exactly.", group_size
        )
        top_pairs = nearest_pairs(deduplicated, k, min_common)
    return _format_neighbors(
        matrix, duplicates.share_out(top_pairs, k) if duplicates else top_pairs
    )


def _sample_exact_pairs(
    matrix: SparseMatrix, k: int, min_common: int, sample_size: int
) -> DataFrame:
    key = matrix.rows.key
    eligible = materialize(
        matrix.cells.groupBy(key).count().where(f"count >= {min_common}")
    )
    fraction = min(_RECALL_SAMPLE_FRACTION, sample_size / max(1, eligible.count()))
    sampled_users = eligible.where(F.abs(F.xxhash64(key) / 2.0**63) <= fraction)
    return nearest_pairs(matrix, k, min_common, only=sampled_users).select(*PAIR_KEY)


def track_neighbors(
    matrix: SparseMatrix, k: int = NUM_TRACK_NEIGHBORS, min_common: int = MIN_COMMON
) -> DataFrame:
    """Return each track's ``k`` most similar tracks with at least ``min_common`` shared users."""
    return top_neighbors(matrix.transposed(), k, min_common)


def knn_recommend(
    matrix: SparseMatrix,
    neighbors: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
    exclude_seen: bool = False,
) -> DataFrame:
    """Return each user's top ``n`` tracks by their neighbors' similarity-weighted mean rating.

    Each user's ``neighbors`` must be ranked from 1, as in `top_neighbors`. Besides ``rank`` and
    ``score``, each row has the number of neighbors who rated the track (``n_raters``), the
    ``nearest_rater_id``, and whether the user has ``seen`` the track.
    """
    user_col = matrix.rows.key
    track_col = matrix.columns.key
    # Add a zero-weight self-edge for each user. It flags their seen tracks within the same
    # aggregation and avoids a join on the much larger score table.
    is_self = F.expr("explode(IF(rank = 1, array(false, true), array(false)))")
    requests = neighbors.withColumn("own", is_self).selectExpr(
        f"{user_col} listener",
        f"IF(own, {user_col}, neighbor_id) {user_col}",
        "own",
        "similarity",
        "rank",
    )
    agg_spec = AggregationSpec(
        measures={
            "points": (f"IF(own, 0D, similarity * {matrix.value})", "sum(points)"),
            "weight": ("IF(own, 0D, similarity)", "sum(weight)"),
            "n_raters": ("IF(own, 0L, 1L)", "sum(n_raters)"),
            "closeness": ("IF(own, NULL, rank)", "min(closeness)"),
            "nearest_rater_id": (user_col, "min_by(nearest_rater_id, closeness)"),
            "seen": ("own", "max(seen)"),
        },
        lone_order=f"-double({matrix.value})",
    )
    totals = tally(
        matrix, requests, agg_spec, n, _estimate_vote_volume(matrix, NUM_NEIGHBORS)
    )
    top_tracks = _top_n_by_mean(
        totals.where("NOT seen") if exclude_seen else totals, user_col, track_col, n
    )
    return top_tracks.select(
        user_col, "rank", track_col, "score", "n_raters", "nearest_rater_id", "seen"
    )


def recommend_unplayed(
    plays: DataFrame, item_col: str, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``n`` unplayed values of ``item_col``, e.g. artists, from raw plays.

    Keys are encoded as ids internally, since ids are much smaller and preserve the sort order.
    """
    counts = play_counts(plays, ["user_key", item_col]).withColumnRenamed(
        item_col, "track_key"
    )
    counts = materialize(counts)
    ids = materialize_ids(counts)
    matrix = SparseMatrix.of(rate_with_ids(counts, ids))
    recommendations = attach_keys(
        knn_recommend(matrix, top_neighbors(matrix), n, exclude_seen=True), ids
    )
    return recommendations.selectExpr(
        "user_key", "rank", f"track_key AS {item_col}", "score"
    )


def item_knn_recommend(
    matrix: SparseMatrix, neighbors: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``n`` unrated tracks, scored by their ratings of similar tracks."""
    user_col = matrix.rows.key
    track_col = matrix.columns.key
    hot_users = matrix.rows.hot
    edges = materialize(neighbors.select("neighbor_id", track_col, "similarity"))
    # Add a self-edge with a sentinel similarity for each track. It flags rated tracks within the
    # same aggregation and avoids shuffling all totals to filter them out.
    self_edges = (
        edges.select(track_col)
        .distinct()
        .selectExpr(track_col, track_col, "double('inf')")
    )
    similarities = SparseMatrix.of(
        edges.union(self_edges), row="neighbor_id", column=track_col, value="similarity"
    )
    is_self_edge = f"neighbor_id = {track_col}"
    requests = hot_users.salt(matrix.cells, by=track_col).withColumnsRenamed(
        {user_col: "listener", track_col: "neighbor_id"}
    )
    agg_spec = AggregationSpec(
        measures={
            "points": (f"similarity * {matrix.value}", "sum(points)"),
            "weight": ("similarity", "sum(weight)"),
            "rated": (is_self_edge, "max(rated)"),
        },
        lone_order=f"similarity = 0 OR {is_self_edge}",
    )
    # Ratings are skewed toward popular tracks, which also appear in many neighbor lists.
    vote_volume = _estimate_vote_volume(
        matrix, similarities.rows.overlap / max(1, similarities.n_cells)
    )
    totals = tally(similarities, requests, agg_spec, n, vote_volume).where("NOT rated")
    return _top_n_by_mean(totals, user_col, track_col, n).select(
        user_col, "rank", track_col, "score"
    )


def _estimate_vote_volume(matrix: SparseMatrix, votes_per_rating: float) -> VoteVolume:
    """Estimate the vote volume, salting only if one user's votes could exceed a task's limit."""
    is_skewed = votes_per_rating * matrix.rows.largest > matrix.sizing.task_rows
    partition_cols = ["listener", *(matrix.rows.hot.lane if is_skewed else ())]
    return VoteVolume(
        votes_per_rating * matrix.n_cells, matrix.rows.size, partition_cols
    )


def _top_n_by_mean(totals: DataFrame, user: str, track: str, n: int) -> DataFrame:
    scores = totals.where("weight != 0").withColumn("score", F.expr("points / weight"))
    return top_n(
        scores.withColumnRenamed("listener", user), user, n, score="score", tie=track
    )


def knn_predict(
    matrix: SparseMatrix, neighbors: DataFrame, cells: DataFrame
) -> DataFrame:
    """Add a ``prediction`` and its support, ``n_raters``, to distinct user-track ``cells``.

    The prediction is the user's mean plus the similarity-weighted average of the neighbors'
    mean-centered ratings of the track (Resnick et al., 1994). It falls back to the user's mean,
    or to 0 for an unknown user, and is not clipped.
    """
    weights = neighbors.select("user_id", "neighbor_id", "similarity")
    predicted = knn_predict_variants(matrix, weights, cells, {"everyone": "true"})
    return predicted.select(*cells.columns, "everyone.prediction", "everyone.n_raters")


def knn_predict_variants(
    matrix: SparseMatrix,
    neighbors: DataFrame,
    cells: DataFrame,
    variants: Mapping[str, str],
) -> DataFrame:
    """Compute `knn_predict` predictions for several neighbor filters in a single pass.

    ``variants`` maps an output column name to a SQL condition on ``neighbors``. Each output column
    is a struct of ``prediction`` and ``n_raters``.
    """
    maybe_broadcast = matrix.broadcast_if_small
    means = user_means(matrix.cells).drop("n_ratings")
    pairs = neighbors.withColumnRenamed("user_id", "listener")
    pairs = pairs.withColumnRenamed("neighbor_id", "user_id")
    queries = cells.selectExpr("user_id AS listener", "track_id")
    votes = lookup_cells(matrix, pairs, queries, "listener", centred=True)
    votes = votes.withColumnsRenamed(
        {"user_id": "neighbor_id", matrix.value: "deviation"}
    )
    votes = votes.withColumnRenamed("listener", "user_id")
    agg_exprs = []
    for name, condition in variants.items():
        filter_sql = f"FILTER (WHERE {condition})"
        offset_sql = f"try_divide(sum(similarity * deviation) {filter_sql}, sum(abs(similarity)) {filter_sql})"
        agg_exprs += [
            F.expr(f"{offset_sql} AS {name}_shift"),
            F.expr(f"count(*) {filter_sql} AS {name}_raters"),
        ]
    output_exprs = [f"""struct(
            coalesce(mean_rating, 0D) + coalesce({name}_shift, 0D) AS prediction,
            coalesce({name}_raters, 0L) AS n_raters
        ) AS {name}""" for name in variants]
    # Join the means first so the aggregates, which widen with each variant, are shuffled only once.
    with_means = attach(cells, maybe_broadcast(means), "user_id", "left")
    with_offsets = with_means.join(
        votes.groupBy(*RATING_KEY).agg(*agg_exprs), RATING_KEY, "left"
    )
    return with_offsets.selectExpr(*cells.columns, *output_exprs)
