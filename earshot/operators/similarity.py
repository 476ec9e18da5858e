"""Cosine similarity between the rows of a sparse matrix, over the columns they have in common.

Names refer to users and tracks, but passing a transposed matrix compares tracks in the same way.

Pairs are found by a self-join on track. A popular track (``hit``) would pair up all of its users,
and almost none of those pairs would qualify, so popular tracks are excluded from the join. For a
pair that shares other tracks, common popular tracks are counted from bitmaps. A pair that shares
only popular tracks is found by the overlap join in `PrefixBuckets`. Ratings of popular tracks are
read only for pairs that may qualify. Only heavy users (``is_giant``), whose histories do not fit in
one row, are joined on popular tracks. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.scores import cosine_similarity
from earshot.operators.candidates import count_steps, nearby_pairs
from earshot.operators.crowds import HotBuckets
from earshot.operators.hits import PopularTracks, has_popular_tracks
from earshot.operators.matrix import SparseMatrix
from earshot.operators.overlap import PrefixBuckets
from earshot.operators.probing import lookup_cells
from earshot.operators.ranking import top_n
from earshot.operators.skew import attach, skew_safe_semi_join
from earshot.runtime import materialize

# A single common track always gives a similarity of 1, so require at least this many per pair.
MIN_COMMON = 10

PAIR_KEY = ["user_a", "user_b"]

_CANONICAL_PAIR_EXPRS = [
    "least(user_a, user_b) AS user_a",
    "greatest(user_a, user_b) AS user_b",
]

# SQL templates for one common track's contribution to each of a pair's sums.
_SIMILARITY_TERMS = {
    "n_common": "1L",
    "dot": "{a} * {b}",
    "squares_a": "{a} * {a}",
    "squares_b": "{b} * {b}",
}


def similar_pairs(
    matrix: SparseMatrix, min_common: int = MIN_COMMON, only: DataFrame | None = None
) -> DataFrame:
    """Return ``similarity`` and ``n_common`` for pairs that share at least ``min_common`` tracks.

    Each pair appears once, with ``user_a < user_b``. If ``only`` is a DataFrame of query users, the
    result instead has every neighbor ``user_b`` of each query user ``user_a``, and no other pairs
    are compared.
    """
    pairs, hot_buckets = _compare(matrix, min_common, only)
    if hot_buckets is None:
        return pairs
    return pairs.union(hot_buckets.pairs(lower_first=only is None)).dropDuplicates(
        PAIR_KEY
    )


def nearest_pairs(
    matrix: SparseMatrix,
    k: int,
    min_common: int = MIN_COMMON,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` nearest neighbors ``user_b`` of each ``user_a``, with their ``rank``.

    Equivalent to the top ``k`` of `similar_pairs`, but prunes the pairs in a hot bucket before
    they are generated.
    """
    pairs, hot_buckets = _compare(matrix, min_common, only)
    top_pairs = top_k_pairs(add_reversed_pairs(pairs) if only is None else pairs, k)
    return top_pairs if hot_buckets is None else hot_buckets.improve(top_pairs, k)


def top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar pairs for each ``user_a``, with their ``rank``."""
    return top_n(pairs, "user_a", k, score="similarity", tie="user_b")


def likely_pairs(
    matrix: SparseMatrix, min_common: int, group_size: int, seed: int = 0
) -> DataFrame:
    """Approximate `similar_pairs` by scoring only the candidates from `nearby_pairs`.

    The cost is proportional to the number of ratings times ``group_size``.
    """
    return score_candidate_pairs(
        matrix, nearby_pairs(matrix, min_common, group_size, seed), min_common
    )


def score_candidate_pairs(
    matrix: SparseMatrix, candidates: DataFrame, min_common: int
) -> DataFrame:
    """Return the rows of `similar_pairs` for the given ``candidates``, which must be distinct."""
    return _score_qualifying_pairs(
        _add_up(_join_common_tracks(matrix, candidates)), min_common
    )


def score_affected_pairs(
    matrix: SparseMatrix, changed_cells: DataFrame, min_common: int = MIN_COMMON
) -> DataFrame:
    """Return the rows of `similar_pairs` that have one of ``changed_cells`` on a common track."""
    user_col = matrix.rows.key
    track_col = matrix.columns.key
    neighbors = similar_pairs(matrix, min_common, only=changed_cells).withColumnRenamed(
        "user_b", user_col
    )
    changed_keys = matrix.broadcast_if_small(changed_cells.select(user_col, track_col))
    probe_cells = matrix.cells.join(
        changed_keys, [user_col, track_col], "left_semi"
    ).selectExpr(f"{user_col} user_a", track_col)
    affected = lookup_cells(matrix, neighbors, probe_cells, "user_a").withColumnRenamed(
        user_col, "user_b"
    )
    return affected.selectExpr(
        *_CANONICAL_PAIR_EXPRS, "similarity", "n_common"
    ).dropDuplicates(PAIR_KEY)


def _drop_short_histories(matrix: SparseMatrix, min_common: int) -> SparseMatrix:
    """Drop users with too few tracks to be in a pair, if they are numerous enough to be worth it."""
    if matrix.n_cells >= 2 * min_common * matrix.rows.size:
        return matrix
    user_col = matrix.rows.key
    eligible_users = (
        matrix.cells.groupBy(user_col)
        .count()
        .where(f"count >= {min_common}")
        .select(user_col)
    )
    return matrix.restricted(skew_safe_semi_join(matrix.cells, eligible_users))


def _compare(
    matrix: SparseMatrix, min_common: int, only: DataFrame | None
) -> tuple[DataFrame, HotBuckets | None]:
    """Return scored pairs, and the hot buckets with the remaining pairs. A pair may be in both."""
    user_col = matrix.rows.key
    if only is None:
        matrix = _drop_short_histories(matrix, min_common)
    query_cells = (
        matrix.cells
        if only is None
        else skew_safe_semi_join(matrix.cells, only.select(user_col))
    )
    n_join_rows = matrix.columns.overlap
    lower_first = only is None
    if not has_popular_tracks(matrix):
        return (
            _score_qualifying_pairs(
                _aggregate_pair_sums(matrix, query_cells, n_join_rows, lower_first),
                min_common,
            ),
            None,
        )

    hits = PopularTracks.of(matrix)
    long_tail = replace(matrix, cells=hits.among(matrix.cells, "left_anti"))
    # Most pairs share only a track or two. Drop them right after aggregation, before any join.
    hit_counts = matrix.broadcast_if_small(
        hits.profiles.selectExpr(f"user AS {user_col}", "n_hits")
    )
    query_cells = attach(
        hits.among(query_cells, "left_anti"), hit_counts, user_col, "left"
    )
    sums = _aggregate_pair_sums(
        long_tail, query_cells, n_join_rows - hits.overlap, lower_first, "n_hits"
    )
    sums = sums.where(f"n_common + coalesce(n_hits, 0) >= {min_common}").drop("n_hits")
    candidate_dfs, hot_buckets = _popular_track_candidates(hits, min_common, only)
    for pairs in candidate_dfs:
        sums = sums.unionByName(
            pairs.withColumns(dict.fromkeys(_SIMILARITY_TERMS, F.lit(0)))
        )
    if candidate_dfs:
        sums = sums.groupBy(*PAIR_KEY).agg(
            *(F.sum(name).alias(name) for name in _SIMILARITY_TERMS)
        )
    return (
        _score_qualifying_pairs(_add_hits(hits, sums, min_common), min_common),
        hot_buckets,
    )


def _popular_track_candidates(
    hits: PopularTracks, min_common: int, only: DataFrame | None
) -> tuple[list[DataFrame], HotBuckets | None]:
    """Return candidates and hot buckets covering all pairs that qualify on popular tracks alone."""
    query_users = (
        None if only is None else only.selectExpr(f"{hits.matrix.rows.key} AS user")
    )
    eligible_users = hits.profiles.where(f"n_hits >= {min_common}")
    n_heavy, n_regular = eligible_users.selectExpr(
        "count_if(is_giant)", "count_if(NOT is_giant)"
    ).first()
    candidate_dfs = (
        [_met_by_giants(hits, eligible_users, min_common, query_users)]
        if n_heavy
        else []
    )
    if n_regular < 2:
        return candidate_dfs, None
    buckets = PrefixBuckets.of(hits, min_common, query_users)
    pairs = (
        buckets.pairs()
        if only is None
        else add_reversed_pairs(buckets.pairs(), when="both_ask")
    )
    return [*candidate_dfs, pairs.select(*PAIR_KEY)], HotBuckets.of(buckets)


def _met_by_giants(
    hits: PopularTracks,
    eligible_users: DataFrame,
    min_common: int,
    query_users: DataFrame | None,
) -> DataFrame:
    """Return pairs of ``eligible_users`` that include a heavy user and may share enough hits.

    Uses prefix filtering: a qualifying pair matches on its rarest common popular track, which is
    never among either user's ``min_common - 1`` most popular (Chaudhuri, Ganti and Kaushik, 2006).
    Only heavy users are joined on those tracks as well.

    When popular tracks share bitmap bits, a heavy user's bitmap is saturated and prunes nothing.
    In that case only half as many tracks are skipped, and a pair must match on the remainder of
    ``min_common`` (Wang, Li and Feng, 2012).
    """
    matrix = hits.matrix
    user_col = hits.matrix.rows.key
    n_skipped = min_common - 1 if hits.is_exact else (min_common - 1) // 2
    prefix_end_expr = (
        f"IF(is_giant, NULL, element_at(map_keys(ratings), -{n_skipped + 1})) AS last"
    )

    def get_prefix_cells(users: DataFrame) -> DataFrame:
        indexed_cells = matrix.cells.join(hits.numbers, matrix.columns.key)
        user_cells = indexed_cells.join(
            users.selectExpr(f"user AS {user_col}", prefix_end_expr), user_col
        )
        return materialize(
            user_cells.where("(hit > last) IS NOT TRUE").select(*matrix.cells.columns)
        )

    def find_candidates(left_users: DataFrame, right_users: DataFrame) -> DataFrame:
        left_cells = get_prefix_cells(left_users)
        right_matrix = replace(matrix, cells=get_prefix_cells(right_users))
        sums = _aggregate_pair_sums(
            right_matrix,
            left_cells,
            count_steps(left_cells, right_matrix),
            lower_first=False,
        )
        return sums.where(f"n_common >= {min_common - n_skipped}").select(*PAIR_KEY)

    heavy_users = eligible_users.where("is_giant")
    if query_users is None:
        return find_candidates(heavy_users, eligible_users).selectExpr(
            *_CANONICAL_PAIR_EXPRS
        )
    eligible_query_users = skew_safe_semi_join(eligible_users, query_users)
    heavy_user_pairs = find_candidates(
        eligible_query_users.where("is_giant"), eligible_users
    )
    return heavy_user_pairs.union(
        find_candidates(eligible_query_users.where("NOT is_giant"), heavy_users)
    )


def _add_hits(hits: PopularTracks, sums: DataFrame, min_common: int) -> DataFrame:
    """Add popular tracks to the long-tail sums, for pairs that can still reach ``min_common``."""
    profile_cols = "is_giant", "n_hits", "bitmap", "n_folded"
    upper_bound_expr = hits.most_shared(
        lambda side, n: f"bitmap_{side}[{n}]", lambda side: f"n_folded_{side}"
    )
    candidates = (
        sums.join(hits.as_side("a", *profile_cols), "user_a", "left")
        .where(f"n_common + coalesce(n_hits_a, 0) >= {min_common}")
        .join(hits.as_side("b", *profile_cols, "ratings"), "user_b", "left")
        .withColumn("most", F.expr(f"coalesce({upper_bound_expr}, 0)"))
        .where(f"n_common + most >= {min_common}")
        .selectExpr(
            *sums.columns,
            "ratings_b",
            "most > 0 AND (is_giant_a OR is_giant_b) unlisted",
        )
    )
    if hits.matrix.rows.hot.counts is None:
        return _add_popular_track_sums(hits, candidates)
    candidates = materialize(candidates)
    heavy_user_sums = _add_up(
        _join_common_tracks(hits.matrix, candidates.where("unlisted").select(*PAIR_KEY))
    )
    return heavy_user_sums.union(
        _add_popular_track_sums(hits, candidates.where("NOT unlisted"))
    )


def _add_popular_track_sums(hits: PopularTracks, pairs: DataFrame) -> DataFrame:
    zipped_ratings = (
        "map_values(map_zip_with(ratings_a, ratings_b, (hit, a, b) -> array(a, b)))"
    )
    update_exprs = (
        f"sums.{name} + {t.format(a='r[0]', b='r[1]')} {name}"
        for name, t in _SIMILARITY_TERMS.items()
    )
    total_expr = f"""aggregate(
        coalesce({zipped_ratings}, array()),
        struct({", ".join(_SIMILARITY_TERMS)}),
        (sums, r) -> IF(r[0] + r[1] IS NULL, sums, struct({", ".join(update_exprs)}))
    )"""
    with_ratings = pairs.join(hits.as_side("a", "ratings"), "user_a", "left")
    return with_ratings.selectExpr(*PAIR_KEY, f"inline(array({total_expr}))")


def _add_up(
    common_tracks: DataFrame, *extra_group_cols: str, keep: Sequence[str] = ()
) -> DataFrame:
    rating_exprs = {side: f"double(rating_{side})" for side in "ab"}
    sums = [
        F.expr(f"sum({term.format(**rating_exprs)}) AS {name}")
        for name, term in _SIMILARITY_TERMS.items()
    ]
    return (
        common_tracks.groupBy(*PAIR_KEY, *keep, *extra_group_cols)
        .agg(*sums)
        .drop(*extra_group_cols)
    )


def _score_qualifying_pairs(sums: DataFrame, min_common: int) -> DataFrame:
    similarity = cosine_similarity(F.col("dot"), F.col("squares_a"), F.col("squares_b"))
    qualifying = sums.where(f"n_common >= {min_common}")
    return qualifying.select(*PAIR_KEY, similarity.alias("similarity"), "n_common")


def _rename_for_side(matrix: SparseMatrix, cells: DataFrame, side: str) -> DataFrame:
    user_col = matrix.rows.key
    value_col = matrix.value
    return cells.withColumnsRenamed(
        {user_col: f"user_{side}", value_col: f"rating_{side}"}
    )


def _aggregate_pair_sums(
    matrix: SparseMatrix,
    query_cells: DataFrame,
    n_join_rows: float,
    lower_first: bool,
    *keep: str,
) -> DataFrame:
    """Aggregate each pair's similarity sums over the tracks in ``query_cells``.

    ``n_join_rows`` is the estimated size of the join on track. The ``keep`` columns of
    ``query_cells`` must be functionally dependent on the user.
    """
    hot_users = matrix.rows.hot
    inverted_index = matrix.transposed()
    probe_cells = _rename_for_side(
        matrix, hot_users.salt(query_cells, by=matrix.columns.key), "a"
    )
    partition_cols = ["user_a", *hot_users.lane]
    lower_bound_col = "user_a" if lower_first else None

    def aggregate_matches(matches: DataFrame, *extra_group_cols: str) -> DataFrame:
        return _add_up(
            _rename_for_side(matrix, matches, "b").where("user_a != user_b"),
            *extra_group_cols,
            keep=keep,
        )

    return inverted_index.expand(
        probe_cells, partition_cols, n_join_rows, aggregate_matches, lower_bound_col
    )


def add_reversed_pairs(pairs: DataFrame, when: str = "true") -> DataFrame:
    """Return each pair, plus its reverse where ``when`` is true. The input is scanned once."""
    is_forward = F.expr(f"explode(IF({when}, array(true, false), array(true)))")
    return pairs.withColumn("_forward", is_forward).selectExpr(
        "IF(_forward, user_a, user_b) AS user_a",
        "IF(_forward, user_b, user_a) AS user_b",
        *[name for name in pairs.columns if name not in PAIR_KEY],
    )


def symmetrize(pairs: DataFrame, key: str = "user_id") -> DataFrame:
    """Return each pair in both directions, as ``key`` and ``neighbor_id``."""
    return add_reversed_pairs(pairs).withColumnsRenamed(
        {"user_a": key, "user_b": "neighbor_id"}
    )


def co_ratings(matrix: SparseMatrix, min_common: int = MIN_COMMON) -> DataFrame:
    """Return both ratings of each common track, for pairs sharing at least ``min_common`` tracks.

    Qualifying pairs are found first, so popular tracks do not blow up the join.
    """
    return _join_common_tracks(
        matrix, materialize(similar_pairs(matrix, min_common).select(*PAIR_KEY))
    )


def _join_common_tracks(matrix: SparseMatrix, pairs: DataFrame) -> DataFrame:
    """Join each pair to its common tracks, probing with the shorter history if either is huge."""
    user_col = matrix.rows.key
    track_col = matrix.columns.key
    hot_users = matrix.rows.hot
    a_is_probe = "true"
    if hot_users.counts is not None:
        a_is_probe = "coalesce(n_a, 0) <= coalesce(n_b, 0)"
        for side in "ab":
            pairs = pairs.join(
                hot_users.split_keys(f"user_{side}", f"n_{side}"),
                f"user_{side}",
                "left",
            )
    oriented_pairs = pairs.selectExpr(
        f"{a_is_probe} AS a_asks",
        f"IF({a_is_probe}, user_a, user_b) AS asker",
        f"IF({a_is_probe}, user_b, user_a) AS {user_col}",
    )
    probe_cells = matrix.cells.selectExpr(
        f"{user_col} AS asker", track_col, f"{matrix.value} AS of_asker"
    )
    common_tracks = lookup_cells(
        matrix, oriented_pairs, matrix.broadcast_if_small(probe_cells), "asker"
    )
    return common_tracks.selectExpr(
        f"IF(a_asks, asker, {user_col}) AS user_a",
        f"IF(a_asks, {user_col}, asker) AS user_b",
        track_col,
        f"IF(a_asks, of_asker, {matrix.value}) AS rating_a",
        f"IF(a_asks, {matrix.value}, of_asker) AS rating_b",
    )
