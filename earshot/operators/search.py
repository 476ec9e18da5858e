"""Top-N vector search over tracks that avoids scoring the full catalog."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.batches import (
    top_k_per_row,
    iter_row_slices,
    register_pickle_by_value,
    normalize_rows,
    group_into_lists,
    to_mask,
    to_matrix,
    to_vector_column,
)
from earshot.functions.scores import RANKING_SCALE, ranking_key
from earshot.operators.ranking import first_n, top_n
from earshot.operators.ratings import RATING_KEY
from earshot.operators.skew import Sizing, create_local_df
from earshot.operators.vector_index import IndexCells, VectorIndex
from earshot.runtime import checkpoint, run_in_parallel, materialize

# A query with more candidate shards than this probes only its most promising cell in the first pass.
_SHARDS_AT_ONCE = 8

# Approximate search is tuned to reach this recall on a random sample of this many queries.
TARGET_RECALL = 0.97
RECALL_SAMPLE_SIZE = 400

_ROUTED_SCHEMA = (
    "query_id bigint, features array<double>, floor double, shards array<bigint>"
)


class Shortlist(NamedTuple):
    """A bounded set of candidate tracks likely to rank highly, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class TrackIndex:
    """A searchable catalog: a ``shortlist`` and an index of any remaining tracks (``others``)."""

    shortlist: Shortlist
    others: VectorIndex | None

    @classmethod
    def of(
        cls, tracks: DataFrame, length: int, shard_rows: int | None = None
    ) -> TrackIndex:
        """Index the vectors in shards of ``shard_rows`` rows (default: `Sizing.lane_rows`)."""
        spark = tracks.sparkSession
        shard_rows = shard_rows or Sizing.of(spark).lane_rows
        shortlist, n_tracks = run_in_parallel(
            spark, lambda: _build_shortlist(tracks, length, shard_rows), tracks.count
        )
        if not (n_remaining := n_tracks - len(shortlist.ids)):
            return cls(shortlist, None)
        remaining_tracks = tracks.join(
            _shortlist_to_df(spark, shortlist), "track_id", "left_anti"
        )
        return cls(
            shortlist, VectorIndex.of(remaining_tracks, length, n_remaining, shard_rows)
        )


def max_inner_product_search(
    users: DataFrame,
    tracks: DataFrame | TrackIndex,
    length: int,
    n: int,
    seen: DataFrame,
    penalty: float,
    recall: float = 1.0,
    sample_size: int = RECALL_SAMPLE_SIZE,
) -> DataFrame:
    """Return each user's top ``n`` tracks by dot product, subtracting ``penalty`` for ``seen`` ones.

    ``seen`` holds distinct user-track pairs; an infinite penalty excludes them. Output rows include
    the ``rank``, the unpenalized ``score`` and a ``seen`` flag.

    Each user is first scored against the shortlist to get a pruning threshold. Only `VectorIndex`
    cells whose upper bound could beat that threshold are then probed. If there are many, the most
    promising cell is probed first to raise the threshold. The result is exact, including ties.
    If ``tracks`` is a DataFrame, it is indexed first.

    With ``recall`` below 1, the cells' bounding cones are narrowed, which reduces probing but may
    miss tracks near a cone's boundary. The search uses the narrowest width that still reaches the
    target recall on a random sample of ``sample_size`` users.
    """
    spark = users.sparkSession
    limits = Sizing.of(users.sparkSession)
    if isinstance(tracks, DataFrame):
        # Approximate results must depend only on the data, not on the session configuration.
        tracks = TrackIndex.of(
            tracks, length, None if recall >= 1 else _rows_per_shard(tracks.count())
        )
    shortlist, index = tracks.shortlist, tracks.others
    queries = _build_queries(users, seen, _shortlist_to_df(spark, shortlist))
    cells = index and index.cells
    max_shards = _SHARDS_AT_ONCE if recall >= 1 else math.inf

    def run_first_pass(
        batch: pa.RecordBatch, cone_width: float
    ) -> Iterator[pa.RecordBatch]:
        return _score_shortlist(
            batch, shortlist, cells, n, penalty, cone_width, max_shards
        )

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        penalized_score = F.col("score") - F.when(F.col("seen"), penalty).otherwise(0.0)
        eligible = candidates.withColumn("merit", penalized_score).where(
            F.col("merit") > -math.inf
        )
        return top_n(eligible, "user_id", n, score="merit", tie="track_id")

    def search(query_df: DataFrame, cone_width: float) -> DataFrame:
        scored = query_df.mapInArrow(
            lambda batches: (
                rows for batch in batches for rows in run_first_pass(batch, cone_width)
            ),
            f"{_ROUTED_SCHEMA}, goes_on boolean, "
            "picks array<struct<track_id bigint, score double, seen boolean>>",
        )
        if index is None:
            return rank_candidates(_explode_shortlist_results(scored))
        scored = checkpoint(scored)
        ranked = rank_candidates(
            _explode_shortlist_results(scored).unionByName(
                _probe_shards(scored, index, seen, n)
            )
        )
        if cells.n_shards <= max_shards or scored.where("goes_on").isEmpty():
            return ranked
        ranked = materialize(ranked)
        routed = _route_remaining_shards(
            scored.where("goes_on"), ranked.where(f"rank = {n}"), cells
        )
        candidates = _probe_shards(checkpoint(routed), index, seen, n)
        return rank_candidates(ranked.select(*candidates.columns).union(candidates))

    cone_width = 1.0
    if recall < 1 and index:
        sample_queries = materialize(
            queries.orderBy(F.xxhash64("query_id")).limit(sample_size)
        )
        exact_results = search(sample_queries, 1.0).join(
            index.hosting(), "track_id", "left"
        )
        cone_width = _tune_cone_width(
            sample_queries, exact_results, run_first_pass, recall
        )
    ranked = search(
        queries.repartition(limits.tasks(users.count() * length)), cone_width
    )
    return ranked.select("user_id", "rank", "track_id", "score", "seen")


def _rows_per_shard(n_tracks: int) -> int:
    return max(1, 4 * math.isqrt(n_tracks))


def _tune_cone_width(
    sample_queries: DataFrame,
    exact_results: DataFrame,
    run_first_pass: Callable,
    recall: float,
) -> float:
    """Return the smallest fraction of the full cone width that reaches ``recall`` on the sample."""
    ground_truth = exact_results.select("user_id", "shard").collect()
    batches = sample_queries.toArrow().to_batches()
    for cone_width in np.arange(20) / 20:
        probed_shards = {}
        for rows in (
            rows for batch in batches for rows in run_first_pass(batch, cone_width)
        ):
            probed_shards.update(
                zip(rows["query_id"].to_pylist(), rows["shards"].to_pylist())
            )
        n_hits = sum(
            shard is None or shard in probed_shards[user]
            for user, shard in ground_truth
        )
        if n_hits >= recall * len(ground_truth):
            return cone_width
    return 1.0


def _explode_shortlist_results(scored: DataFrame) -> DataFrame:
    return scored.selectExpr("query_id AS user_id", "inline(picks)")


def _probe_shards(
    routed: DataFrame, index: VectorIndex, seen: DataFrame, n: int
) -> DataFrame:
    """Search each query's ``shards`` and return the candidate tracks with a ``seen`` flag.

    The shard search does not know which tracks were seen, so each probe over-fetches: it keeps
    ``n`` tracks plus the number the user has seen in that shard.
    """
    probes = _probes(routed)
    seen_counts = (
        seen.join(index.hosting(probes), "track_id").groupBy("user_id", "shard").count()
    )
    probes = probes.join(
        seen_counts.toDF("query_id", "shard", "n"), ["query_id", "shard"], "left"
    )
    candidates = index.search(
        probes.withColumn("keep", F.expr(f"{n} + coalesce(n, 0)"))
    )
    candidates = candidates.withColumnRenamed("query_id", "user_id")
    return candidates.join(
        seen.selectExpr(*RATING_KEY, "true AS seen"), RATING_KEY, "left"
    ).fillna(False)


def _route_remaining_shards(
    routed: DataFrame, nth_results: DataFrame, cells: IndexCells
) -> DataFrame:
    """Route each query to the unprobed shards that could still beat its current n-th result."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(len(batch), len(cells.size)):
                rows = batch[row_slice]
                queries = to_matrix(rows["features"], cells.direction.shape[1])
                floor_and_id = rows["floor"].to_numpy(), rows["floor_id"].to_numpy()
                probes = cells.shards_for(
                    _candidate_cell_mask(queries, *floor_and_id, cells, 1.0)
                )
                yield rows.append_column("shards", group_into_lists(*probes, len(rows)))

    thresholds = nth_results.select("user_id", "track_id", ranking_key("merit"))
    return (
        routed.selectExpr("query_id", "features", "shards AS probed")
        .join(thresholds.toDF("query_id", "floor_id", "floor"), "query_id", "left")
        .fillna({"floor": -math.inf, "floor_id": 0})
        .select("probed", "floor_id", "query_id", "features", "floor")
        .mapInArrow(route, f"probed array<bigint>, floor_id bigint, {_ROUTED_SCHEMA}")
        .withColumn("shards", F.array_except("shards", "probed"))
    )


def _shortlist_to_df(spark: SparkSession, shortlist: Shortlist) -> DataFrame:
    positions = pa.table(
        {"track_id": shortlist.ids, "place": np.arange(len(shortlist.ids))}
    )
    return create_local_df(spark, positions)


def _build_shortlist(tracks: DataFrame, length: int, size: int) -> Shortlist:
    """Select the largest-norm vectors, which tend to score highest, and the lowest ids, which win ties.

    A random sample is added in case the largest-norm vectors all point in the same direction.
    """
    tracks = tracks.select("track_id", "features")
    squared_norm = F.expr("aggregate(features, 0D, (total, x) -> total + x * x)")
    largest_norms = tracks.orderBy(squared_norm.desc(), "track_id").limit(size)
    lowest_ids = tracks.orderBy("track_id").limit(math.isqrt(size))
    random_sample = tracks.orderBy(F.xxhash64("track_id")).limit(size // 8)
    selected = largest_norms.union(lowest_ids).union(random_sample).toArrow()
    ids, first_indices = np.unique(selected["track_id"].to_numpy(), return_index=True)
    return Shortlist(ids, to_matrix(selected["features"], length)[first_indices])


def _build_queries(
    users: DataFrame, seen: DataFrame, shortlist_df: DataFrame
) -> DataFrame:
    """Return each user's vector and the shortlist positions of the tracks they have seen."""
    seen_by_user = seen.join(shortlist_df, "track_id").groupBy("user_id")
    seen_positions = seen_by_user.agg(F.expr("collect_list(place) AS seen_places"))
    return users.join(seen_positions, "user_id", "left").selectExpr(
        "user_id AS query_id", "features", "seen_places"
    )


def _probes(routed: DataFrame) -> DataFrame:
    return routed.selectExpr(
        "query_id", "features", "floor", "explode(shards) AS shard"
    )


def _score_shortlist(
    batch: pa.RecordBatch,
    shortlist: Shortlist,
    cells: IndexCells | None,
    n: int,
    penalty: float,
    cone_width: float,
    max_shards: float,
) -> Iterator[pa.RecordBatch]:
    """Add each query's top shortlist tracks (``picks``), threshold (``floor``) and ``shards`` to probe.

    A query with more than ``max_shards`` candidate shards is routed to a single cell's shards and
    flagged ``goes_on`` for a second pass.
    """
    n_columns = max(len(shortlist.ids), len(cells.radius) if cells else 0)
    for row_slice in iter_row_slices(len(batch), n_columns):
        rows = batch[row_slice]
        queries = to_matrix(rows["features"], shortlist.vectors.shape[1])
        scores = queries @ shortlist.vectors.T
        is_seen = to_mask(rows["seen_places"], len(shortlist.ids))
        ranking_keys = np.rint(
            np.where(is_seen, scores - penalty, scores) * RANKING_SCALE
        )
        query_idx, track_idx = top_k_per_row(ranking_keys.copy(), n, -np.inf)

        # Results are sorted best first, so the last value written for a query is its threshold.
        floor = np.zeros(len(rows))
        floor_id = np.zeros(len(rows), dtype=np.int64)
        floor[query_idx], floor_id[query_idx] = (
            ranking_keys[query_idx, track_idx],
            shortlist.ids[track_idx],
        )
        floor[np.bincount(query_idx, minlength=len(rows)) < n] = -np.inf
        probes = (np.arange(0), np.arange(0))
        needs_second_pass = np.zeros(len(rows), dtype=bool)
        if cells:
            cell_mask = _candidate_cell_mask(
                queries, floor, floor_id, cells, cone_width
            )
            *probes, needs_second_pass = _select_initial_probes(
                queries, cell_mask, cells, max_shards
            )

        top_tracks = pa.StructArray.from_arrays(
            [
                shortlist.ids[track_idx],
                scores[query_idx, track_idx],
                is_seen[query_idx, track_idx],
            ],
            ["track_id", "score", "seen"],
        )
        rows = rows.drop_columns("seen_places").append_column("floor", pa.array(floor))
        rows = rows.append_column("shards", group_into_lists(*probes, len(rows)))
        rows = rows.append_column("goes_on", pa.array(needs_second_pass))
        yield rows.append_column(
            "picks", group_into_lists(query_idx, top_tracks, len(rows))
        )


def _candidate_cell_mask(
    queries: np.ndarray,
    floor: np.ndarray,
    floor_id: np.ndarray,
    cells: IndexCells,
    cone_width: float,
) -> np.ndarray:
    """Return a mask of the cells where a track could exceed a query's ``floor``, or tie with a lower id."""
    max_scores = cells.highest_scores(queries, (floor - 1) / RANKING_SCALE, cone_width)
    upper_bound = np.rint(max_scores * RANKING_SCALE)
    wins_tie = (upper_bound == floor[:, None]) & (cells.lowest_id < floor_id[:, None])
    return (upper_bound > floor[:, None]) | wins_tie


def _select_initial_probes(
    queries: np.ndarray, cell_mask: np.ndarray, cells: IndexCells, max_shards: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first-pass (query, shard) pairs and a mask of the queries that need a second pass."""
    query_idx, shard_ids = cells.shards_for(cell_mask)
    needs_second_pass = np.bincount(query_idx, minlength=len(queries)) > max_shards
    if needs_second_pass.any():
        estimated_scores = np.where(
            cell_mask, queries @ cells.direction.T * cells.longest, -np.inf
        )
        best_cell_mask = np.arange(cell_mask.shape[1]) == estimated_scores.argmax(
            axis=1, keepdims=True
        )
        query_idx, shard_ids = cells.shards_for(
            np.where(needs_second_pass[:, None], best_cell_mask, cell_mask)
        )
    return query_idx, shard_ids, needs_second_pass


def normalize_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """L2-normalize ``features``, dropping rows with a zero vector."""

    @F.arrow_udf("array<double>")
    def scale(features: pa.Array) -> pa.Array:
        return to_vector_column(normalize_rows(to_matrix(features, length))[0])

    return vectors.where("exists(features, x -> x != 0)").withColumn(
        "features", scale("features")
    )


def approx_cosine_neighbors(
    queries: DataFrame,
    tracks: DataFrame,
    length: int,
    n: int,
    recall: float = TARGET_RECALL,
    sample_size: int = RECALL_SAMPLE_SIZE,
) -> DataFrame:
    """Find ``n`` approximate nearest neighbors in ``tracks`` for each query, by cosine similarity.

    Output rows hold ``track_id``, ``rank``, ``neighbor_id`` and the exact ``similarity``. Each query
    probes only its nearest cells, with the cell count tuned to reach ``recall`` on a random sample
    of ``sample_size`` queries. Self-matches are excluded, as are zero vectors, which have no
    direction.
    """
    limits = Sizing.of(tracks.sparkSession)
    # Ties go to the lowest id, so only the first n + 1 of any group of identical vectors are needed.
    eligible_tracks = first_n(
        normalize_vectors(tracks, length), "features", n + 1, "track_id"
    )
    tracks = materialize(eligible_tracks.drop("rank"))
    n_tracks = tracks.count()
    sample_queries = queries.orderBy(F.xxhash64("track_id", F.lit("trial"))).limit(
        sample_size
    )
    index, sample_vectors = run_in_parallel(
        tracks.sparkSession,
        lambda: VectorIndex.of(
            tracks, length, n_tracks, _rows_per_shard(n_tracks), by_length=False
        ),
        lambda: to_matrix(
            normalize_vectors(sample_queries, length).toArrow()["features"], length
        ),
    )
    cells = index.cells
    n_probe_cells = index.cells_needed(sample_vectors, n + 1, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(len(batch), len(cells.direction)):
                rows = batch[row_slice]
                similarities = to_matrix(rows["features"], length) @ cells.direction.T
                cell_mask = _nearest_cell_mask(
                    similarities, cells.size, n_probe_cells, n + 1
                )
                yield rows.append_column(
                    "shards", group_into_lists(*cells.shards_for(cell_mask), len(rows))
                )

    repartitioned_queries = queries.selectExpr(
        "track_id AS query_id", "features"
    ).repartition(limits.tasks(n_tracks * length))
    routed = normalize_vectors(repartitioned_queries, length).mapInArrow(
        route, "query_id bigint, features array<double>, shards array<bigint>"
    )
    probes = _probes(checkpoint(routed).withColumn("floor", F.lit(-math.inf)))
    candidates = index.search(probes.withColumn("keep", F.lit(n + 1))).where(
        "query_id != track_id"
    )
    return top_n(candidates, "query_id", n, score="score", tie="track_id").selectExpr(
        "query_id AS track_id", "rank", "track_id AS neighbor_id", "score AS similarity"
    )


def _nearest_cell_mask(
    similarities: np.ndarray, sizes: np.ndarray, n_cells: int, n_tracks: int
) -> np.ndarray:
    """Return a mask of each query's ``n_cells`` nearest cells, extended if needed to hold ``n_tracks``."""
    cell_mask = np.zeros(similarities.shape, dtype=bool)
    cell_mask[tuple(top_k_per_row(similarities.copy(), n_cells, -np.inf))] = True
    # Cells are never empty, so n_tracks cells always hold at least n_tracks tracks.
    underfilled_queries = np.flatnonzero(cell_mask @ sizes < n_tracks)
    query_idx, cell_idx = top_k_per_row(
        similarities[underfilled_queries], n_tracks, -np.inf
    )
    cell_mask[underfilled_queries[query_idx], cell_idx] = True
    return cell_mask


register_pickle_by_value(__name__)
