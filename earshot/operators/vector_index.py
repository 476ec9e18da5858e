"""Inverted file (IVF) index of track vectors, partitioned by direction and norm for pruning.

Each vector is assigned to a *cell*: the cluster of its nearest centroid by cosine similarity,
restricted to one norm bucket. Cells are concatenated and split into equally sized *shards*, so
small cells share a shard and a large one spans many. A search routes *probes* to the candidate
shards through an ordinary shuffle on the shard number.

A cell's score has two upper bounds: one from its angular radius and one from its bounding box.
The bounding boxes also distinguish cells whose vectors all have the same norm.

The number of clusters is the square root of the number of vectors. The vectors stay distributed,
and the centroids are fitted on the executors. Only the centroids and per-cell statistics are
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from earshot.functions.batches import (
    top_k_per_row,
    iter_row_slices,
    register_pickle_by_value,
    to_arrays,
    normalize_rows,
    to_matrix,
    to_vector_column,
)
from earshot.functions.scores import RANKING_SCALE
from earshot.operators.ranking import top_n
from earshot.operators.skew import HotKeys, Sizing, create_local_df
from earshot.runtime import checkpoint
from earshot.sources.partitions import LookupTable

_SAMPLE_PER_CONE = 32
_KMEANS_ITERATIONS = 8

# Ratio between consecutive norm bucket boundaries; the last bucket holds all smaller norms.
_BAND_RATIO = 1.25
_N_BANDS = 12

# A shard is salted once it receives more than this many probes per track of capacity.
_PROBES_PER_TRACK = 16

# Pads the angular radius so that rounding error in acos cannot cause a track to be pruned.
_ANGLE_MARGIN = 1e-6
_ROUNDING_TOLERANCE = 1e-12

# Each multiplier gives a valid upper bound for a bounding box; the tightest is used.
_LAGRANGE_MULTIPLIERS = (0.15, 0.35)


class IndexCells(NamedTuple):
    """Statistics for each non-empty cell, stored as parallel arrays.

    A cell's normalized vectors lie within the angle ``radius`` of its centroid ``direction``, and
    inside the bounding box from ``low`` to ``high``.
    """

    direction: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    shortest: np.ndarray
    lowest_id: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_shard: np.ndarray
    last_shard: np.ndarray

    @property
    def n_shards(self) -> int:
        """Number of shards in the index."""
        return int(self.last_shard.max(initial=0)) + 1

    def highest_scores(
        self, queries: np.ndarray, min_scores: np.ndarray, radius_scale: float
    ) -> np.ndarray:
        """Return an upper bound on the track score for each query and cell.

        The bounding box is checked only where the angular bound reaches the query's threshold in
        ``min_scores``. A ``radius_scale`` below 1 shrinks each cell's radius by that factor.
        """
        directions, norms = normalize_rows(queries)

        def to_score_bounds(cosine: np.ndarray) -> np.ndarray:
            cosine = cosine + _ROUNDING_TOLERANCE
            return (
                norms[:, None]
                * cosine
                * np.where(cosine > 0, self.longest, self.shortest)
            )

        cosine = np.clip(directions @ self.direction.T, -1, 1)
        radius = np.minimum(np.pi, radius_scale * self.radius + _ANGLE_MARGIN)
        boundary_cosine = cosine * np.cos(radius) + np.sqrt(1 - cosine**2) * np.sin(
            radius
        )
        max_cosine = np.where(cosine >= np.cos(radius), 1, boundary_cosine)
        query_idx, cell_idx = np.nonzero(
            to_score_bounds(max_cosine) >= min_scores[:, None]
        )
        box_bound = _cosine_upper_bound(
            directions[query_idx], self.low[cell_idx], self.high[cell_idx]
        )
        max_cosine[query_idx, cell_idx] = np.minimum(
            max_cosine[query_idx, cell_idx], box_bound
        )
        return to_score_bounds(max_cosine)

    def shards_for(self, probe_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query, shard) pairs that cover a query-by-cell boolean mask."""
        query_idx, cell_idx = np.nonzero(probe_mask)
        spans = (self.last_shard - self.first_shard + 1)[cell_idx]
        offsets = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        shard = np.repeat(self.first_shard[cell_idx], spans) + offsets
        return np.divmod(
            np.unique(np.repeat(query_idx, spans) * self.n_shards + shard),
            self.n_shards,
        )


def _cosine_upper_bound(
    directions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Bound each row's cosine similarity with any unit vector between ``low`` and ``high``.

    For a unit vector ``p`` and any multiplier ``w``, ``dot(q, p) = w + sum(q_i p_i - w p_i^2)``.
    Each term of the sum can be maximised independently over its coordinate's range.
    """
    bounds = []
    for multiplier in _LAGRANGE_MULTIPLIERS:
        optimum = np.clip(directions / (2 * multiplier), low, high)
        bounds.append(
            multiplier
            + np.einsum("ij,ij->i", optimum, directions - multiplier * optimum)
        )
    return np.min(bounds, axis=0)


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index of track vectors.

    ``members`` holds each track's ``features``, ``shard`` and ``place`` (its index into ``cells``).
    A saved index is partitioned by shard, so a search reads only the shards that it probes.
    """

    members: DataFrame | LookupTable
    cells: IndexCells

    @classmethod
    def of(
        cls,
        tracks: DataFrame,
        dim: int,
        n_tracks: int,
        shard_rows: int,
        by_length: bool = True,
    ) -> VectorIndex:
        """Build an index of about ``n_tracks`` vectors, bucketed by norm if ``by_length``."""
        centres, max_norm = _fit_centroids(tracks, dim, n_tracks)
        n_buckets = _N_BANDS if by_length else 1
        repartitioned = tracks.repartition(
            Sizing.of(tracks.sparkSession).tasks(n_tracks * dim)
        )
        assigned = checkpoint(
            _assign_cells(repartitioned, centres, max_norm, n_buckets)
        )

        def build_bounds_sql(agg_func: str) -> str:
            axis_exprs = (
                f"coalesce({agg_func}(try_divide(features[{i}], norm)), 0)"
                for i in range(dim)
            )
            return f"array({', '.join(axis_exprs)})"

        cell_stats = assigned.groupBy("cell").agg(
            F.expr("count(*) AS size"),
            F.expr("acos(greatest(-1, least(1, min(alignment)))) AS radius"),
            F.expr("max(norm) AS longest"),
            F.expr("min(norm) AS shortest"),
            F.expr("min(track_id) AS lowest_id"),
            F.expr(f"{build_bounds_sql('min')} AS low"),
            F.expr(f"{build_bounds_sql('max')} AS high"),
        )
        cell_stats = cell_stats.toArrow().sort_by("cell")
        cell, size, *bounds = to_arrays(cell_stats, dim)
        offset = np.cumsum(size) - size
        shard_ranges = offset // shard_rows, (offset + size - 1) // shard_rows
        layout = {
            "cell": cell,
            "size": size,
            "offset": offset,
            "place": np.arange(len(cell)),
        }
        members = assigned.join(
            create_local_df(tracks.sparkSession, pa.table(layout)), "cell"
        )
        members = members.selectExpr(
            "track_id",
            "features",
            "place",
            f"(offset + pmod(xxhash64(track_id), size)) DIV {shard_rows} AS shard",
        )
        cells = IndexCells(centres[cell % len(centres)], size, *bounds, *shard_ranges)
        return cls(members, cells)

    def hosting(self, probes: DataFrame | None = None) -> DataFrame:
        """Return at least the members of the probed shards, or all members by default."""
        if isinstance(self.members, DataFrame):
            return self.members
        return self.members.read() if probes is None else self.members.look_up(probes)

    def cells_needed(self, sample_queries: np.ndarray, n: int, recall: float) -> int:
        """Estimate how many nearest cells a query must probe to reach ``recall`` on its top ``n``.

        The estimate comes from a brute-force comparison of ``sample_queries`` with every member.
        """
        centres = self.cells.direction

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("track_id")
                cosines = (
                    sample_queries @ to_matrix(batch["features"], centres.shape[1]).T
                )
                query_idx, track_idx = top_k_per_row(
                    np.rint(cosines * RANKING_SCALE), n, -np.inf
                )
                matches = {
                    name: batch[name].take(track_idx) for name in ("track_id", "place")
                }
                yield pa.record_batch(
                    {
                        **matches,
                        "trial": query_idx,
                        "cosine": cosines[query_idx, track_idx],
                    }
                )

        schema = "track_id bigint, place bigint, trial bigint, cosine double"
        scored = self.hosting().mapInArrow(score_batches, schema)
        nearest = top_n(scored, "trial", n, "cosine", "track_id")
        cell_ranks = []
        for query_idx, cell_indices in (
            nearest.groupBy("trial").agg(F.collect_list("place")).collect()
        ):
            similarity = centres @ sample_queries[query_idx]
            cell_ranks += [
                np.sum(similarity >= similarity[cell_idx]) for cell_idx in cell_indices
            ]
        return math.ceil(np.quantile(cell_ranks, recall)) if cell_ranks else 1

    def search(self, probes: DataFrame) -> DataFrame:
        """Return the ``track_id`` and dot-product ``score`` of each probe's matches in its shard.

        A probe has a ``query_id``, ``features`` and a ``shard``. It matches the top ``keep`` tracks
        whose ranking key is at least its ``floor``. Hot shards are replicated across salt buckets,
        so both sides of every cogroup are bounded in size.
        """
        limits = Sizing.of(probes.sparkSession)
        dim = self.cells.direction.shape[1]
        rows_per_bucket = _PROBES_PER_TRACK * limits.lane_rows
        probe_counts = probes.groupBy("shard").agg(F.expr("count(*) AS n_rows"))
        n_probes, max_count = (
            probe_counts.selectExpr("sum(n_rows)", "max(n_rows)").fillna(0).collect()[0]
        )
        hot_shards = (
            probe_counts.where(f"n_rows > {rows_per_bucket}")
            if max_count > rows_per_bucket
            else None
        )
        hot_keys = HotKeys("shard", rows_per_bucket, n_probes, hot_shards)

        def group_by_salted_key(df: DataFrame) -> GroupedData:
            n_partitions = limits.tasks(n_probes * dim)
            return df.repartition(n_partitions, *hot_keys.columns).groupBy(
                *hot_keys.columns
            )

        salted = hot_keys.salt(probes, by="query_id")
        replicated = hot_keys.replicate(self.hosting(probes))
        return (
            group_by_salted_key(salted)
            .cogroup(group_by_salted_key(replicated))
            .applyInArrow(
                lambda queries, tracks: _search_shard(queries, tracks, dim),
                "query_id bigint, track_id bigint, score double",
            )
        )


def _fit_centroids(
    tracks: DataFrame, dim: int, n_tracks: int
) -> tuple[np.ndarray, float]:
    """Fit centroids on a sample, and return them with the sample's maximum norm.

    The sample size grows with the number of centroids. A few coarse centroids partition the
    sample, then each partition is clustered in a single task.
    """
    n_clusters = max(1, math.isqrt(n_tracks))
    hashed = tracks.withColumn(
        "turn", F.abs(F.xxhash64("track_id") / 2.0**63) * n_tracks
    )
    coarse_sample = (
        hashed.orderBy("turn")
        .limit(math.isqrt(n_clusters) * _SAMPLE_PER_CONE)
        .toArrow()
    )
    if not len(coarse_sample):
        return np.eye(1, dim), 0.0
    coarse = normalize_rows(to_matrix(coarse_sample["features"], dim))[0]
    coarse = _spherical_kmeans(coarse, math.isqrt(n_clusters))

    def fit_partition(partition: pa.Table) -> pa.Table:
        directions, norms = normalize_rows(
            to_matrix(partition.sort_by("track_id")["features"], dim)
        )
        shuffled = np.random.default_rng(0).permutation(directions)
        centres = _spherical_kmeans(
            shuffled, math.ceil(len(partition) / _SAMPLE_PER_CONE)
        )
        return pa.table(
            {
                "centre": to_vector_column(centres),
                "norm": np.full(len(centres), norms.max()),
            }
        )

    sample_cutoff = max(
        n_clusters * _SAMPLE_PER_CONE, coarse_sample["turn"][-1].as_py()
    )
    sample = hashed.where(F.col("turn") <= sample_cutoff)
    partitions = _assign_cells(sample, coarse, 0.0, 1).groupBy("cell")
    fitted = partitions.applyInArrow(
        fit_partition, "centre array<double>, norm double"
    ).toArrow()
    return np.unique(to_matrix(fitted["centre"], dim), axis=0), np.max(
        fitted["norm"].to_numpy()
    )


def _spherical_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run spherical k-means on a sample of unit vectors, which must already be shuffled."""
    centres = sample[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, _nearest_centroid(sample, centres), sample)
        centres = normalize_rows(sums)[0]
    return centres


def _nearest_centroid(directions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(directions), dtype=np.int64)
    for block in iter_row_slices(len(directions), len(centres)):
        nearest[block] = (directions[block] @ centres.T).argmax(axis=1)
    return nearest


def _assign_cells(
    tracks: DataFrame, centres: np.ndarray, max_norm: float, n_buckets: int
) -> DataFrame:
    """Add each vector's ``cell``, ``norm`` and ``alignment`` (cosine with the cell's centroid)."""
    bucket_edges = max_norm / _BAND_RATIO ** np.arange(1, n_buckets)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions, norms = normalize_rows(
                to_matrix(batch["features"], centres.shape[1])
            )
            cluster = _nearest_centroid(directions, centres)
            bucket = (norms[:, None] < bucket_edges).sum(axis=1)
            batch = batch.append_column(
                "cell", pa.array(bucket * len(centres) + cluster)
            )
            batch = batch.append_column("norm", pa.array(norms))
            yield batch.append_column(
                "alignment", pa.array((directions * centres[cluster]).sum(1))
            )

    schema = "track_id bigint, features array<double>, cell bigint, norm double, alignment double"
    return tracks.select("track_id", "features").mapInArrow(assign_batches, schema)


def _search_shard(probes: pa.Table, members: pa.Table, dim: int) -> pa.Table:
    members = members.sort_by("track_id")
    queries = to_matrix(probes["features"], dim)
    tracks = to_matrix(members["features"], dim)
    top_k = probes["keep"].to_numpy()
    min_keys = probes["floor"].to_numpy()
    matches = [np.empty((2, 0), dtype=np.int64)]
    for block in iter_row_slices(len(queries), len(tracks)):
        ranking_keys = np.rint((queries[block] * RANKING_SCALE) @ tracks.T)
        query_idx, track_idx = top_k_per_row(
            ranking_keys, top_k[block], min_keys[block]
        )
        matches.append(np.stack([query_idx + block.start, track_idx]))
    query_idx, track_idx = np.concatenate(matches, axis=1)
    return pa.table(
        {
            "query_id": probes["query_id"].take(query_idx),
            "track_id": members["track_id"].take(track_idx),
            "score": np.einsum("ij,ij->i", queries[query_idx], tracks[track_idx]),
        }
    )


register_pickle_by_value(__name__)
