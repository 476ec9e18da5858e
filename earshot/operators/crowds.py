"""Pairwise similarity in hot buckets, where many users share popular tracks and most pairs qualify.

A bucket is split into blocks, and each pair of blocks forms a *tile* whose similarities are
computed with a few matrix products. A pair may occur in several buckets, but is emitted only from
the bucket of its first common popular tracks.

For top-k search, tiles are processed in rounds of increasing size. Each user's current k-th best
score is the threshold for the next round, and only pairs that beat it are emitted, so rows per user
grow logarithmically with bucket size. The lowest IDs are compared first. They win ties, so users
who find enough perfect matches among them can stop early.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.batches import iter_row_slices, register_pickle_by_value
from earshot.functions.scores import RANKING_SCALE, ranking_key
from earshot.operators.overlap import OTHER_GROUP_FLAG, PrefixBuckets, Groups
from earshot.operators.ranking import first_n, top_n
from earshot.operators.skew import attach, skew_safe_semi_join
from earshot.runtime import run_in_parallel, materialize

_ROUND_GROWTH_FACTOR = 4

# Number of lowest-ID users that every user is compared with first, per requested neighbor.
_HEADS_PER_NEIGHBOR = 4

# Tracks shared by at most this fraction of a tile's pairs are accumulated pair by pair.
_SPARSE_DENSITY_THRESHOLD = 0.005

_MEMBER_COLUMNS = "user", "asks", "bucket", "depth", "last", "anchor"


class _PairFilter(NamedTuple):
    """Criteria for the pairs a tile emits: each user's top ``k``, or all if ``k`` is None."""

    min_common: int
    n_groups: int
    group_depth: int
    k: int | None
    lower_first: bool


@dataclass(frozen=True)
class HotBuckets:
    """The ``members`` of oversized buckets, and those users' full rating ``histories``.

    Members with the same prefix of popular tracks are paired in that prefix's bucket, so they need
    not be compared with each other elsewhere. In every other bucket, ``is_guest`` flags the members
    of the largest such group.
    """

    buckets: PrefixBuckets
    members: DataFrame
    histories: DataFrame

    @classmethod
    def of(cls, buckets: PrefixBuckets) -> HotBuckets | None:
        """Build from the buckets larger than ``crowd_size``, or return None if there are none."""
        if buckets.largest <= buckets.crowd_size:
            return None
        popular_tracks, (n_groups, depth) = buckets.hits, Groups.of(buckets.min_common)
        group_prefix = (
            f"slice(filter(map_keys(ratings), hit -> hit % {n_groups} = g), 1, {depth})"
        )
        group_prefixes = f"transform(sequence(0, {n_groups - 1}), g -> {group_prefix})"
        first_prefix = f"get(filter({group_prefixes}, own -> size(own) = {depth}), 0) AS first_hits"
        is_primary_bucket = f"first_hits[least(depth, {depth}) - 1] = anchor"
        members = materialize(
            buckets.members.where(f"n_members > {buckets.crowd_size}")
            .join(popular_tracks.profiles.selectExpr("user", first_prefix), "user")
            .withColumn("party", F.expr(f"IF({is_primary_bucket}, NULL, first_hits)"))
            .select(*_MEMBER_COLUMNS, "party")
        )
        prefix_counts = (
            members.dropna(subset="party").groupBy("bucket", "party").count()
        )
        top_prefixes = prefix_counts.groupBy("bucket").agg(
            F.expr("max(struct(count, party)).party AS guests")
        )
        flagged_members = attach(members, top_prefixes, "bucket", "left").selectExpr(
            *members.columns[:-1], "(party = guests) IS TRUE AS is_guest"
        )

        matrix = popular_tracks.matrix
        track_col = popular_tracks.matrix.columns.key
        cells = matrix.cells.withColumnRenamed(matrix.rows.key, "user")
        cell_fields = f"xxhash64({track_col}) track, coalesce(hit, -1) hit, double({matrix.value}) rating"
        histories = (
            skew_safe_semi_join(cells, members.select("user"))
            .join(popular_tracks.numbers, track_col, "left")
            .groupBy("user")
            .agg(F.expr(f"collect_list(struct({cell_fields})) AS cells"))
            .selectExpr("user", "cells.track", "cells.hit", "cells.rating")
        )
        jobs = (partial(materialize, df) for df in (flagged_members, histories))
        return cls(buckets, *run_in_parallel(cells.sparkSession, *jobs))

    def pairs(self, lower_first: bool) -> DataFrame:
        """Return all qualifying pairs for each query user ``user_a``.

        With ``lower_first``, return only pairs where ``user_a < user_b``.
        """
        blocked_members, n_blocks = self._deal(_put_smaller_side_first(self.members))
        return self._compare(blocked_members, range(n_blocks), None, lower_first)

    def improve(self, neighbors: DataFrame, k: int) -> DataFrame:
        """Merge hot-bucket pairs into ``neighbors``, the ranked top ``k`` from the other buckets."""
        members = self.members
        if self.buckets.largest > 2 * self._side:
            neighbors, members = self._meet_lowest_ids(neighbors, k)
        blocked_members, n_blocks = self._deal(_put_smaller_side_first(members))
        block_offsets = range(1)
        while block_offsets.start < n_blocks:
            neighbors = self._merge(neighbors, k, blocked_members, block_offsets)
            block_offsets = range(
                block_offsets.stop, _ROUND_GROWTH_FACTOR * block_offsets.stop
            )
        return neighbors

    def challengers(
        self,
        neighbors: DataFrame,
        k: int,
        blocked_members: DataFrame,
        block_offsets: range,
    ) -> DataFrame:
        """Return pairs that could enter a user's top ``k``, from blocks ``block_offsets`` apart."""
        return self._compare(
            _add_score_thresholds(blocked_members, neighbors, k),
            block_offsets,
            k,
            False,
        )

    @property
    def _side(self) -> int:
        return self.buckets.hits.matrix.sizing.lane_rows

    def _meet_lowest_ids(
        self, neighbors: DataFrame, k: int
    ) -> tuple[DataFrame, DataFrame]:
        """Compare all members with the lowest IDs in their bucket.

        Return the updated neighbors and the remaining members, with ``asks`` cleared for users
        whose top ``k`` can no longer improve.
        """
        lowest_ids = first_n(self.members, "bucket", _HEADS_PER_NEIGHBOR * k, "user")
        id_cutoffs = materialize(
            lowest_ids.groupBy("bucket").agg(F.max("user").alias("last_head"))
        )
        members = self.members.join(id_cutoffs, "bucket")
        blocked_members, n_blocks = self._deal(
            members.withColumn("in_front", F.expr("user <= last_head"))
        )
        neighbors = materialize(
            self._merge(neighbors, k, blocked_members, range(n_blocks))
        )

        can_improve = F.expr(
            f"asks AND (floor < {RANKING_SCALE} OR floor_id > last_head)"
        )
        remaining = _add_score_thresholds(
            members.where("user > last_head"), neighbors, k
        ).withColumn("asks", can_improve)
        return neighbors, materialize(remaining.select(*self.members.columns))

    def _merge(
        self,
        neighbors: DataFrame,
        k: int,
        blocked_members: DataFrame,
        block_offsets: range,
    ) -> DataFrame:
        neighbors = materialize(neighbors)
        combined = neighbors.drop("rank").unionByName(
            self.challengers(neighbors, k, blocked_members, block_offsets)
        )
        deduplicated = combined.repartition("user_a").dropDuplicates(
            ["user_a", "user_b"]
        )
        return top_n(deduplicated, "user_a", k, score="similarity", tie="user_b")

    def _deal(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Assign each member a ``block``, and also return the maximum block count per bucket.

        Members flagged ``in_front`` fill the first blocks and are compared with all members. The
        rest are compared only with those ``in_front``.
        """
        block_counts = members.groupBy("bucket").agg(
            F.expr(f"ceil(count_if(in_front) / {self._side}) AS n_front"),
            F.expr(f"ceil(count_if(NOT in_front) / {self._side}) AS n_back"),
            F.expr("every(is_guest) AS only_guests"),
        )
        block_counts = materialize(
            block_counts.where("n_front > 0 AND NOT only_guests")
        )
        (n_blocks,) = block_counts.selectExpr(
            "coalesce(max(n_front + n_back), 0)"
        ).first()
        block_expr = "IF(in_front, 0, n_front) + pmod(xxhash64(user), IF(in_front, n_front, n_back))"
        joined = members.join(block_counts, "bucket")
        return (
            joined.selectExpr(
                *_MEMBER_COLUMNS, "n_front", "n_back", f"{block_expr} AS block"
            ),
            n_blocks,
        )

    def _compare(
        self,
        blocked_members: DataFrame,
        block_offsets: range,
        k: int | None,
        lower_first: bool,
    ) -> DataFrame:
        buckets = self.buckets
        max_offset = block_offsets.stop - 1
        pair_filter = _PairFilter(
            buckets.min_common, *Groups.of(buckets.min_common), k, lower_first
        )
        max_block = (
            f"least(block + {max_offset}, n_front + IF(block < n_front, n_back, 0) - 1)"
        )
        other_blocks = f"sequence(greatest(0, block - {max_offset}), {max_block})"
        tile_keys = ["bucket", "low_block", "high_block"]
        user_type = blocked_members.schema["user"].dataType.simpleString()
        return (
            blocked_members.where(f"block - {max_offset} <= {max_block}")
            .join(self.histories, "user")
            .withColumn("other", F.expr(f"explode({other_blocks})"))
            .where(f"abs(other - block) >= {block_offsets.start}")
            .selectExpr(
                "*",
                "least(block, other) low_block",
                "greatest(block, other) high_block",
            )
            .repartition(
                buckets.hits.matrix.sizing.tasks(buckets.n_comparisons / 32), *tile_keys
            )
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda tile: _compare_tile(tile, pair_filter),
                f"user_a {user_type}, user_b {user_type}, similarity double, n_common bigint",
            )
        )


def _put_smaller_side_first(members: DataFrame) -> DataFrame:
    """Flag the smaller of two sets as ``in_front``: query users, or members without ``is_guest``.

    Every required pair includes a member of each set, so either one covers all pairs.
    """
    smaller_side = members.groupBy("bucket").agg(
        F.expr("count_if(asks) < count_if(NOT is_guest) askers")
    )
    in_front = F.expr("IF(askers, asks, NOT is_guest)")
    return materialize(
        attach(members, smaller_side, "bucket").withColumn("in_front", in_front)
    )


def _add_score_thresholds(
    members: DataFrame, neighbors: DataFrame, k: int
) -> DataFrame:
    """Add the score and ID of each user's ``k``-th neighbor; the score is -inf if there is none."""
    thresholds = neighbors.where(f"rank = {k}").select(
        "user_a", ranking_key("similarity"), "user_b"
    )
    joined = members.join(thresholds.toDF("user", "floor", "floor_id"), "user", "left")
    return joined.withColumn("floor_id", F.coalesce("floor_id", "user")).fillna(
        -math.inf, "floor"
    )


class _BlockRatings(NamedTuple):
    """The ratings of a block's users in coordinate (COO) format, sorted by track."""

    row: np.ndarray
    track: np.ndarray
    hit: np.ndarray
    rating: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _BlockRatings:
        rows = pc.list_parent_indices(block["track"].combine_chunks())
        columns = [rows, *(pc.list_flatten(block[name]) for name in cls._fields[1:])]
        order = np.argsort(columns[1])
        return cls(*(column.to_numpy()[order] for column in columns))


def _sum_over_common_tracks(
    a: _BlockRatings,
    b: _BlockRatings,
    a_values: np.ndarray,
    b_values: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """For each pair of rows, sum the products of ``a_values`` and ``b_values`` over common tracks."""
    nonzero = np.flatnonzero(a_values)
    tracks, track_index, a_counts = np.unique(
        a.track[nonzero], return_inverse=True, return_counts=True
    )
    b_starts = np.searchsorted(b.track, tracks)
    b_counts = np.searchsorted(b.track, tracks, side="right") - b_starts

    def find_b_cells(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = b_counts[columns]
        positions = np.repeat(np.arange(len(columns)), counts)
        return (
            positions,
            np.arange(len(positions))
            + (b_starts[columns] + counts - counts.cumsum())[positions],
        )

    totals = np.zeros(shape, dtype=b_values.dtype)
    is_dense = a_counts * b_counts > _SPARSE_DENSITY_THRESHOLD * totals.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_cells = np.flatnonzero(~is_dense[track_index])
    for batch in iter_row_slices(len(dense_columns), max(shape)):
        columns = dense_columns[batch]
        left, right = (
            np.zeros((n_rows, len(columns)), dtype=totals.dtype) for n_rows in shape
        )
        a_cells = np.flatnonzero(np.isin(track_index, columns))
        left[
            a.row[nonzero[a_cells]], np.searchsorted(columns, track_index[a_cells])
        ] = a_values[nonzero[a_cells]]
        b_columns, b_cells = find_b_cells(columns)
        right[b.row[b_cells], b_columns] = b_values[b_cells]
        totals += left @ right.T
    for batch in iter_row_slices(len(sparse_cells), shape[1] // 16):
        positions, b_cells = find_b_cells(track_index[sparse_cells[batch]])
        a_cells = nonzero[sparse_cells[batch]][positions]
        np.add.at(
            totals,
            (a.row[a_cells], b.row[b_cells]),
            a_values[a_cells] * b_values[b_cells],
        )
    return totals


def _compare_tile(tile: pa.Table, pair_filter: _PairFilter) -> pa.Table:
    tile = tile.sort_by("user")
    left = tile.filter(pc.equal(tile["block"], tile["low_block"]))
    right = tile.filter(pc.equal(tile["block"], tile["high_block"]))
    results = [
        _to_pairs_table(left, right, np.zeros((0, 0), dtype=bool), *np.zeros((2, 0, 0)))
    ]
    shape = len(left), len(right)
    if not min(shape):
        return results[0]
    a = _BlockRatings.of(left)
    b = _BlockRatings.of(right)

    def count_common_tracks(mask: np.ndarray) -> np.ndarray:
        return _sum_over_common_tracks(
            a, b, mask, np.ones(len(b.row), dtype=np.float32), shape
        )

    depth, last, anchor = (
        tile[name][0].as_py() for name in ("depth", "last", "anchor")
    )
    anchor_group = anchor % pair_filter.n_groups
    track_groups = np.where(a.hit < 0, -1, a.hit % pair_filter.n_groups)
    sort_key = np.where(track_groups == anchor_group, a.hit, a.hit + OTHER_GROUP_FLAG)
    pair_mask = count_common_tracks((a.hit >= 0) & (sort_key <= last)) == depth
    for group_id in range(anchor_group + 1):
        if pair_mask.any():
            pair_mask &= (
                count_common_tracks(track_groups == group_id) >= pair_filter.group_depth
            ) == (group_id == anchor_group)
    if not pair_mask.any():
        return results[0]

    n_common = count_common_tracks(np.ones(len(a.row), dtype=bool))
    pair_mask &= n_common >= pair_filter.min_common
    if not pair_mask.any():
        return results[0]

    norms = np.sqrt(
        _sum_over_common_tracks(a, b, a.rating**2, np.ones(len(b.row)), shape)
    )
    norms *= np.sqrt(
        _sum_over_common_tracks(a, b, np.ones(len(a.row)), b.rating**2, shape)
    )
    similarity = _sum_over_common_tracks(a, b, a.rating, b.rating, shape)
    np.divide(similarity, norms, out=similarity, where=norms > 0)

    directions = [(left, right, pair_mask, similarity, n_common)]
    if tile["low_block"][0] == tile["high_block"][0]:
        np.fill_diagonal(pair_mask, False)
    else:
        directions.append((right, left, pair_mask.T, similarity.T, n_common.T))
    for queries, candidates, eligible, scores, counts in directions:
        selected = _select_pairs(queries, candidates, eligible, scores, pair_filter)
        results.append(_to_pairs_table(queries, candidates, selected, scores, counts))
    return pa.concat_tables(results)


def _select_pairs(
    queries: pa.Table,
    candidates: pa.Table,
    eligible: np.ndarray,
    similarity: np.ndarray,
    pair_filter: _PairFilter,
) -> np.ndarray:
    """Return a mask of the eligible pairs that pass the filter. Both blocks must be sorted by ID."""
    ids = candidates["user"].to_numpy()
    positions = np.arange(len(candidates))
    eligible = eligible & queries["asks"].to_numpy()[:, None]
    if pair_filter.lower_first:
        eligible &= (
            positions >= np.searchsorted(ids, queries["user"].to_numpy())[:, None]
        )
    if pair_filter.k is None:
        return eligible
    # Rank candidates with a single sort key: by score, with ties going to the lower ID.
    sort_key = np.where(
        eligible, np.rint(similarity * RANKING_SCALE) * len(ids) - positions, -np.inf
    )
    threshold = queries["floor"].to_numpy() * len(ids) - np.searchsorted(
        ids, queries["floor_id"].to_numpy()
    )
    selected = sort_key > threshold[:, None]
    rows_over_k = np.flatnonzero(selected.sum(axis=1) > pair_filter.k)
    if len(rows_over_k):
        selected[rows_over_k] = (
            sort_key[rows_over_k]
            >= np.partition(sort_key[rows_over_k], -pair_filter.k)[:, [-pair_filter.k]]
        )
    return selected


def _to_pairs_table(
    queries: pa.Table,
    candidates: pa.Table,
    selected: np.ndarray,
    scores: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    rows, columns = np.nonzero(selected)
    return pa.table(
        {
            "user_a": queries["user"].take(rows),
            "user_b": candidates["user"].take(columns),
            "similarity": scores[rows, columns],
            "n_common": counts[rows, columns].astype(np.int64),
        }
    )


register_pickle_by_value(__name__)
