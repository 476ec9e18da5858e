"""K-core filtering of the bipartite user-track ratings graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.batches import register_pickle_by_value
from earshot.operators.ratings import RATING_KEY
from earshot.operators.skew import Sizing, attach
from earshot.runtime import materialize

MIN_CORE_DEGREE = 10

# Start with small partitions for parallelism, then grow them so that removals cascade further.
_INITIAL_SLICE_SIZE = 20_000
_SLICE_GROWTH_FACTOR = 8


def filter_k_core(
    ratings: DataFrame,
    min_tracks: int = MIN_CORE_DEGREE,
    min_users: int = MIN_CORE_DEGREE,
) -> DataFrame:
    """Return the largest subset where each user has ``min_tracks`` and each track ``min_users``.

    ``ratings`` must be unique by user and track, and is read twice. Retained rows are unchanged.

    Removing one user or track can trigger a cascade of any length. One Spark pass per step would be
    too slow, so tasks propagate removals locally within partitions of the *fringe*: the ratings
    whose user or track has a degree below twice its minimum. A task sees only some of the removals,
    so it never over-prunes, and passes repeat until all global degrees meet their minimums.
    """
    edges = materialize(ratings.select(*RATING_KEY))
    partition_rows = _INITIAL_SLICE_SIZE
    in_fringe = F.expr(f"user_id_spare < {min_tracks} OR track_id_spare < {min_users}")
    while True:
        with_slack = edges
        for key, min_degree in zip(RATING_KEY, (min_tracks, min_users)):
            slack = edges.groupBy(key).agg(
                F.expr(f"count(*) - {min_degree} AS {key}_spare")
            )
            with_slack = attach(with_slack, slack, key)
        fringe = materialize(with_slack.where(in_fringe))
        is_below_min = F.expr("least(user_id_spare, track_id_spare) < 0")
        n_fringe, n_below_min = fringe.agg(
            F.count("*"), F.count_if(is_below_min)
        ).first()
        if not n_below_min:
            return ratings.join(edges, RATING_KEY, "left_semi").select(*ratings.columns)

        partition_rows = min(partition_rows, Sizing.of(ratings.sparkSession).task_rows)
        partitioned = fringe.repartitionByRange(
            math.ceil(n_fringe / partition_rows), *RATING_KEY
        )
        pruned = materialize(
            partitioned.mapInArrow(
                _find_pruned_keys, "side string, id bigint"
            ).distinct()
        )
        for key in RATING_KEY:
            pruned_ids = pruned.where(F.col("side") == key).selectExpr(f"id AS {key}")
            edges = edges.join(pruned_ids, key, "left_anti")
        edges = materialize(edges)
        partition_rows = partition_rows * _SLICE_GROWTH_FACTOR


def _find_pruned_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cascade removals within a partition and yield the users and tracks below minimum degree."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    ids = []
    endpoints = []
    slack = []
    for key in RATING_KEY:
        unique_ids, first_index, inverse = np.unique(
            edges[key], return_index=True, return_inverse=True
        )
        endpoints.append(inverse + sum(map(len, ids)))
        ids.append(unique_ids)
        slack.append(edges[f"{key}_spare"].to_numpy()[first_index])

    slack = np.concatenate(slack)
    sources = np.concatenate(endpoints)
    adjacency = np.concatenate(endpoints[::-1])[np.argsort(sources)]
    degrees = np.bincount(sources)
    end_offsets = degrees.cumsum()
    is_pruned = slack < 0
    frontier = np.flatnonzero(is_pruned)
    while len(frontier):
        counts = degrees[frontier]
        neighbors = adjacency[
            np.arange(counts.sum())
            + np.repeat(end_offsets[frontier] - counts.cumsum(), counts)
        ]
        np.subtract.at(slack, neighbors, 1)
        frontier = np.unique(neighbors[(slack[neighbors] < 0) & ~is_pruned[neighbors]])
        is_pruned[frontier] = True

    for key, unique_ids, mask in zip(
        RATING_KEY, ids, np.split(is_pruned, [len(ids[0])])
    ):
        yield pa.record_batch(
            {"side": pa.repeat(key, mask.sum()), "id": unique_ids[mask]}
        )


register_pickle_by_value(__name__)
