"""Near-duplicate detection for embeddings: spherical k-means, then cosine similarity per cell.

This follows Abbas et al., "SemDeDup", 2023, with two additions. A vector close to the border of
another cell also probes that cell, with the border width calibrated so that few pairs are missed.
And the vectors within half the threshold angle of a centroid, its *core*, are all linked by the
triangle inequality and are counted without being compared, so a dense cluster of near duplicates
takes linear time.

Vectors that are null, empty or zero, or contain a null or non-finite component, have no links, and
neither do rows with a null id. Vectors of different dimensions are never linked. Rows with the same
id are deduplicated, keeping the greatest vector. Empty input produces empty output. Columns other
than ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.batches import (
    iter_row_slices,
    normalize_rows,
    to_matrix,
    to_vector_column,
)
from earshot.llm.arrays import RaggedArray, lengths_to_offsets
from earshot.llm.components import connected_components, label_local_components
from earshot.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    store,
    stores_result,
)
from earshot.operators.skew import Sizing, attach, tiled

log = logging.getLogger(__name__)

_ROUNDING_TOLERANCE = 1e-9
_BORDER_STEPS = 64
_EXTRA_SAMPLES = 64
_CELL_ASSIGNMENT_SCHEMA = (
    "node long, copies long, vector array<double>, cell long, home long, in_core boolean,"
    " cells array<long>"
)


@dataclass(frozen=True)
class CellSearchConfig:
    """Search settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. The number of cells is about the square root of the
    number of distinct vectors, capped so that the centroids fit in ``max_centre_bytes``. Every cell
    is compared exhaustively, tile by tile, regardless of its size. The centroids are fitted with
    ``iterations`` rounds of k-means on a sample of ``sample_per_cell`` vectors per cell.

    A vector also probes every cell whose border is within the border width. The width is at least
    ``reach`` standard deviations of the displacement, across the border, of a neighbour at the
    threshold, given the distribution of the vectors. In addition, about ``n_trials`` trial vectors
    are compared with all others, and the width is increased until it covers the fraction ``recall``
    of those true links, measured both over all links and averaged per trial.
    """

    threshold: float = 0.95
    reach: float = 1.5
    recall: float = 0.97
    n_trials: int = 2000
    iterations: int = 4
    sample_per_cell: int = 64
    max_centre_bytes: int = 256 << 20
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def core(self) -> float:
        """The cosine similarity to a common centroid that guarantees two vectors are linked."""
        return math.sqrt((1 + self.threshold) / 2) + _ROUNDING_TOLERANCE


@stores_result
def near_duplicate_vectors(
    embeddings: DataFrame, search: CellSearchConfig = CellSearchConfig()
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    A component is identified by its minimum id, and that vector is the one kept. A row with a null
    id has a null component and is kept.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long)", "CAST(embedding AS array<double>)"
    )
    vectors = deduplicate_by_id(
        vectors.toDF("vec_id", "embedding"), "vec_id", "embedding"
    )
    vectors = store(
        vectors.mapInArrow(
            _normalize_vectors, "vec_id long, digest binary, vector array<double>"
        )
    )
    valid_vectors = vectors.where("digest IS NOT NULL")
    distinct_vectors = store(
        valid_vectors.groupBy("digest").agg(
            F.expr("min(vec_id) node"),
            F.expr("count(*) copies"),
            F.expr("first(vector) vector"),
        )
    )

    centres = fit_centroids(distinct_vectors, search)
    border = estimate_border_width(distinct_vectors, centres, search)
    assign_cells = partial(_place, centres=centres, border=border, search=search)
    assignments = store(
        distinct_vectors.mapInArrow(assign_cells, _CELL_ASSIGNMENT_SCHEMA)
    )
    links = store(
        _find_tile_links(assignments, search.threshold).union(
            _find_core_links(assignments)
        )
    )
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    results_by_digest = (
        distinct_vectors.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(n, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component_id",
        )
    )
    return (
        valid_vectors.join(results_by_digest, "digest")
        .select("vec_id", "n_links", "component_id")
        .union(vectors.where("digest IS NULL").selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def fit_centroids(vectors: DataFrame, search: CellSearchConfig) -> np.ndarray:
    """Fit spherical k-means on the unit vectors of the most common dimension.

    Each iteration collects only per-cell sums to the driver. A centroid that is a near duplicate of
    an earlier one is dropped, so that a dense cluster stays in one cell.
    """
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    if not n_vectors:
        return np.empty((0, 0))
    n_cells = max(1, min(math.isqrt(n_vectors), search.max_centre_bytes // (8 * dim)))
    sample_rank = F.abs(F.xxhash64(F.lit(search.seed), "digest") / 2.0**63) * n_vectors
    ranked = vectors.where(F.size("vector") == dim).select(
        "vector", sample_rank.alias("turn")
    )
    # Filter first, or every task would send its own top rows to a single node for the final sort.
    seed_candidates = ranked.where(F.col("turn") <= 2 * n_cells + _EXTRA_SAMPLES)
    seeds = seed_candidates.orderBy("turn").limit(n_cells).toArrow()
    centres = _deduplicate_centroids(to_matrix(seeds["vector"], dim), search.threshold)

    n_sampled = n_cells * search.sample_per_cell
    n_tasks = Sizing.of(vectors.sparkSession).tasks(n_sampled * n_cells / 100)
    is_sampled = F.col("turn") <= max(n_sampled, seeds["turn"][-1].as_py())
    sample = store(ranked.where(is_sampled).repartition(n_tasks))
    for _ in range(search.iterations):
        compute_partial_sums = partial(_sum_by_cell, centres=centres)
        sums = (
            sample.mapInArrow(compute_partial_sums, "cell long, sum array<double>")
            .selectExpr("cell", "posexplode(sum) AS (axis, part)")
            .groupBy("cell", "axis")
            .agg(F.sum("part").alias("sum"))
            .groupBy("cell")
            .agg(F.expr("sort_array(collect_list(struct(axis, sum))).sum AS sum"))
            .toArrow()
        )
        sum_matrix = to_matrix(sums.sort_by("cell")["sum"], dim)
        centres = _deduplicate_centroids(
            normalize_rows(sum_matrix)[0], search.threshold
        )
    return centres


def estimate_border_width(
    vectors: DataFrame, centres: np.ndarray, search: CellSearchConfig
) -> float:
    """Estimate the distance within which a vector probes another cell; see `CellSearchConfig`."""
    dim = centres.shape[1]
    max_distance = math.sqrt(2 - 2 * search.threshold)
    vectors = vectors.where(F.size("vector") == dim).select("node", "digest", "vector")
    sample_key = F.abs(
        F.xxhash64(F.lit(search.seed), "digest", F.lit("trial")) / 2.0**63
    )
    trials = vectors.where(sample_key * vectors.count() <= search.n_trials).toArrow()
    if not len(trials) or not max_distance:
        return max_distance / 2
    nodes = trials["node"].to_numpy()
    trials = to_matrix(trials["vector"], dim)
    centred = normalize_rows(trials - trials.mean(axis=0))[0]
    effective_dim = min(dim, len(trials) ** 2 / np.sum((centred @ centred.T) ** 2))

    # In any linked pair, one vector is within max_distance / 2 of the border between their cells.
    widths = np.linspace(0, max_distance / 2, _BORDER_STEPS + 1)
    count_links = partial(_count_links_by_width, nodes, trials, centres, widths, search)
    links = vectors.mapInArrow(count_links, "trial long, width long, n long")
    link_counts = links.groupBy("trial", "width").sum("n").toArrow()
    trial_idx, width_idx, n_links = (
        column.to_numpy() for column in link_counts.columns
    )
    border = min(
        max_distance / 2, search.reach * max_distance / math.sqrt(effective_dim)
    )
    if len(n_links):
        weights = n_links, n_links / np.bincount(trial_idx, n_links)[trial_idx]
        recalls = np.min(
            [
                np.bincount(width_idx, w, len(widths)).cumsum() / w.sum()
                for w in weights
            ],
            0,
        )
        border = max(
            border,
            widths[np.searchsorted(recalls[:-1], search.recall - _ROUNDING_TOLERANCE)],
        )
        estimated_recall = recalls[np.searchsorted(widths, border, side="right") - 1]
        log.info(
            "Borders of %.3f hold %.3f of %d trial links",
            border,
            estimated_recall,
            n_links.sum(),
        )
    return border


def _count_links_by_width(
    nodes: np.ndarray,
    trials: np.ndarray,
    centres: np.ndarray,
    widths: np.ndarray,
    search: CellSearchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each trial vector's links by the minimum border width needed to find them.

    Links within a core are excluded because they are always found.
    """

    def find_nearest_centroids(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slices = iter_row_slices(len(vectors), len(centres))
        homes = np.concatenate(
            [(vectors[rows] @ centres.T).argmax(axis=1) for rows in slices]
        )
        return homes, np.einsum("ij,ij->i", vectors, centres[homes])

    trial_homes, trial_cosines = find_nearest_centroids(trials)
    for batch in (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(len(batch), len(trials))
    ):
        vectors = to_matrix(batch["vector"], centres.shape[1])
        linked = vectors @ trials.T >= search.threshold
        linked &= batch["node"].to_numpy()[:, None] != nodes
        if not linked.any():
            continue
        vectors, linked = vectors[linked.any(axis=1)], linked[linked.any(axis=1)]
        homes, home_cosines = find_nearest_centroids(vectors)
        home_centres = centres[homes]
        trial_centres = centres[trial_homes]
        margins = np.minimum(
            home_cosines[:, None] - vectors @ trial_centres.T,
            trial_cosines - home_centres @ trials.T,
        )
        centre_distances = np.sqrt(
            np.maximum(_ROUNDING_TOLERANCE, 2 - 2 * home_centres @ trial_centres.T)
        )
        same_cell = homes[:, None] == trial_homes
        linked &= ~same_cell | (
            np.minimum(home_cosines[:, None], trial_cosines) < search.core
        )
        width_idx = np.searchsorted(
            widths[:-1], np.where(same_cell, 0, margins / centre_distances)[linked]
        )
        keys, counts = np.unique(
            np.nonzero(linked)[1] * len(widths) + width_idx, return_counts=True
        )
        yield pa.record_batch(
            [*np.divmod(keys, len(widths)), counts], ["trial", "width", "n"]
        )


def _normalize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """L2-normalize and hash vectors for deduplication. Invalid rows get a null digest."""
    for batch in batches:
        vectors = RaggedArray.from_arrow(batch["embedding"])
        unit_vectors = vectors.holding(np.zeros(len(vectors.values)))
        digests = []
        for row, has_id in enumerate(batch["vec_id"].is_valid().to_pylist()):
            max_abs = np.abs(vectors[row]).max(initial=0)
            if has_id and 0 < max_abs < np.inf:
                scaled = vectors[row] / max_abs
                unit_vectors[row][:] += scaled / math.sqrt(math.fsum(scaled * scaled))
                digests.append(
                    hashlib.blake2b(unit_vectors[row], digest_size=16).digest()
                )
            else:
                digests.append(None)
        columns = (
            batch["vec_id"],
            pa.array(digests, pa.binary()),
            unit_vectors.to_arrow(),
        )
        yield pa.record_batch(list(columns), ["vec_id", "digest", "vector"])


def _deduplicate_centroids(centres: np.ndarray, threshold: float) -> np.ndarray:
    keep_masks = [
        ~np.tril(centres[rows] @ centres.T >= threshold, rows.start - 1).any(axis=1)
        for rows in iter_row_slices(len(centres), len(centres))
    ]
    return centres[np.concatenate(keep_masks)]


def _sum_by_cell(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_matrix(batch["vector"], centres.shape[1])
        slices = iter_row_slices(len(vectors), len(centres))
        nearest = np.concatenate(
            [(vectors[rows] @ centres.T).argmax(axis=1) for rows in slices]
        )
        cells, cell_idx = np.unique(nearest, return_inverse=True)
        sums = np.zeros((len(cells), centres.shape[1]))
        np.add.at(sums, cell_idx, vectors)
        yield pa.record_batch({"cell": cells, "sum": to_vector_column(sums)})


def _place(
    batches: Iterator[pa.RecordBatch],
    centres: np.ndarray,
    border: float,
    search: CellSearchConfig,
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to its nearest cell (``home``) and any it probes, one row per cell.

    Vectors whose dimension differs from the centroids' are assigned to one cell per dimension.
    """

    def explode_cells(
        batch: pa.RecordBatch, cells: RaggedArray, home, in_core
    ) -> pa.RecordBatch:
        columns = {name: batch[name] for name in ("node", "copies", "vector")}
        columns |= {"home": home, "in_core": in_core, "cells": cells.to_arrow()}
        return (
            pa.record_batch(columns)
            .take(cells.owners)
            .add_column(3, "cell", pa.array(cells.values))
        )

    dim = centres.shape[1]
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy().astype(np.int64)
        fallback_ids = -dims[dims != dim]
        fallback_cells = RaggedArray(fallback_ids, np.arange(len(fallback_ids) + 1))
        yield explode_cells(
            batch.filter(dims != dim),
            fallback_cells,
            fallback_ids,
            np.zeros(len(fallback_ids), dtype=bool),
        )

        batch = batch.filter(dims == dim)
        for rows in iter_row_slices(len(batch), len(centres)):
            cosines = to_matrix(batch["vector"][rows], dim) @ centres.T
            home, home_cosines = cosines.argmax(axis=1), cosines.max(axis=1)
            centre_distances = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
            within_border = (
                home_cosines[:, None] - cosines
                <= border * centre_distances + _ROUNDING_TOLERANCE
            )
            cells = RaggedArray(
                np.nonzero(within_border)[1],
                lengths_to_offsets(within_border.sum(axis=1)),
            )
            yield explode_cells(batch[rows], cells, home, home_cosines >= search.core)


def _find_core_links(assignments: DataFrame) -> DataFrame:
    members = assignments.where("in_core AND cell = home").select(
        "cell", "node", "copies"
    )
    cores = members.groupBy("cell").agg(
        F.expr("sum(copies) n"), F.expr("min(node) root")
    )
    return attach(members, cores, "cell").selectExpr(
        "node", "n - copies AS n_links", "root"
    )


def _find_tile_links(assignments: DataFrame, threshold: float) -> DataFrame:
    """Compare each cell's members with its non-core members and with probes from other cells."""
    is_member = F.expr("cell = home")
    is_probe = F.expr("cell != home OR NOT in_core")
    cell_sizes = assignments.groupBy("cell").agg(
        F.count_if(is_member).alias("n_left"), F.count_if(is_probe).alias("n_right")
    )
    cell_sizes = store(cell_sizes.where("n_left > 0 AND n_right > 0"))
    with_sizes = assignments.join(broadcast_if_small(cell_sizes), "cell")
    tile_size = Sizing.of(assignments.sparkSession).lane_rows
    members, probes = tiled(
        with_sizes.where(is_member), with_sizes.where(is_probe), "node", tile_size
    )
    tile_keys = "cell", "tile_row", "tile_column"

    def compare(members: pa.Table, probes: pa.Table) -> pa.Table:
        return _compare_tile(members, probes, threshold)

    cogrouped = members.groupBy(*tile_keys).cogroup(
        probes.toDF(*probes.columns).groupBy(*tile_keys)
    )
    return cogrouped.applyInArrow(compare, "node long, n_links long, root long")


def _compare_tile(members: pa.Table, probes: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root of each linked vector in the tile."""
    combined = pa.concat_tables(
        side.select(["node", "copies", "home"]) for side in (members, probes)
    )
    nodes, copies, homes = (column.to_numpy() for column in combined.columns)
    n_links = np.zeros(len(nodes), dtype=np.int64)
    root = np.arange(len(nodes))
    if len(members) and len(probes):
        dim = len(members["vector"][0])
        member_vectors = to_matrix(members["vector"], dim)
        probe_vectors = to_matrix(probes["vector"], dim)
        in_core = members["in_core"].to_numpy()
        probed_cells = RaggedArray.from_arrow(members["cells"].combine_chunks())
        probed_cells = probed_cells.values * len(member_vectors) + probed_cells.owners
        for rows in iter_row_slices(len(member_vectors), len(probe_vectors)):
            a, b = np.nonzero(member_vectors[rows] @ probe_vectors.T >= threshold)
            a, b = a + rows.start, b + len(member_vectors)
            # Count each pair once: in one order only if both are members of this cell, and in the
            # lower-numbered cell if each probes the other's cell.
            counted_elsewhere = (homes[b] < homes[a]) & np.isin(
                homes[b] * len(member_vectors) + a, probed_cells
            )
            should_count = np.where(
                homes[a] == homes[b],
                in_core[a] | (nodes[a] < nodes[b]),
                ~counted_elsewhere,
            )
            a, b = a[should_count], b[should_count]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            root = label_local_components(len(nodes), root[a], root[b])[root]
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[root]}).filter(
        n_links > 0
    )
