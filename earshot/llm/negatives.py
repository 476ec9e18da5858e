"""Exact hard negative mining for contrastive training, using a branch-and-bound columnar scan.

Vectors are stored in blocks with one column per dimension. For each anchor, columns are scanned in
descending order of the anchor's component magnitudes. The contribution of the remaining columns
has known lower and upper bounds, so every few columns the rows that cannot reach the top n are
pruned, and later columns are read only for the remaining candidates (de Vries, Mamoulis, Nes and
Kersten, "Efficient k-NN Search on Vertically Decomposed Data", 2002). The work is split into tiles,
each pairing a batch of anchors with a stripe of blocks.

Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
vectors, including empty ones, are treated as zero-padded. A row or pair is dropped if a component
or score overflows a 64-bit integer. Rows are deduplicated by id, keeping the greatest one. Ties are
broken by the lower id, empty input gives empty output, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import RaggedArray
from earshot.llm.frames import deduplicate_by_id, store, stores_result
from earshot.operators.ranking import first_n
from earshot.operators.skew import Sizing, attach, tiled

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_COLUMNS_PER_STEP = 8

# Target bytes of blocks and maximum number of anchors per tile.
_STRIPE_BYTES = 8 << 20
_BATCH_ANCHORS = 1024

_BLOCK_SCHEMA = (
    "vec_id long, ids array<long>, labels array<long>, dtype string, columns binary"
)
_RESULT_COLUMNS = ("anchor_id", "window", "high", "vec_id", "score")

# Inner product of `vector` and `other`, zero-padding the shorter one; null on 64-bit overflow.
_INNER_PRODUCT_EXPR = """try_cast(aggregate(
    zip_with(vector, other, (x, y) -> coalesce(CAST(x AS decimal(19, 0)) * y, 0)),
    CAST(0 AS decimal(38, 0)),
    (total, term) -> try_add(total, term)
) AS long)"""


@dataclass(frozen=True)
class NegativeMiningConfig:
    """Settings for hard negative mining.

    Each component ``x`` is quantized to ``floor(scale * x)``, and scores are inner products of the
    quantized vectors. Each anchor gets up to ``n_positives`` positives. Each positive gets up to
    ``n_negatives`` negatives scoring between ``min_percent`` and 100 percent of its score,
    inclusive. Rows that outscore the positive are excluded because they are likely mislabelled.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    scale: int = 256

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError(
                "The scale and the numbers of rows wanted must be positive."
            )
        if not 0 <= self.min_percent <= 100:
            raise ValueError("min_percent must be from 0 to 100.")


@stores_result
def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    search: NegativeMiningConfig = NegativeMiningConfig(),
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores.

    Positives are the top-scoring rows with the anchor's integer ``label``, excluding the anchor.
    Each positive's negatives have a different label and a 1-based ``rank`` by descending score.
    """
    rows = store(_quantize_embeddings(embeddings, is_anchor, search.scale))
    blocks = store(rows.mapInArrow(_to_blocks, _BLOCK_SCHEMA))
    anchors = store(rows.where("is_anchor"))

    unbounded = F.array(F.array(F.lit(0), F.lit(_LOWEST), F.lit(_HIGHEST)))
    positives = _scan_top_n(
        blocks, anchors.withColumn("windows", unbounded), search.n_positives, True
    )
    windows = positives.groupBy(F.col("anchor_id")).agg(
        F.collect_list(_negative_score_window("vec_id", search)).alias("windows")
    )
    queries = store(
        anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    )
    return _to_triplets(_scan_top_n(blocks, queries, search.n_negatives, False))


@stores_result
def negatives_for_pairs(
    embeddings: DataFrame,
    pairs: DataFrame,
    search: NegativeMiningConfig = NegativeMiningConfig(),
) -> DataFrame:
    """Mine negatives like `hard_negatives`, for known (``anchor_id``, ``positive_id``) ``pairs``.

    Pairs typically come from clicks or relevance judgements and need not be the anchor's top
    matches. Each pair is scanned independently, so an anchor may have any number of them. Pairs are
    deduplicated, and skipped unless they reference two distinct valid rows with the same label.
    """
    rows = store(_quantize_embeddings(embeddings, F.lit(False), search.scale))
    blocks = store(rows.mapInArrow(_to_blocks, _BLOCK_SCHEMA))
    pair_ids = pairs.selectExpr(
        "bigint(anchor_id) anchor_id", "bigint(positive_id) positive_id"
    )
    pair_ids = store(pair_ids.where("anchor_id != positive_id").distinct())
    anchors = rows.selectExpr("vec_id AS anchor_id", "label", "vector")
    positives = rows.selectExpr("vec_id AS positive_id", "label", "vector AS other")
    joined = attach(
        attach(pair_ids, anchors, "anchor_id"), positives, ["positive_id", "label"]
    )

    # Give each pair a surrogate key so that an anchor's pairs are spread across batches.
    queries = store(
        joined.withColumn("score", F.expr(_INNER_PRODUCT_EXPR))
        .where("score IS NOT NULL")
        .withColumn("windows", F.array(_negative_score_window("positive_id", search)))
        .withColumn("vec_id", F.monotonically_increasing_id())
        .select("vec_id", "anchor_id", "label", "vector", "windows")
    )
    negatives = _scan_top_n(
        blocks, queries.drop("anchor_id"), search.n_negatives, False
    )
    pair_to_anchor = queries.selectExpr("vec_id AS pair", "anchor_id")
    return _to_triplets(
        negatives.withColumnRenamed("anchor_id", "pair").join(pair_to_anchor, "pair")
    )


def _negative_score_window(name: str, search: NegativeMiningConfig) -> Column:
    """Build ``[positive id, low, high]``, the score range for negatives, from its ``score``."""
    low = f"bigint(ceil(CAST(score AS decimal(20, 0)) * {search.min_percent} / 100))"
    return F.expr(f"array({name}, {low}, score)")


def _to_triplets(negatives: DataFrame) -> DataFrame:
    return negatives.selectExpr(
        "anchor_id",
        "window AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "high AS positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class ColumnarBlock:
    """A block of ids, labels and vectors, with one entry in ``columns`` per dimension."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray

    @cached_property
    def extremes(self) -> np.ndarray:
        """The minimum and maximum of each column."""
        return np.stack([self.columns.min(axis=1), self.columns.max(axis=1)])

    def contenders(
        self, anchor: np.ndarray, row_mask: np.ndarray, windows: np.ndarray, n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the rows in ``row_mask`` that can still rank in the top ``n`` of a score window.

        Each pruning step yields row indices and partial scores. The last step's scores are exact.
        """
        anchor = anchor[: len(self.columns)]
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        weights = anchor[order]
        extremes = self.extremes[:, order]
        if np.abs(extremes * weights.astype(float)).sum() >= _HIGHEST / 2:
            weights = weights.astype(object)
        term_bounds = np.sort(extremes * weights, axis=0)

        rows = np.flatnonzero(row_mask)
        scores = np.zeros(len(rows), dtype=weights.dtype)
        for start in range(0, max(1, len(order)), _COLUMNS_PER_STEP):
            end = start + _COLUMNS_PER_STEP
            scores += (
                weights[start:end, None] * self._read(order[start:end], rows)
            ).sum(axis=0)
            min_remaining, max_remaining = term_bounds[:, end:].sum(axis=1)
            is_candidate = _may_rank_in_top_n(
                scores + min_remaining, scores + max_remaining, windows, n
            )
            rows = rows[is_candidate]
            scores = scores[is_candidate]
            yield rows, scores
            if not len(rows):
                break

    def _read(self, dimensions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if 8 * len(rows) < len(self.ids):
            return self.columns[np.ix_(dimensions, rows)]
        return self.columns[dimensions].take(rows, axis=1)


def _may_rank_in_top_n(
    lower: np.ndarray, upper: np.ndarray, windows: np.ndarray, n: int
) -> np.ndarray:
    """Return a mask of rows whose score bounds allow a top-``n`` rank in at least one window."""
    is_candidate = np.zeros(len(lower), dtype=bool)
    for low, high in windows.tolist():
        in_window = lower[(lower >= low) & (upper <= high)]
        threshold = np.partition(in_window, -n)[-n] if len(in_window) >= n else low
        is_candidate |= (upper >= threshold) & (lower <= high)
    return is_candidate


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.expr(f"transform(embedding, x -> {scale} * double(x)) AS scaled"),
        is_anchor.alias("is_anchor"),
    )
    valid_rows = rows.dropna(subset=["vec_id", "label"]).where(
        f"forall(scaled, x -> abs(x) < {_HIGHEST}D)"
    )
    quantized = valid_rows.selectExpr(
        "vec_id",
        "struct(transform(scaled, x -> floor(x)) AS vector, label, is_anchor) AS content",
    )
    return deduplicate_by_id(quantized, "vec_id", "content").select(
        "vec_id", "content.*"
    )


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch as one block per vector length, using the narrowest dtype that fits."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            values = RaggedArray.from_arrow(rows["vector"]).values
            dtype = np.min_scalar_type(-1 - int(np.abs(values).max(initial=0)))
            block = {
                "vec_id": rows["vec_id"][:1],
                "ids": [rows["vec_id"].to_numpy()],
                "labels": [rows["label"].to_numpy()],
                "dtype": [dtype.str],
                "columns": [
                    values.astype(dtype).reshape(len(rows), length).T.tobytes()
                ],
            }
            yield pa.record_batch(block)


def _from_blocks(blocks: pa.Table) -> Iterator[ColumnarBlock]:
    for ids, labels, dtype, data in zip(
        *blocks.select(["ids", "labels", "dtype", "columns"])
    ):
        columns = np.frombuffer(data.as_py(), dtype.as_py()).reshape(-1, len(ids))
        yield ColumnarBlock(ids.values.to_numpy(), labels.values.to_numpy(), columns)


def _scan_top_n(
    blocks: DataFrame, anchors: DataFrame, n: int, same_label: bool
) -> DataFrame:
    """Return the top ``n`` rows in each of the anchors' score ``windows`` (id, low, high)."""
    limits = Sizing.of(blocks.sparkSession)
    n_anchors = anchors.count()
    (n_bytes,) = blocks.selectExpr(
        "coalesce(sum(length(columns) + 16 * size(ids)), 1)"
    ).first()
    n_stripes = math.ceil(n_bytes / _STRIPE_BYTES)
    min_batches = min(n_anchors, 4 * limits.cores // n_stripes)
    n_batches = max(1, min_batches, math.ceil(n_anchors / _BATCH_ANCHORS))
    grid = {"n_left": F.lit(n_stripes), "n_right": F.lit(n_batches)}

    tile_keys = ("tile_row", "tile_column")
    n_tasks = limits.tasks(n_bytes * n_anchors / 100)
    stripes, batches = (
        side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
        for side in tiled(
            blocks.withColumns(grid), anchors.withColumns(grid), "vec_id", side=1
        )
    )
    candidates = stripes.cogroup(batches).applyInArrow(
        lambda stripe, batch: _scan_tile(stripe, batch, n, same_label),
        ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
    )
    return first_n(candidates, ["anchor_id", "window"], n, F.desc("score"), "vec_id")


def _scan_tile(
    stripe: pa.Table, anchors: pa.Table, n: int, same_label: bool
) -> pa.Table:
    blocks = list(_from_blocks(stripe))
    results = [
        row
        for anchor in anchors.to_pylist()
        for row in _best(anchor, blocks, n, same_label)
    ]
    return pa.table(
        list(np.array(results, dtype=np.int64).reshape(-1, len(_RESULT_COLUMNS)).T),
        _RESULT_COLUMNS,
    )


def _best(
    anchor: dict, blocks: list[ColumnarBlock], n: int, same_label: bool
) -> Iterator[tuple]:
    """Yield the anchor's top ``n`` rows per window, scanning the blocks sequentially.

    Once a window has ``n`` rows, its lower bound is raised to the n-th best score.
    """
    vector = np.array(anchor["vector"], dtype=np.int64)
    windows = np.array(anchor["windows"])
    top_n = [np.empty((0, 2), dtype=np.int64) for _ in windows]
    for block in blocks:
        label_matches = block.labels == anchor["label"]
        row_mask = (
            label_matches & (block.ids != anchor["vec_id"])
            if same_label
            else ~label_matches
        )
        *_, (rows, scores) = block.contenders(vector, row_mask, windows[:, 1:], n)
        hits = np.column_stack([block.ids[rows], scores.astype(np.int64)])
        for index, (_, low, high) in enumerate(windows):
            combined = np.vstack(
                [top_n[index], hits[(hits[:, 1] >= low) & (hits[:, 1] <= high)]]
            )
            top_n[index] = combined[np.lexsort((combined[:, 0], ~combined[:, 1]))[:n]]
            if len(combined) >= n:
                windows[index, 1] = top_n[index][-1, 1]
    for (window_id, _, high), top_hits in zip(windows, top_n):
        yield from ((anchor["vec_id"], window_id, high, *hit) for hit in top_hits)
