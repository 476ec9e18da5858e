"""Balanced partitioning of users that mostly co-locates those who share tracks.

Users are clustered by label propagation (Raghavan, Albert and Kumara, 2007) over a MinHash sketch
of each history. The clustering affects only downstream performance, never the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.matrix import SparseMatrix
from earshot.operators.skew import attach
from earshot.runtime import materialize

# Number of smallest track hashes kept in each user's MinHash sketch.
_SKETCH_SIZE = 16

_NUM_ROUNDS = 3


def partition_rows_by_similarity(matrix: SparseMatrix, n_partitions: int) -> DataFrame:
    """Return each row key with its zero-based partition index, ``_part``.

    Hot keys carry no clustering signal, so hot rows and rows with only hot columns are omitted.
    """
    row_key, cells = matrix.rows.key, matrix.cells
    for axis in matrix.rows, matrix.columns:
        if axis.hot.counts is not None:
            cells, _ = axis.hot.apart(cells, axis.key)
    row_window = Window.partitionBy(row_key)
    ranked = cells.select(
        row_key, F.hash(matrix.columns.key).alias("_hash")
    ).withColumns(
        {
            "_n": F.count("*").over(row_window),
            "_at": F.row_number().over(row_window.orderBy("_hash")),
        }
    )
    edges = materialize(ranked.where(f"_at <= {_SKETCH_SIZE}"))

    row_labels = edges.where("_at = 1").selectExpr(row_key, "_hash AS _taste")
    most_common_label = F.mode("_taste", True).alias("_taste")
    for _ in range(_NUM_ROUNDS):
        column_labels = (
            edges.join(row_labels, row_key).groupBy("_hash").agg(most_common_label)
        )
        row_labels = (
            edges.join(column_labels, "_hash")
            .groupBy(row_key)
            .agg(most_common_label, F.expr("max(_n) _size"))
        )
    row_labels = materialize(row_labels)

    n_splits = F.ceil(F.sum("_size") / (matrix.n_cells / n_partitions)).alias(
        "_n_pieces"
    )
    partition = F.pmod(
        F.hash("_taste") + F.pmod(F.xxhash64(row_key), "_n_pieces"), F.lit(n_partitions)
    )
    with_split_counts = attach(
        row_labels, row_labels.groupBy("_taste").agg(n_splits), "_taste"
    )
    return with_split_counts.select(row_key, partition.alias("_part"))
