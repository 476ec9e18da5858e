"""Candidate user pair generation that avoids a quadratic self-join on popular tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.matrix import SparseMatrix
from earshot.operators.numbering import number_rows
from earshot.operators.ranking import first_n
from earshot.operators.skew import HotKeys, attach
from earshot.runtime import materialize

_NUM_MINHASHES = 16
_SORT_DEPTH = 4

# Number of neighbors sampled per user in each round of neighbor-of-neighbor expansion.
_LENDERS = 4


def count_steps(walked: DataFrame, matrix: SparseMatrix) -> float:
    """Return the row count that joining the ``walked`` cells to the matrix on track would produce."""
    track_col = matrix.columns.key
    left_counts, right_counts = (
        cells.groupBy(track_col).count() for cells in (walked, matrix.cells)
    )
    counts = left_counts.toDF(track_col, "n_walkers").join(
        right_counts.toDF(track_col, "n_met"), track_col
    )
    return counts.selectExpr("coalesce(sum(double(n_walkers) * n_met), 0)").first()[0]


def nearby_pairs(
    matrix: SparseMatrix, min_common: int, group_size: int, seed: int = 0
) -> DataFrame:
    """The pairs ``user_a < user_b`` who are in the same group of listeners for two tracks or more.

    Every audience is sorted by some MinHashes of its members' histories, other ones for each track
    and ``seed``, which puts listeners of like taste next to each other. It is then cut into groups
    of at most ``group_size``. So a rating meets fewer than that many others, however popular its
    track is. Listeners of the same tracks are sorted by MinHashes of their ratings.
    """
    user_col = matrix.rows.key
    track_col = matrix.columns.key
    seed_offset = seed * _NUM_MINHASHES

    def minhash_signature(length: int, *columns: str) -> Column:
        return F.array(
            *(
                F.min(F.xxhash64(F.lit(seed_offset + n), *columns))
                for n in range(length)
            )
        )

    signatures = matrix.cells.groupBy(user_col).agg(
        minhash_signature(_NUM_MINHASHES, track_col).alias("sketch"),
        minhash_signature(_SORT_DEPTH, track_col, matrix.value).alias("ratings"),
        F.count("*").alias("n"),
    )
    signatures = matrix.broadcast_if_small(signatures.where(f"n >= {min_common}"))
    sort_keys = (
        f"sketch[int(pmod(xxhash64({seed_offset + depth}, {track_col}), {_NUM_MINHASHES}))] AS key_{depth}"
        for depth in range(_SORT_DEPTH)
    )
    keyed = attach(matrix.cells, signatures, user_col).selectExpr(
        track_col,
        *sort_keys,
        "ratings",
        f"xxhash64({seed}, {user_col}) AS turn",
        user_col,
    )
    candidate_lists = (
        number_rows(keyed, keyed.columns, "place", store=materialize)
        .groupBy(track_col, F.expr(f"place DIV {group_size}"))
        .agg(F.expr(f"sort_array(collect_list({user_col})) AS members"))
        .selectExpr("members", "posexplode(members) AS (index, user_a)")
        .selectExpr("user_a", f"slice(members, index + 2, {group_size}) AS later")
    )

    def find_repeated_pairs(df: DataFrame, *salt: Column) -> DataFrame:
        return (
            df.repartition(
                matrix.sizing.tasks(matrix.n_cells * group_size / 2), "user_a", *salt
            )
            .selectExpr("user_a", "explode(later) AS user_b")
            .groupBy("user_a", "user_b")
            .count()
            .where(f"count >= {min(2, min_common)}")
            .drop("count")
        )

    if matrix.rows.hot.counts is None:
        return find_repeated_pairs(candidate_lists)
    # Only hot users are salted across partitions, so only their counts need another shuffle.
    regular_lists, hot_lists = matrix.rows.hot.apart(candidate_lists, "user_a")
    return find_repeated_pairs(regular_lists).union(
        find_repeated_pairs(hot_lists, F.expr("get(later, 0)"))
    )


def borrowed_pairs(
    matrix: SparseMatrix, neighbors: DataFrame, seed: int = 0
) -> DataFrame:
    """New pairs ``user_a < user_b`` of a listener and someone on a neighbour's list in ``best``.

    A neighbour's neighbours are likely neighbours (Dong, Charikar and Li, 2011). Each listener
    draws a few lenders from their own stored, ranked list, the nearer the likelier. So there are
    at most a few pairs for each row of ``best``, even if everyone borrows the same list.
    """
    sampling_key = F.expr(f"rank * abs(double(xxhash64({seed}, user_a, user_b)))")
    sampled = first_n(neighbors, "user_a", _LENDERS, sampling_key, "user_b")
    first_hop = materialize(sampled.selectExpr("user_a", "user_b AS lender"))
    key_counts = first_hop.groupBy("lender").agg(F.count("*").alias("n_rows"))
    n_edges = neighbors.count()
    hot_keys = HotKeys("lender", matrix.sizing.lane_rows, n_edges, key_counts)
    salted_sides = hot_keys.salt(first_hop, by="user_a"), hot_keys.replicate(
        neighbors.selectExpr("user_a lender", "user_b")
    )
    n_partitions = matrix.sizing.tasks(_LENDERS * n_edges)
    first_hop, second_hop = (
        df.repartition(n_partitions, *hot_keys.columns) for df in salted_sides
    )
    return (
        first_hop.join(second_hop, hot_keys.columns)
        .where("user_a != user_b")
        .selectExpr(
            "least(user_a, user_b) AS user_a", "greatest(user_a, user_b) AS user_b"
        )
        .distinct()
        .join(neighbors, ["user_a", "user_b"], "left_anti")
    )
