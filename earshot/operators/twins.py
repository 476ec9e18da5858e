"""Deduplication of users with identical histories, so that each group is compared only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.scores import cosine_similarity, ranking_key
from earshot.operators.matrix import SparseMatrix
from earshot.operators.ranking import first_n, top_n
from earshot.operators.skew import HotKeys, attach, skew_safe_semi_join
from earshot.runtime import materialize

# Groups smaller than this are not worth deduplicating.
_MIN_GROUP_SIZE = 3


@dataclass(frozen=True)
class DuplicateUserGroups:
    """Groups of users who gave the same ratings to the same tracks, matched by a 128-bit digest.

    ``members`` has each such ``user``, the group's lowest ID as its representative (``leader``),
    and the ``similarity`` and ``n_common`` of any two members. ``distinct`` is the deduplicated
    matrix, which keeps only the representative of each group.
    """

    members: DataFrame
    distinct: SparseMatrix

    @classmethod
    def of(cls, matrix: SparseMatrix, min_common: int) -> DuplicateUserGroups | None:
        """Group duplicate users with at least ``min_common`` tracks, or return None if no groups."""
        user_col = matrix.rows.key
        track_col = matrix.columns.key
        value_col = matrix.value
        hash_exprs = (
            f"bit_xor(xxhash64({seed}, {track_col}, {value_col}))" for seed in range(2)
        )
        squared_norm = F.sum(F.pow(value_col, 2))
        user_digests = matrix.cells.groupBy(F.col(user_col).alias("user")).agg(
            F.expr(f"struct({', '.join(hash_exprs)}) AS digest"),
            cosine_similarity(squared_norm, squared_norm, squared_norm).alias(
                "similarity"
            ),
            F.count("*").alias("n_common"),
        )
        user_digests = user_digests.where(f"n_common >= {min_common}")
        groups = user_digests.groupBy("digest").agg(
            F.expr("min(user) leader"), F.expr("count(*) n")
        )
        groups = materialize(groups.where(f"n >= {_MIN_GROUP_SIZE}").drop("n"))
        if groups.isEmpty():
            return None
        members = materialize(attach(user_digests, groups, "digest").drop("digest"))
        duplicates = members.where("user != leader").selectExpr(f"user AS {user_col}")
        return cls(
            members,
            matrix.restricted(matrix.cells.join(duplicates, user_col, "left_anti")),
        )

    def leaders_of(self, users: DataFrame | None) -> DataFrame | None:
        """Map users to their representatives. None means all users and is passed through."""
        if users is None:
            return None
        key = self.distinct.rows.key
        joined = (
            users.selectExpr(f"{key} AS user")
            .distinct()
            .join(self.members, "user", "left")
        )
        return joined.selectExpr(f"coalesce(leader, user) AS {key}")

    def share_out(
        self, top_pairs: DataFrame, k: int, only: DataFrame | None = None
    ) -> DataFrame:
        """Expand the ranked ``k`` nearest neighbors within ``distinct`` to those among all users.

        A representative wins every tie within its group, so expanding the nearest representatives
        cannot miss a neighbor.
        """
        query_members = self.members
        if only is not None:
            query_members = skew_safe_semi_join(
                query_members, only.selectExpr(f"{self.distinct.rows.key} AS user")
            )
        query_members = materialize(query_members)
        self_pairs = query_members.selectExpr(
            "leader AS user_a",
            "leader AS user_b",
            "similarity",
            "n_common",
            "1 AS rank",
        )
        neighbors = materialize(
            self._with_followers(top_pairs.unionByName(self_pairs.distinct()), k + 1)
        )

        limits = self.distinct.sizing
        n_query_members = query_members.count()
        keyed_members = query_members.select(
            "user",
            F.col("leader").alias("user_a"),
            _neighbor_sort_key("user").alias("own"),
        )
        group_sizes = keyed_members.groupBy("user_a").agg(F.count("*").alias("n_rows"))
        hot_keys = HotKeys("user_a", limits.lane_rows, n_query_members, group_sizes)
        n_partitions = limits.tasks(k * (n_query_members + self.distinct.rows.size))
        salted_dfs = hot_keys.replicate(neighbors), hot_keys.salt(
            keyed_members, by="user"
        )
        neighbors, keyed_members = (
            df.repartition(n_partitions, *hot_keys.columns) for df in salted_dfs
        )
        # A group shares one neighbor list, so each member drops itself and shifts later ranks up.
        rank_offset = F.when(F.col("own") < _neighbor_sort_key("user_b"), 1).otherwise(
            0
        )
        return (
            neighbors.join(keyed_members, hot_keys.columns, "left")
            .withColumn("rank", F.col("rank") - rank_offset)
            .withColumn("user_a", F.coalesce("user", "user_a"))
            .where(f"user_a != user_b AND rank <= {k}")
            .select(*top_pairs.columns)
        )

    def _with_followers(self, ranked_pairs: DataFrame, n: int) -> DataFrame:
        """Expand each representative in ``user_b`` to its group's members and keep the top ``n``."""
        first_members = (
            first_n(self.members, "leader", n, "user")
            .groupBy(F.col("leader").alias("user_b"))
            .agg(F.expr("sort_array(collect_list(user)) AS heads"))
        )
        neighbor_expr = F.expr(
            f"explode(coalesce(slice(heads, 1, {n} - rank + 1), array(user_b)))"
        )
        expanded = attach(ranked_pairs, first_members, "user_b", "left").withColumn(
            "user_b", neighbor_expr
        )
        return top_n(
            expanded.drop("heads"), "user_a", n, score="similarity", tie="user_b"
        )


def _neighbor_sort_key(user_col: str) -> Column:
    return F.struct(
        (-ranking_key("similarity")).alias("score"), F.col(user_col).alias("id")
    )
