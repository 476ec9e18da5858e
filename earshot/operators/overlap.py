"""Prefix filtering to find users who share enough popular tracks, without a per-track self-join.

Popular tracks (*hits*) are partitioned into a few groups. By the pigeonhole principle, two users
who share ten hits share four within one of three groups, so only those pairs need comparing. Users
are first assigned to a *bucket* for each hit that could be the first of those four. Where it lowers
the cost, a bucket is split by the hit that could be the second, and so on. From the fifth to the
tenth, hits from the other groups are also used, ordered after the group's own. This keeps buckets
small as the number of users per track grows.

Within a bucket, each pair's bitmaps are compared once by popcount, and only passing pairs are
emitted. A bucket that remains large holds users with very similar histories; see `HotBuckets`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.hits import PopularTracks
from earshot.runtime import materialize

# The group count is chosen so that a qualifying pair shares about this many hits in one group.
_MAX_PREFIX_DEPTH = 4

# Approximate cost of assigning a user to a bucket, measured in pair comparisons.
_ROW_COST = 16

# Past a group's own hits, fewer comparisons than this are cheaper than the jobs for another split.
_LEAST_WORK = 300_000

# A bucket is hot if it exceeds this fraction of the row limit per salt (``lane_rows``).
_CROWD_SHARE = 0.25

# Added to the index of a hit from another group so that it sorts after the bucket's own hits.
OTHER_GROUP_FLAG = 1 << 40


class Groups(NamedTuple):
    """Hit ``h`` is in group ``h % count``. A qualifying pair shares ``depth`` hits in one group."""

    count: int
    depth: int

    @classmethod
    def of(cls, min_common: int) -> Groups:
        """Choose the grouping for pairs that share at least ``min_common`` hits."""
        count = max(1, (min_common - 1) // (_MAX_PREFIX_DEPTH - 1))
        return cls(count, (min_common - 1) // count + 1)

    def n_choices(self, depth: int) -> str:
        """Return SQL for the number of ``onward`` hits that can extend a prefix of ``depth``."""
        if depth >= self.depth:
            return "n_spare + 1"
        return f"least(n_spare, size(onward) - {self.depth - depth}) + 1"


@dataclass(frozen=True)
class PrefixBuckets:
    """Bucket assignments for users with at least ``min_common`` hits, excluding ``is_giant`` users.

    Each row of ``members`` has a ``user``, a flag marking query users (``asks``) and a ``bucket``.
    A bucket has ``n_members`` users, of whom ``n_asking`` are query users. They share a prefix of
    ``depth`` hits ending at ``last``, and ``anchor`` is the last prefix hit that was required to be
    in the bucket's group. ``skipped`` lists a member's other hits up to ``last``, and ``onward``
    the remaining ones, of which a pair must still share ``n_missing``.

    ``n_rows`` is the number of rows generated while bucketing, ``n_comparisons`` the number of
    comparisons needed within all buckets, and ``largest`` the size of the largest bucket.
    """

    hits: PopularTracks
    min_common: int
    members: DataFrame
    n_rows: int
    n_comparisons: float
    largest: int

    @classmethod
    def of(
        cls, hits: PopularTracks, min_common: int, only: DataFrame | None = None
    ) -> PrefixBuckets:
        """Build buckets covering all qualifying pairs, or those with a ``user`` in ``only``."""
        groups = Groups.of(min_common)
        users = hits.profiles.where(f"n_hits >= {min_common} AND NOT is_giant")
        if only is None:
            users = users.withColumn("asks", F.lit(True))
        else:
            query_users = only.selectExpr("user", "true AS asks").distinct()
            users = users.join(query_users, "user", "left").fillna(False, "asks")
        by_group = users.selectExpr(
            "*", f"explode(sequence(0L, {groups.count - 1})) AS bucket"
        )
        root_members = by_group.selectExpr(
            *("user", "asks", "bucket", "xxhash64(map_keys(ratings)) AS taste"),
            f"int(n_hits - {min_common}) AS n_spare",
            "CAST(array() AS array<long>) AS skipped",
            f"filter(map_keys(ratings), hit -> hit % {groups.count} = bucket) AS onward",
        )
        get_num_tasks = hits.matrix.sizing.tasks
        level = _BucketLevel.below(root_members, 0, groups, get_num_tasks(hits.n_cells))

        final_levels, n_rows = [], level.members.count()
        while level.depth < min_common:
            candidates = level.worth_trying()
            n_child_rows, n_comparisons = candidates.agg(
                F.sum("n_onward"), F.sum("n_comparisons")
            ).first()
            if not n_child_rows or (
                level.depth >= groups.depth and n_comparisons < _LEAST_WORK
            ):
                break
            parents = level.members.join(candidates, "bucket", "left_semi")
            if level.depth == groups.depth:
                parents = _with_other_groups(parents, hits, groups)
            child_level = _BucketLevel.below(
                parents, level.depth, groups, get_num_tasks(n_child_rows)
            )
            unsplit_level, level = level.split_where_cheaper(
                child_level, _hot_bucket_threshold(hits)
            )
            final_levels.append(unsplit_level)
            n_rows += n_child_rows

        final_levels.append(level)
        sizes = materialize(
            reduce(DataFrame.unionByName, (level.sizes for level in final_levels))
        )
        totals = (
            sizes.selectExpr("sum(n_comparisons)", "max(n_members)").fillna(0).first()
        )
        members = reduce(DataFrame.union, (level.members for level in final_levels))
        members = members.join(sizes, "bucket").selectExpr(
            *("user", "asks", "bucket", "n_members", "n_asking", "depth"),
            *("last", "anchor", "skipped", "onward"),
            f"IF(depth > {groups.depth}, {min_common}, {groups.depth}) - depth AS n_missing",
        )
        return cls(hits, min_common, members, n_rows, *totals)

    @property
    def crowd_size(self) -> float:
        """The member count above which a bucket is considered hot."""
        return _hot_bucket_threshold(self.hits)

    def pairs(self) -> DataFrame:
        """Return the candidate pairs from non-hot buckets that pass the bitmap overlap filter.

        ``user_a`` is a query user. If ``user_b`` is too, ``both_ask`` is true and ``user_a`` has
        the lower id. Similar users share many buckets, but a pair is emitted only where they have
        no skipped hit in common, so it appears at most once per group regardless of the number of
        hits. When hits collide in the bitmap, long histories always pass the popcount filter, so
        their hit lists are intersected as well.
        """
        hits, n_words = self.hits, self.hits.n_words
        bitmaps = hits.as_side("a", "bitmap", "n_folded").toDF(
            "user", "bitmap", "n_folded"
        )
        members = self.members.where(f"n_members <= {self.crowd_size}").join(
            bitmaps, "user"
        )
        num_tasks = hits.matrix.sizing.tasks(
            self.n_rows + self.n_comparisons / _ROW_COST
        )
        max_overlap = hits.most_shared(
            lambda side, word: f"words[{n_words} * {side} + {word}]",
            lambda side: f"n_folded[{side}]",
        )
        array_cols = ["user", "n_folded", "skipped"]
        pair_filter = f"{max_overlap} >= {self.min_common}"
        if not hits.is_exact:
            array_cols.append("onward")
            pair_filter += (
                " AND size(array_intersect(onward[a], onward[b])) >= n_missing"
            )
        sorted_members = f"sort_array(collect_list(struct(NOT asks, {', '.join(array_cols)}, bitmap)))"
        return (
            members.repartition(num_tasks, "bucket")
            .groupBy("bucket", "n_missing")
            .agg(
                *(F.expr(f"{sorted_members}.{name} AS {name}") for name in array_cols),
                F.expr(f"flatten({sorted_members}.bitmap) AS words"),
                F.expr("int(count_if(asks)) AS n_asking"),
            )
            .withColumn(
                "a", F.expr("explode(sequence(0, least(n_asking, size(user) - 1) - 1))")
            )
            .withColumn("b", F.expr("explode(sequence(a + 1, size(user) - 1))"))
            .where(f"{pair_filter} AND NOT arrays_overlap(skipped[a], skipped[b])")
            .selectExpr(
                "user[a] AS user_a", "user[b] AS user_b", "b < n_asking AS both_ask"
            )
        )


def _hot_bucket_threshold(hits: PopularTracks) -> float:
    return _CROWD_SHARE * hits.matrix.sizing.lane_rows


def _with_other_groups(
    members: DataFrame, hits: PopularTracks, groups: Groups
) -> DataFrame:
    """Extend ``onward`` to unskipped hits from all groups once the in-group prefix is complete."""
    sort_key = f"IF((hit - anchor) % {groups.count} = 0, hit, hit + {OTHER_GROUP_FLAG})"
    sorted_hits = f"sort_array(transform(map_keys(ratings), hit -> {sort_key}))"
    with_ratings = members.join(
        hits.as_side("a", "ratings").toDF("user", "ratings"), "user"
    )
    return with_ratings.withColumn(
        "onward", F.expr(f"filter({sorted_hits}, place -> place > last)")
    )


class _BucketLevel(NamedTuple):
    """The buckets at one prefix depth. Those absent from ``sizes`` have no pairs to compare."""

    depth: int
    members: DataFrame
    sizes: DataFrame

    @classmethod
    def below(
        cls, members: DataFrame, depth: int, groups: Groups, num_tasks: int
    ) -> _BucketLevel:
        """Build the next level by splitting on each ``onward`` hit that leaves enough hits to match.

        ``n_spare`` is how many more hits a member can skip and still reach the minimum overlap.
        """
        n_choices = groups.n_choices(depth)
        is_in_group = depth < groups.depth
        suffix_length = 0 if depth + 1 == groups.depth else "size(onward)"
        members = materialize(
            members.where(f"{n_choices} > 0")
            .repartition(num_tasks, "user", "bucket")
            .selectExpr("*", f"posexplode(slice(onward, 1, {n_choices})) AS (at, next)")
            .selectExpr(
                *("user", "asks", "taste", "next AS last", "bucket AS parent"),
                f"{'next' if is_in_group else 'anchor'} AS anchor",
                "xxhash64(bucket, next) AS bucket",
                "n_spare - at AS n_spare",
                "skipped || slice(onward, 1, at) AS skipped",
                f"slice(onward, at + 2, {suffix_length}) AS onward",
            )
        )
        sizes = members.groupBy("parent", "bucket").agg(
            F.lit(depth + 1).alias("depth"),
            F.expr("count(*) AS n_members"),
            F.expr("count_if(asks) AS n_asking"),
            F.expr("min(taste) < max(taste) AS is_mixed"),
            F.expr(f"sum({groups.n_choices(depth + 1)}) AS n_onward"),
        )
        sizes = sizes.selectExpr(
            "*", "n_asking * (n_members - (n_asking + 1) / 2) n_comparisons"
        )
        return cls(depth + 1, members, materialize(sizes.where("n_comparisons > 0")))

    def worth_trying(self) -> DataFrame:
        """Return the sizes of buckets whose comparisons cost more than the rows a split would add.

        Buckets whose members all have identical hits are excluded, as no split can separate them.
        """
        return self.sizes.where(f"is_mixed AND {_ROW_COST} * n_onward < n_comparisons")

    def split_where_cheaper(
        self, child_level: _BucketLevel, hot_threshold: float
    ) -> tuple[_BucketLevel, _BucketLevel]:
        """Return the buckets that are cheaper to leave unsplit, and the children of the rest.

        A hot bucket is also split if that replicates no members. Users who have a group's top four
        hits stay in the same bucket for four levels, and can only be separated at deeper ones.
        """
        split_costs = child_level.sizes.groupBy(F.col("parent").alias("bucket")).agg(
            F.expr(f"sum(n_comparisons + {_ROW_COST} * n_members) AS cost")
        )
        is_free_split = f"n_onward = n_members AND n_members > {hot_threshold}"
        candidates = (
            self.worth_trying().join(split_costs, "bucket", "left").fillna(0, "cost")
        )
        to_split = materialize(
            candidates.where(f"cost < n_comparisons OR {is_free_split}").select(
                "bucket"
            )
        )
        return (
            self._replace(sizes=self.sizes.join(to_split, "bucket", "left_anti")),
            child_level._replace(
                sizes=child_level.sizes.join(
                    to_split.toDF("parent"), "parent", "left_semi"
                )
            ),
        )
