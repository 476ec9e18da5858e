"""An exact, size-aware Jaccard similarity join on word shingles.

Two sets can only be similar if they share some of their rarest shingles (prefix filtering). A large
set is added to the inverted list of each shingle in its prefix. A small set instead enumerates
fixed-size subsets of its prefix, which are few and much more selective. The size boundary between
the two is chosen to minimize the estimated cost (Deng, Tao and Li, "Overlap Set Similarity Joins
with Theoretical Guarantees", 2018).

Text is tokenized on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit
hashes. A text with fewer words than the shingle size is a single shingle. A null or blank text has
no shingles and, like a row with a null id, matches nothing. Rows with the same id are deduplicated,
keeping the greatest text. Texts are never truncated, and empty input produces empty output. Columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import mix64
from earshot.llm.components import connected_components
from earshot.llm.frames import (
    map_text_batches,
    deduplicate_by_id,
    store,
    stores_result,
    filter_by_ids,
)
from earshot.llm.words import shingle_sets
from earshot.operators.skew import Sizing, attach, tiled

# The prefilter samples this multiple of the largest fraction of shingles that can be unique to a
# set that still has a match.
_PREFILTER_MARGIN = 1.6

# Shuffling a signature costs about as much as scanning this many entries in its bucket.
_SIGNATURE_COST = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents match if their Jaccard similarity is at least ``threshold``.

    Each document is treated as a set of shingles of ``shingle_words`` words. Sets with fewer than
    ``boundary`` shingles are small and enumerate subsets of ``subset_size``. Neither of those two
    settings affects the result, and ``boundary`` is chosen by estimated cost if omitted.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    boundary: int | None = None

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached(self, overlap: str, size: str, other_size: str) -> Column:
        """Check whether an overlap meets the threshold for these set sizes, in exact integers."""
        numerator, denominator = self._ratio
        return F.expr(
            f"{denominator}L * {overlap} >= {numerator}L * ({size} + {other_size} - {overlap})"
        )

    def least_overlap(self, size: str) -> str:
        """Return SQL for a set's minimum required overlap, also the size of its smallest match."""
        numerator, denominator = self._ratio
        return f"(({numerator}L * {size} + {denominator - 1}) div {denominator})"

    def largest_partner(self, size: str) -> str:
        """Return SQL for the size of the largest set that can match a set of this size."""
        numerator, denominator = self._ratio
        return f"({denominator}L * {size} div {numerator})"


def find_similar_pairs(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to sets.

    Each pair has ids ``a < b`` and their ``jaccard`` similarity. The ids are representatives: the
    minimum ``doc_id`` of each set. The second DataFrame has each document's ``n_shingles`` and
    ``representative``. A group of near duplicates yields quadratically many pairs;
    `near_duplicate_groups` avoids enumerating them.
    """
    members, sets = _find_candidate_sets(documents, join)
    entries = store(_assign_buckets(sets, join)).withColumn("component", F.col("node"))
    return _verified(_pair_across_components(entries, join), sets, join), members


@stores_result
def near_duplicate_groups(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, its component's minimum id.

    The sets in a bucket are first compared with the bucket's pivots, which connects a group of near
    duplicates in linear time. Then only pairs that are still unconnected are compared. The result
    equals the connected components of all matching pairs. A row with a null id has a null
    component.
    """
    members, sets = _find_candidate_sets(documents, join)
    entries = store(_assign_buckets(sets, join))
    components = connected_components(_verified(_pair_with_pivots(entries), sets, join))

    labelled_entries = entries.join(components, "node", "left")
    labelled_entries = store(
        labelled_entries.withColumn("component", F.coalesce("component", "node"))
    )
    cross_edges = store(
        _verified(_pair_across_components(labelled_entries, join), sets, join).select(
            "a", "b"
        )
    )
    if not cross_edges.isEmpty():
        components = connected_components(cross_edges.union(components))

    labelled_members = members.join(
        components.toDF("representative", "least"), "representative", "left"
    )
    return labelled_members.selectExpr(
        "doc_id", "n_shingles", "coalesce(least, representative) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicates = near_duplicate_groups(documents, join).where("doc_id != component_id")
    return filter_by_ids(documents, duplicates.select("doc_id"), "left_anti")


def _find_candidate_sets(
    documents: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative, and the distinct sets that might have a match."""
    texts = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    texts = deduplicate_by_id(texts, "doc_id", "text")
    profiles = store(_build_set_profiles(texts, join))

    is_valid = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    set_keys = ["n_shingles", "digest_high", "digest_low"]
    valid_profiles = profiles.where(is_valid)
    representatives = valid_profiles.groupBy(*set_keys).agg(
        F.min("doc_id").alias("representative")
    )
    members = store(
        attach(valid_profiles, representatives, set_keys)
        .select("doc_id", "n_shingles", "representative")
        .union(profiles.where(~is_valid).select("doc_id", "n_shingles", "doc_id"))
    )

    duplicate_ids = members.where("doc_id != representative").select("doc_id")
    candidate_ids = store(
        _prefilter_sets(filter_by_ids(valid_profiles, duplicate_ids, "left_anti"), join)
    )
    return members, _rank_shingles(filter_by_ids(texts, candidate_ids), join)


def _build_set_profiles(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute each set's size, 128-bit digest, and shingles in the prefilter's hash range."""
    max_sampled_hash = min(
        2**64 - 1, int(_PREFILTER_MARGIN * (1 - join.threshold) * 2**64)
    )

    def profile_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], join.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "digest_high": sets.sums().view(np.int64),
            "digest_low": sets.holding(mix64(sets.values)).sums().view(np.int64),
            "sieved": sets.where(sets.values <= max_sampled_hash).to_arrow(),
        }

    schema = "doc_id long, n_shingles long, digest_high long, digest_low long, sieved array<long>"
    return map_text_batches(texts, profile_batch, schema)


def _prefilter_sets(profiles: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the ids of the sets that could still have a match.

    Shingles unique to one set can't be part of an overlap. Counting them within one hash range
    gives a lower bound, which prunes most sets at a fraction of the cost with no false negatives.
    """
    postings = profiles.selectExpr("doc_id", "explode(sieved) AS shingle")
    frequencies = postings.groupBy("shingle").agg(
        F.expr("min(doc_id) doc_id"), F.expr("count(*) n")
    )
    unique_counts = (
        frequencies.where("n = 1")
        .groupBy("doc_id")
        .agg(F.expr("count(*) AS n_private"))
    )
    return (
        profiles.select("doc_id", "n_shingles")
        .join(unique_counts, "doc_id", "left")
        .where(
            f"n_shingles - coalesce(n_private, 0) >= {join.least_overlap('n_shingles')}"
        )
        .select("doc_id")
    )


@stores_result
def _rank_shingles(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each set's ``shared`` shingles in ascending order of document frequency.

    ``spare`` is the number of shared shingles beyond the minimum required overlap.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], join.shingle_words)
        return {
            "node": batch["doc_id"],
            "size": sets.lengths,
            "shingles": sets.to_arrow(),
        }

    sets = store(
        map_text_batches(
            texts, shingle_batch, "node long, size long, shingles array<long>"
        )
    )
    postings = sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    return (
        attach(postings, frequencies, "shingle")
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            F.expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared")
        )
        .withColumn(
            "spare", F.expr(f"int(size(shared) - {join.least_overlap('size')})")
        )
        .where("spare >= 0")
    )


def choose_size_boundary(sets: DataFrame, subset_size: int) -> int:
    """Choose the size below which enumerating subsets is cheaper than scanning inverted lists.

    Under either method, a set's cost is its number of signatures times the cost per signature,
    which is estimated from how many sets have the same first signature. Sizes are grouped into bins
    that grow by about 20%, so at most a few hundred rows are collected to the driver.
    """

    def estimate_costs(width: int, sign: int) -> DataFrame:
        n_signatures = " * ".join(f"((spare + {i}) / {i})" for i in range(1, width + 1))
        first_signatures = sets.selectExpr(
            "size",
            f"{n_signatures} AS n",
            f"xxhash64(slice(shared, 1, {width})) AS signature",
        )
        with_counts = attach(
            first_signatures, first_signatures.groupBy("signature").count(), "signature"
        )
        return with_counts.selectExpr(
            "size", f"{sign} * n * ({_SIGNATURE_COST} + count) AS saving"
        )

    size_bins = (
        estimate_costs(1, +1)
        .union(estimate_costs(subset_size, -1))
        .groupBy(F.expr("floor(4 * log2(size))"))
    )
    savings = size_bins.agg(
        F.expr("max(size) AS size"), F.expr("sum(saving) AS saving")
    )
    boundary = 0
    best_saving = 0.0
    cumulative_saving = 0.0
    for size, saving in sorted(savings.select("size", "saving").collect()):
        cumulative_saving += saving
        if cumulative_saving >= best_saving:
            boundary = size + 1
            best_saving = cumulative_saving
    return boundary


def _assign_buckets(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign sets to buckets so that every matching pair shares at least one bucket.

    A small set is also added to the inverted lists if it could match a set that does not enumerate
    subsets: a large set, or one whose minimum overlap is less than the subset size.
    """
    width = join.subset_size
    boundary = (
        choose_size_boundary(sets, width) if join.boundary is None else join.boundary
    )

    def is_small(size: str) -> Column:
        return F.expr(f"{size} < {boundary} AND {join.least_overlap(size)} >= {width}")

    matches_only_small = is_small(join.least_overlap("size")) & is_small(
        join.largest_partner("size")
    )
    subset_entries = _generate_signatures(sets.where(is_small("size")), width)
    return subset_entries.union(
        _generate_signatures(sets.where(~matches_only_small), 1)
    )


def _generate_signatures(sets: DataFrame, width: int) -> DataFrame:
    """Hash every combination of ``width`` shingles that could be the rarest in an overlap.

    ``reach`` is an upper bound on the size of that overlap.
    """
    signatures = sets.selectExpr(
        "node",
        "size",
        "spare",
        "size(shared) AS n_shared",
        f"slice(shared, 1, spare + {width}) AS rarest",
        f"{width}L AS signature",
        "-1 AS place",
    )
    for n_chosen in range(width):
        signatures = signatures.withColumn(
            "place", F.expr(f"explode(sequence(place + 1, spare + {n_chosen}))")
        )
        signatures = signatures.withColumn(
            "signature", F.expr("xxhash64(signature, rarest[place])")
        )
    return signatures.selectExpr(
        "signature",
        "node",
        "size",
        "size - n_shared AS n_private",
        f"n_shared - place + {width - 1} AS reach",
    )


def _pair_with_pivots(entries: DataFrame) -> DataFrame:
    """Pair each set with the two pivots of each of its buckets.

    The pivots are the member with the fewest unique shingles and a member chosen by hash.
    """
    pivots = entries.groupBy("signature").agg(
        F.expr("min(struct(n_private, node)).node AS central"),
        F.expr("min_by(node, xxhash64(node)) AS typical"),
        F.expr("count(*) AS n"),
    )
    with_pivots = attach(entries, pivots.where("n > 1"), "signature")
    return _deduplicate_pairs(
        with_pivots.selectExpr("node", "explode(array(central, typical)) AS other")
    )


def _pair_across_components(entries: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return pairs that share a bucket, are in different components and could meet the threshold.

    Members of a bucket's largest component are never joined with each other, and the remaining
    comparisons in a skewed bucket are split into tiles.
    """
    component_stats = entries.groupBy("signature", "component").agg(
        F.expr("count(*) AS n"), F.expr("min(size) AS smallest")
    )
    bucket_stats = component_stats.groupBy("signature").agg(
        F.expr("max(struct(n, component)).component AS main"),
        F.expr("sum(n) - max(n) AS n_left"),
        F.expr("sum(n) AS n_right"),
        F.expr("min(smallest) AS smallest"),
    )
    candidate_entries = attach(entries, bucket_stats.where("n_left > 0"), "signature")
    candidate_entries = store(
        candidate_entries.where(join.reached("reach", "size", "smallest"))
    )

    tile_size = Sizing.of(entries.sparkSession).lane_rows
    left, right = tiled(
        candidate_entries.where("component != main"),
        candidate_entries,
        "node",
        tile_size,
    )
    tile_keys = ["signature", "tile_row", "tile_column"]
    right_entries = right.select(
        *tile_keys, F.struct("node", "component", "size", "reach").alias("other")
    )
    candidate_pairs = (
        left.join(right_entries, tile_keys)
        .where("other.component = main OR other.component < component")
        .where(join.reached("least(reach, other.reach)", "size", "other.size"))
    )
    return _deduplicate_pairs(candidate_pairs.selectExpr("node", "other.node AS other"))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr("least(node, other) AS a", "greatest(node, other) AS b")
    return ordered.where("a != b").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    for side in "ab":
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
        )
        pairs = pairs.join(side_sets, side)
    return (
        pairs.withColumn("overlap", F.expr("size(array_intersect(shared_a, shared_b))"))
        .where(join.reached("overlap", "size_a", "size_b"))
        .selectExpr("a", "b", "overlap / (size_a + size_b - overlap) AS jaccard")
    )
