"""Detect benchmark items in training documents, including reworded or edited copies.

An item's seeds are its n-grams plus skip-grams that omit one word, so that some seeds survive
evenly spread edits. Where a document contains a rare seed close to another seed, that passage is
aligned with the item using Smith-Waterman, which tolerates substituted, inserted and deleted words.

Words are lowercased runs of letters and digits, so punctuation and layout are ignored. Null and
empty texts match nothing, and neither do items shorter than a seed. Texts are never truncated. An
empty benchmark marks no document as contaminated, and an empty corpus yields no rows. Identical
texts are aligned once. Ids and other columns are only passed through: a row with a null or
duplicate id is treated like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.alignment import MATCH, smith_waterman
from earshot.llm.arrays import RaggedArray
from earshot.llm.frames import (
    broadcast_if_small,
    map_rows,
    map_text_batches,
    store,
    stores_result,
)
from earshot.llm.words import Words, hash_skipgrams
from earshot.operators.skew import attach

_MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_SEED = 1 << 12
_ALIGNMENT_SCHEMA = (
    "digest binary, item binary, item_words int, start int, end int, score int"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for generating candidates and for deciding what counts as a copy of an item.

    An alignment scores 2 for a matching word and -1 for any other. It counts as a copy if it scores
    at least as much as a verbatim match of ``min_share`` of the item. That length is at least
    ``min_words``, or the whole item if it is shorter, and is capped at ``enough_words``.

    An n-gram of ``seed_words`` words is rare if it occurs in at most ``rare_share`` of the
    documents, or in at most ``few`` documents. A passage is aligned if it has ``min_seeds`` seeds,
    at least one of them rare. Without a rare seed, it needs as many seeds as a verbatim match of
    ``min_words`` would contain, so that an item is still found when it has leaked into very many
    documents.

    An n-gram shared by more than ``few`` items, as in a prompt template, is used as a seed only for
    the shortest of those items and for items that have no more distinctive n-grams.
    """

    seed_words: int = 3
    rare_share: float = 0.001
    few: int = 16
    min_seeds: int = 2
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``matches``, best first.

    A match has an ``item_id``, the ``score`` of the best alignment, that score normalized to a
    ``similarity`` from 0 to 1, and the word range it covers, from ``start`` to ``end`` (exclusive).
    Items with identical words are reported under their smallest id. Ties between alignments go to
    the earliest one.
    """
    matches = _find_matches_by_text(documents, benchmark, search)
    matches = broadcast_if_small(matches, 128 + 64 * F.size("matches"))
    return (
        documents.select("doc_id", _sha256_digest(F.col("text")).alias("digest"))
        .join(matches, "digest", "left")
        .selectExpr(
            "doc_id",
            "matches IS NOT NULL AS contaminated",
            "coalesce(matches, array()) AS matches",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the documents that contain no copy of a benchmark item, with all their columns."""
    contaminated = broadcast_if_small(
        _find_matches_by_text(documents, benchmark, search).select("digest"), 96
    )
    return documents.join(
        contaminated,
        _sha256_digest(documents["text"]) == contaminated["digest"],
        "left_anti",
    )


def _sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@stores_result
def _find_matches_by_text(
    documents: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    items = store(_prepare_benchmark_items(benchmark, search))
    seeds = store(_select_seeds(items, documents, search))
    candidates = store(_find_candidate_texts(documents, seeds, search))
    passages = (
        _build_candidate_windows(candidates, seeds, search)
        .join(candidates.select("digest", "words"), "digest")
        .selectExpr(
            "digest",
            "item",
            "first",
            "substr(words, 4 * first + 1, 4 * size) AS passage",
        )
    )
    words_by_item = broadcast_if_small(
        items.select("item", "words"), 128 + F.length("words")
    )
    pairs = passages.join(words_by_item, "item").select(
        "digest", "item", "words", "passage", "first"
    )
    best_alignment = F.max_by(
        F.struct("start", "end", "score"), F.struct("score", -F.col("start"))
    )
    aligned = (
        map_rows(pairs, _align_window, _ALIGNMENT_SCHEMA)
        .groupBy("digest", "item", "item_words")
        .agg(best_alignment.alias("best"))
        .select("*", "best.*")
    )

    lower_bound = F.least("item_words", F.lit(search.min_words))
    required_words = F.least(
        F.greatest(search.min_share * F.col("item_words"), lower_bound),
        F.lit(search.enough_words),
    )
    match_expr = f"struct(score / ({MATCH} * item_words) AS similarity, item_id, score, start, end)"
    return (
        aligned.where(F.col("score") >= MATCH * required_words)
        .join(broadcast_if_small(items.select("item", "item_id"), 128), "item")
        .groupBy("digest")
        .agg(F.expr(f"sort_array(collect_list({match_expr}), false) AS matches"))
    )


@dataclass(frozen=True)
class _SeedFilter:
    """A single-hash Bloom filter of seeds, at most 16 MB, with few false positives."""

    bits: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedFilter:
        target_bits = _FILTER_BITS_PER_SEED << seeds.count().bit_length()
        n_bits = min(_MAX_FILTER_BITS, target_bits)
        cells = (
            seeds.groupBy(F.expr(f"(seed & {n_bits - 1}) >> 6 AS cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, dtype="<i8")
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(bits.view(np.uint8))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (8 * len(self.bits) - 1)
        return (
            self.bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)
        ) & 1 > 0


def _extract_ngrams(
    words: RaggedArray, n: int, seed_filter: _SeedFilter | None = None
) -> tuple[RaggedArray, RaggedArray]:
    """Return the hashes and positions of each text's ``n``-grams.

    Includes both contiguous n-grams and skip-grams that omit the second-to-last word.
    """
    per_pattern = []
    for pattern in range(n), (*range(n - 1), n):
        ngrams = hash_skipgrams(words, pattern)
        indices = (
            np.flatnonzero(seed_filter.passes(ngrams.values))
            if seed_filter
            else np.arange(ngrams.offsets[-1])
        )
        text_indices = np.searchsorted(ngrams.offsets, indices, side="right") - 1
        per_pattern.append(
            (
                text_indices,
                ngrams.values[indices],
                (indices - ngrams.offsets[text_indices]).astype(np.int32),
            )
        )
    text_indices, hashes, positions = map(np.concatenate, zip(*per_pattern))
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(words) + 1))
    return RaggedArray(hashes[order], offsets), RaggedArray(positions[order], offsets)


def _prepare_benchmark_items(
    benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Deduplicate items by ``words``, returning each one's digest ``item``, n-grams and min id."""

    def tokenize_items(batch: pa.RecordBatch) -> dict:
        words = Words.alphanumeric(batch["text"]).hashes()
        seeds, positions = _extract_ngrams(words, search.seed_words)
        columns = {
            "words": words.to_binary(),
            "seeds": seeds.to_arrow(),
            "places": positions.to_arrow(),
        }
        return {"item_id": batch["item_id"], **columns}

    texts = benchmark.selectExpr("CAST(item_id AS long) AS item_id", "text")
    schema = "item_id long, words binary, seeds array<long>, places array<int>"
    return (
        map_text_batches(texts, tokenize_items, schema)
        .groupBy("words", "seeds", "places")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", _sha256_digest(F.col("words")))
    )


def _select_seeds(
    items: DataFrame, documents: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Select each item's seeds that occur in the documents, with an ``is_rare`` flag.

    ``n_places`` counts the item's positions that have a usable seed, whether or not it occurs.
    """
    all_seeds = items.selectExpr(
        "item",
        "int(length(words) / 4) n_words",
        "inline(arrays_zip(seeds, places)) (seed, place)",
    )
    seed_filter = _SeedFilter.of(all_seeds)

    def extract_candidate_seeds(batch: pa.RecordBatch) -> dict:
        words = Words.alphanumeric(batch["text"]).hashes()
        ngrams, _ = _extract_ngrams(words, search.seed_words, seed_filter)
        return {"seeds": ngrams.distinct().to_arrow()}

    doc_seeds = map_text_batches(
        documents.select("text"), extract_candidate_seeds, "seeds array<long>"
    )
    doc_frequencies = (
        doc_seeds.selectExpr("explode(seeds) AS seed").groupBy("seed").count()
    )
    seed_stats = all_seeds.groupBy("seed").agg(
        F.expr("count(DISTINCT item) AS n_items"),
        F.expr("min(struct(n_words, item)) AS shortest"),
    )
    item_window = Window.partitionBy("item")
    rare_threshold = max(search.few, search.rare_share * documents.count())
    return (
        attach(all_seeds, seed_stats, "seed")
        .withColumn(
            "turn", F.row_number().over(item_window.orderBy("n_items", "seed", "place"))
        )
        .where(
            f"n_items <= {search.few} OR item = shortest.item OR turn <= {search.min_seeds}"
        )
        .withColumn("number", F.dense_rank().over(item_window.orderBy("place")))
        .withColumn("n_places", F.max("number").over(item_window))
        .join(doc_frequencies, "seed")
        .selectExpr(
            "item",
            "seed",
            "n_words",
            "n_places",
            f"count <= {rare_threshold} AS is_rare",
        )
        .distinct()
    )


def _find_candidate_texts(
    documents: DataFrame, seeds: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Return the distinct texts that may have enough seeds, with their words and seed positions."""
    seed_filter, (min_positions,) = (
        _SeedFilter.of(seeds),
        seeds.agg(F.min("n_places")).first(),
    )
    min_hits = min(search.min_seeds, min_positions or 1)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = Words.alphanumeric(batch["text"]).hashes()
        hits, positions = _extract_ngrams(words, search.seed_words, seed_filter)
        rows = np.flatnonzero(hits.lengths >= min_hits)
        return {
            "digest": batch["digest"].take(rows),
            "words": words.take(rows).to_binary(),
            "seeds": hits.take(rows).to_arrow(),
            "positions": positions.take(rows).to_arrow(),
        }

    texts = documents.select(_sha256_digest(F.col("text")).alias("digest"), "text")
    schema = "digest binary, words binary, seeds array<long>, positions array<int>"
    return map_text_batches(texts, scan_batch, schema).dropDuplicates(["digest"])


def _build_candidate_windows(
    candidates: DataFrame, seeds: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Return a window, ``size`` words from ``first``, per cluster with enough seeds of an item."""
    # Beyond this distance, gap penalties would cancel out an alignment's entire score.
    max_distance = f"{MATCH + 1} * n_words"
    over_clause = "OVER (PARTITION BY digest, item ORDER BY position)"
    min_common_seeds = search.min_words - search.seed_words + 1
    return (
        candidates.selectExpr(
            "digest", "inline(arrays_zip(seeds, positions)) AS (seed, position)"
        )
        .join(broadcast_if_small(seeds, 128), "seed")
        .withColumn(
            "is_apart",
            F.expr(f"position - lag(position) {over_clause} > {max_distance}"),
        )
        .withColumn("cluster", F.expr(f"count_if(is_apart) {over_clause}"))
        .groupBy("digest", "item", "cluster", "n_words", "n_places")
        .agg(
            F.expr("count(DISTINCT position) AS n"),
            F.expr(
                f"IF(max(is_rare), {search.min_seeds}, {min_common_seeds}) AS n_needed"
            ),
            F.expr(f"greatest(0, min(position) - {max_distance}) AS first"),
            F.expr(f"max(position) + {max_distance} AS stop"),
        )
        .where("n >= least(n_needed, n_places)")
        .selectExpr("digest", "item", "first", "stop - first AS size")
    )


def _align_window(
    digest: bytes, item: bytes, words: bytes, passage: bytes, first: int
) -> Iterator[tuple]:
    item_words = np.frombuffer(words, "<u4")
    score, start, end = smith_waterman(item_words, np.frombuffer(passage, "<u4"))
    yield digest, item, len(item_words), first + start, first + end, score
