"""Group rare spellings under common words at edit distance one.

Similar words are found with the pivotal prefix filter (Deng, Li and Feng, "A Pivotal Prefix Based
Filtering Algorithm for String Similarity Search", 2014). A word's *prefix* is its three rarest
bigrams, and its *pivots* are the rarest two of those that do not overlap. A single edit leaves at
least one pivot intact. So for two words one edit apart, the one whose prefix ends on the rarer
bigram has a pivot in the other's prefix, shifted by at most one position. Candidate pairs come from
an inverted index on these bigrams and are then verified.

Null and empty texts contain no words, and empty input gives empty output. Texts and words may have
any length. Every row is counted, including rows with null or duplicate ids. Other columns are not
read.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import RaggedArray
from earshot.llm.frames import broadcast_if_small, store, stores_result, sanitize_text
from earshot.llm.words import to_code_points
from earshot.operators.skew import attach

_LETTER = r"[A-Za-zÀ-ÿ]"
_WORD_PATTERN = re.compile(f"{_LETTER}+")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)

_GRAM_LENGTH = 2
_N_PIVOTS = 2
_PREFIX_LENGTH = 3

# Bigrams are keyed by the low bytes of their code points, so the count array has a fixed size.
_N_BIGRAMS = 1 << 16

# Posting lists up to this size are not split. Longer ones gain a zone per eightfold size increase.
_SHORT_LIST_SIZE = 32
_GROWTH_PER_ZONE = 8

_INDEX_ENTRY_SCHEMA = (
    "word string, length int, last int, gram int, position int, is_pivot boolean"
)


@dataclass(frozen=True)
class VariantRule:
    """Thresholds for detecting spelling variants.

    Words must have at least ``min_length`` code points and ``min_count`` occurrences. A word is a
    variant of a word one edit away that occurs at least ``dominance`` times as often.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self):
        if self.min_length < _GRAM_LENGTH * _N_PIVOTS or self.dominance < 2:
            raise ValueError(
                "Words need four code points or more, and dominance two or more."
            )


def extract_word_occurrences(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing A-Z."""
    tokens = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{_LETTER}{{{min_length},}}"), 0
    )
    token = F.col("run")
    lowercased = F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id",
        F.when(token.rlike("[A-Z]"), lowercased).otherwise(token).alias("word"),
    )


@stores_result
def spelling_variants(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Map each distinct ``word`` that meets the rule's thresholds to its canonical spelling.

    ``n`` is the word's count and ``n_near`` is its number of neighbors at edit distance one.
    ``form`` is the most frequent neighbor, with ties broken by code-point order, and ``form_n`` is
    that neighbor's count. Both are null unless the neighbor meets the dominance threshold.
    Following ``form`` transitively gives the ``root``, which identifies the group. Null words are
    dropped.
    """
    words = store(
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(f"n >= {rule.min_count} AND length(word) >= {rule.min_length}")
    )
    edges = near_words(words).selectExpr("stack(2, a, b, b, a) AS (word, near)")
    neighbors = (
        edges.join(words.toDF("near", "near_n"), "near")
        .groupBy("word")
        .agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-near_n, near, near_n)) AS best"),
        )
    )
    is_dominant = f"best.near_n >= {rule.dominance} * n"
    word_forms = store(
        words.join(neighbors, "word", "left").selectExpr(
            "word",
            f"IF({is_dominant}, best.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({is_dominant}, best.near_n, NULL) AS form_n",
        )
    )
    return word_forms.join(_resolve_roots(word_forms, rule), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


@stores_result
def unify_spelling(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each word in the documents' ``text`` with its ``root`` from ``variants``.

    All-caps and initial-capital casing carries over to the root, for A-Z only. Texts without
    variants (including null and empty texts), other columns and duplicate rows are preserved. Each
    text is joined with only the roots it needs, so ``variants`` can be arbitrarily large.
    """
    replacements = store(variants.where("word != root").select("word", "root"))
    (min_length,) = replacements.selectExpr("coalesce(min(length(word)), 1)").first()
    replacements = broadcast_if_small(
        replacements, F.expr("64 + octet_length(word || root)")
    )
    digest = F.unhex(F.sha2(sanitize_text(), 256))
    occurrences = extract_word_occurrences(
        documents.select(digest.alias("doc_id"), "text"), min_length
    )
    roots_by_text = store(
        occurrences.join(replacements, "word")
        .groupBy(F.col("doc_id").alias("digest"))
        .agg(F.expr("map_from_entries(collect_set(struct(word, root))) AS roots"))
    )
    roots_by_text = broadcast_if_small(
        roots_by_text, F.expr("96 + 32 * size(roots) + 2 * len(string(roots))")
    )

    @F.arrow_udf("string")
    def rewrite(texts: pa.Array, roots: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_variants, texts.to_pylist(), roots.to_pylist()), pa.string()
        )

    rewritten = rewrite(
        F.when(roots_by_text["roots"].isNotNull(), sanitize_text()),
        roots_by_text["roots"],
    )
    joined = documents.join(roots_by_text, digest == roots_by_text["digest"], "left")
    normalized = joined.withColumn("text", F.coalesce(rewritten, "text"))
    return normalized.drop(roots_by_text["digest"], roots_by_text["roots"])


def _replace_variants(
    text: str | None, pairs: list[tuple[str, str]] | None
) -> str | None:
    roots = dict(pairs or ())

    def replace_word(match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(word.translate(_TO_LOWER))) is None:
            return word
        n_uppercase = len(root) if word.isupper() else int(word[0].isupper())
        return root[:n_uppercase].translate(_TO_UPPER) + root[n_uppercase:]

    return text and _WORD_PATTERN.sub(replace_word, text)


@stores_result
def near_words(words: DataFrame) -> DataFrame:
    """Return the pairs ``a < b`` that differ by one inserted, deleted or substituted code point.

    Each ``word`` must be unique and have at least four code points.
    """
    is_one_edit_apart = F.levenshtein("a", "b", threshold=1) == 1
    return find_candidate_pairs(words).where(is_one_edit_apart).distinct()


def find_candidate_pairs(words: DataFrame) -> DataFrame:
    """Return the pairs ``a < b`` in which a pivot of one word matches the other's prefix.

    The result may contain duplicates.
    """
    words = words.select("word")
    build_entries = partial(_build_prefix_entries, weights=_count_bigrams(words))
    postings = _assign_posting_lists(
        store(words.mapInArrow(build_entries, _INDEX_ENTRY_SCHEMA))
    )
    join_condition = """
        x.list = y.list AND NOT (x.is_longer AND y.is_longer)
        AND x.position - y.position IN (0, int(x.is_longer) - int(y.is_longer))
        AND IF(x.last <= y.last, x.is_pivot, y.is_pivot) AND x.word < y.word
    """
    candidates = postings.alias("x").join(
        postings.alias("y").hint("merge"), F.expr(join_condition)
    )
    return candidates.selectExpr("x.word AS a", "y.word AS b")


def _assign_posting_lists(entries: DataFrame) -> DataFrame:
    """Assign each entry to its bigram's posting ``list``, for its word length and for one less.

    Long lists are split without losing any matches. Their words are divided into zones, and words
    one edit apart are identical outside the zone that contains the edit. Each word therefore goes
    to one sublist per zone, keyed by the text outside that zone.
    """
    postings = entries.selectExpr("*", "explode(array(length, length - 1)) AS shorter")
    target_zones_expr = f"1 + ceil(log({_GROWTH_PER_ZONE}, count / {_SHORT_LIST_SIZE}))"
    long_lists = store(
        postings.groupBy("gram", "shorter")
        .count()
        .where(f"count > {_SHORT_LIST_SIZE}")
        .selectExpr(
            "gram", "shorter", f"least(shorter, {target_zones_expr}) AS n_zones"
        )
    )
    before_zone = "left(word, int(zone * shorter DIV n_zones))"
    after_zone = "right(word, int(shorter - (zone + 1) * shorter DIV n_zones))"
    return (
        postings.join(broadcast_if_small(long_lists), ["gram", "shorter"], "left")
        .fillna(1, "n_zones")
        .selectExpr("*", "explode(sequence(0, n_zones - 1)) AS zone")
        .selectExpr(
            f"xxhash64(gram, shorter, zone, {before_zone}, {after_zone}) AS list",
            "length > shorter AS is_longer",
            *("word", "last", "position", "is_pivot"),
        )
    )


def _extract_bigrams(words: pa.Array) -> RaggedArray:
    code_points = to_code_points(words)
    low_bytes = code_points.values.astype(np.int32) & 0xFF
    return code_points.holding(np.roll(low_bytes, 1) << 8 | low_bytes).where(
        code_points.positions().values > 0
    )


def _count_bigrams(words: DataFrame) -> np.ndarray:
    """Count each bigram across the distinct words, as an estimate of its posting list's cost."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = np.unique(
                _extract_bigrams(batch["word"]).values, return_counts=True
            )
            yield pa.record_batch({"gram": grams, "n": counts})

    totals = (
        words.mapInArrow(count_partition, "gram int, n long")
        .groupBy("gram")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=_N_BIGRAMS
    )


def _build_prefix_entries(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a row per bigram in each word's prefix. Bigrams are encoded by rank, rarest first."""
    ranks = np.argsort(np.argsort(weights, kind="stable")).astype(np.int32)
    weights = np.sort(weights)
    for batch in batches:
        grams = _extract_bigrams(batch["word"])
        word_indices = grams.owners
        gram_indices = grams.positions().values
        order = np.lexsort((ranks[grams.values], word_indices))
        gram = ranks[grams.values[order]]
        position = gram_indices[order]

        prefix = grams.offsets[:-1, None] + np.arange(_PREFIX_LENGTH)
        pivot_indices = select_min_weight_disjoint(
            position[prefix], weights[gram[prefix]], _N_PIVOTS
        )
        is_pivot = np.zeros(len(gram), dtype=bool)
        is_pivot[np.take_along_axis(prefix, pivot_indices, axis=1)] = True

        # An edit can add copies of the prefix's last bigram before the one that matches a pivot.
        last_gram = gram[prefix[:, -1]][word_indices]
        selected = np.flatnonzero(
            (gram <= last_gram) & (gram_indices < 2 * _PREFIX_LENGTH + _GRAM_LENGTH - 1)
        )
        columns = {
            "length": (grams.lengths + 1).astype(np.int32)[word_indices],
            "last": last_gram,
            "gram": gram,
            "position": position,
            "is_pivot": is_pivot,
        }
        filtered_columns = {name: values[selected] for name, values in columns.items()}
        yield pa.record_batch(
            {"word": batch["word"].take(word_indices[selected]), **filtered_columns}
        )


def select_min_weight_disjoint(
    positions: np.ndarray, weights: np.ndarray, n: int
) -> np.ndarray:
    """Return each row's column indices of the ``n`` disjoint bigrams with minimum total weight.

    Uses dynamic programming: the best selection ending at a bigram extends the best selection that
    ends before that bigram starts.
    """
    precedes = positions[:, None, :] + _GRAM_LENGTH <= positions[:, :, None]
    totals, backpointers = weights, []
    for _ in range(n - 1):
        costs = np.where(precedes, totals[:, None, :], np.inf)
        backpointers.append(costs.argmin(axis=2))
        totals = weights + costs.min(axis=2)
    selected = [totals.argmin(axis=1, keepdims=True)]
    for pointers in reversed(backpointers):
        selected.append(np.take_along_axis(pointers, selected[-1], axis=1))
    return np.hstack(selected)


def _resolve_roots(word_forms: DataFrame, rule: VariantRule) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Each link multiplies the count by at least ``rule.dominance``, so the maximum count bounds the
    chain length.
    """
    roots = word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    (max_count,) = word_forms.agg(F.max("form_n")).first()
    n_steps = 1
    while rule.dominance ** (n_steps + 1) <= (max_count or 0):
        joined = attach(roots, roots.toDF("root", "further"), "root", "left")
        roots = store(joined.selectExpr("word", "coalesce(further, root) AS root"))
        n_steps *= 2
    return roots
