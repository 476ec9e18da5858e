"""Language identification with interpolated Kneser-Ney character n-gram models.

A text is assigned the language whose model gives the lowest per-character cross-entropy. It is
rejected if that cross-entropy exceeds a threshold calibrated on held-out documents.

Letters and combining marks are lowercased, and runs of other characters collapse to one space. Row
ids are ignored and duplicate rows count every time. Only ``text`` and, in training, ``lang`` are
read. Texts are never truncated, and an empty training table yields no language models. Ties
between languages are broken by name, in ascending order.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    RaggedArray,
    look_up,
    mix64,
    lengths_to_offsets,
    is_run_start,
)
from earshot.llm.frames import store, apply_text_udf, sanitize_text
from earshot.llm.words import SLICE_BYTES, concat_texts, hash_ngrams, iter_text_slices
from earshot.operators.skew import attach
from earshot.runtime import scratch_scope

UNDETERMINED = "und"

_SPACE = ord(" ")
_CALIBRATION_FRACTION = 0.1
_MERGE_ROWS = 400_000
_MAX_LANGUAGES = 10_000

# Text length, in characters, at which cross-entropy has twice the variance of very long texts.
_SHORT_TEXT_LENGTH = 64

# Minimum rejection tolerance in bits, in case the calibration texts are nearly identical.
_MIN_TOLERANCE = 1.0

# Target size of the text batches that look up n-grams by join when the models stay distributed.
_BATCH_BYTES = 8 << 20

_NGRAM_VALUE_COLUMNS = ("discounted", "backoff")
_PREDICTION_SCHEMA = "struct<lang string, score double, cross_entropy double, excess double, rejected boolean>"


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model for one language, indexed by sorted n-gram hashes.

    Each n-gram has a ``discounted`` probability and a ``backoff`` weight, which is the probability
    mass passed to shorter contexts when the n-gram is used as a context.
    """

    grams: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray

    @classmethod
    def of(cls, ngram_table: pa.Table, order: int) -> CharacterModel:
        """Build a model from a table with ``gram``, ``discounted`` and ``backoff`` columns."""
        padded = "".join(
            gram.rjust(order, "\0") for gram in ngram_table["gram"].to_pylist()
        )
        keys = _hash_ngrams(_to_code_points(padded).reshape(-1, order))
        sort_idx = np.argsort(keys)
        return cls(
            keys[sort_idx],
            *(ngram_table[name].to_numpy()[sort_idx] for name in _NGRAM_VALUE_COLUMNS),
        )


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models with baseline cross-entropies (``usual``) and a rejection ``tolerance``.

    If the models are too large to send to every task, the values of ``models`` are None and the
    n-grams are stored in ``table``.
    """

    order: int
    models: dict[str, CharacterModel | None]
    usual: dict[str, float]
    tolerance: float = math.inf
    table: DataFrame | None = None

    def with_guesses(self, df: DataFrame, output_col: str = "guess") -> DataFrame:
        """Add a column with the `identify` prediction for each ``text``, for models of any size."""
        if self.table is None:
            return df.withColumn(output_col, self.identify("text"))
        digest = F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")
        texts = store(
            df.select(digest, sanitize_text().alias("text")).dropDuplicates(["digest"])
        )
        wrapped = df.select(F.struct("*").alias("row"), digest)
        output_row = F.col("row").withField(output_col, F.col("guess")).alias("row")
        return (
            wrapped.join(self._by_join(texts), "digest")
            .select(output_row)
            .select("row.*")
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the predicted ``lang`` and a ``rejected`` flag for each text.

        ``cross_entropy`` is in bits per character. ``excess`` is its difference from the language's
        baseline, scaled down for short texts. ``score``, from 0 to 1, is the language's normalized
        likelihood, tempered by text length. If the text has no letters or no language was trained,
        the result is ``und`` with a score of 0 and is rejected.
        """
        if self.table is not None:
            raise ValueError(
                "These models are too large for a column; use with_guesses."
            )
        return apply_text_udf(self._identify, _PREDICTION_SCHEMA, text)

    def probabilities(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each n-gram's last character given its prefix."""
        lengths = range(1, self.order + 1)
        hashes = [_hash_ngrams(grams[:, -n:end]) for n in lengths for end in (None, -1)]
        keys, inverse = np.unique(hashes, return_inverse=True)
        for model in self.models.values():
            discounted = look_up(model.grams, model.discounted, keys, 0)
            backoff = look_up(model.grams, model.backoff, keys, 1)
            probability = 1 / (sys.maxunicode + 1)
            for gram_idx, context_idx in inverse.reshape(self.order, 2, len(grams)):
                probability = discounted[gram_idx] + backoff[context_idx] * probability
            yield probability

    def _by_join(self, texts: DataFrame) -> DataFrame:
        """Predict the language per ``digest``, joining each batch to only the n-grams it needs."""
        (n_bytes,) = texts.selectExpr(
            "coalesce(sum(octet_length(text) + 64), 1)"
        ).first()
        batch_id = F.pmod(
            F.xxhash64("digest"), F.lit(math.ceil(n_bytes / _BATCH_BYTES))
        )
        batches = texts.withColumn("batch", batch_id)
        template = replace(self, table=None)

        def extract_ngrams(batch: pa.Table) -> pa.Table:
            grams = _get_required_ngrams(batch["text"].combine_chunks(), template.order)
            return pa.table(
                {"batch": pa.repeat(batch["batch"][0], len(grams)), "gram": grams}
            )

        def predict_batch(batch: pa.Table, ngram_table: pa.Table) -> pa.Table:
            models = replace(
                template,
                models=_build_character_models(
                    ngram_table, template.models, template.order
                ),
            )
            text = batch["text"].combine_chunks()
            predictions = [
                models._identify(text[rows]) for rows in iter_text_slices(text)
            ]
            return pa.table(
                {"digest": batch["digest"], "guess": pa.concat_arrays(predictions)}
            )

        required = store(
            batches.groupBy("batch").applyInArrow(
                extract_ngrams, "batch long, gram string"
            )
        )
        cogrouped = batches.groupBy("batch").cogroup(
            required.join(self.table, "gram").groupBy("batch")
        )
        return store(
            cogrouped.applyInArrow(
                predict_batch, f"digest binary, guess {_PREDICTION_SCHEMA}"
            )
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        characters, is_scorable = _encode_texts(texts, self.order)
        lengths = np.maximum(1, characters.lengths - self.order + 1)
        bits = np.zeros((max(1, len(self.models)), len(texts)))
        for grams, occurrences in _iter_distinct_ngrams(characters, self.order):
            for total, probability in zip(bits, self.probabilities(grams)):
                total -= occurrences.holding(
                    np.log2(probability)[occurrences.values]
                ).sums()

        names = list(self.models) or [UNDETERMINED]
        is_scorable &= bool(self.models)
        best = bits.argmin(axis=0)
        entropy = bits.min(axis=0) / lengths
        score = 1 / np.exp2((bits.min(axis=0) - bits) / np.sqrt(lengths)).sum(axis=0)
        baselines = np.array([self.usual.get(name, 0.0) for name in names])
        excess = (entropy - baselines[best]) / np.sqrt(1 + _SHORT_TEXT_LENGTH / lengths)
        fields = {
            "lang": pa.array([*names, UNDETERMINED]).take(
                np.where(is_scorable, best, len(names))
            ),
            "score": np.where(is_scorable, score, 0),
            "cross_entropy": pa.array(entropy, mask=~is_scorable),
            "excess": pa.array(excess, mask=~is_scorable),
            "rejected": ~is_scorable | (excess > self.tolerance),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_models(
    labelled: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 1_000_000,
) -> LanguageModels:
    """Fit language models on the full ``text`` of every row with a non-null ``lang``.

    Counts, continuation counts and discounts are estimated from all those texts, with no pruning.
    Models with up to ``max_ngrams`` n-grams in total are collected and sent to every task. Larger
    ones stay in a DataFrame and are looked up by a join, with identical results.

    For calibration, a second set of models is fitted with 10% of the texts held out. The tolerance
    is set to reject ``false_rejection_rate`` of the distinct held-out texts. Each text uses the
    higher of its two cross-entropies, since a heavily duplicated held-out text skews the final
    models.
    """
    rows = labelled.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    rows = rows.withColumn(
        "calibrates", F.abs(F.xxhash64("text") / 2.0**63) < _CALIBRATION_FRACTION
    )
    schema = "lang string, calibrates boolean, gram string, count long"
    counts = rows.mapInArrow(partial(_count_ngrams, order=order), schema)
    counts = store(
        counts.groupBy("lang", "calibrates", "gram").agg(F.sum("count").alias("n"))
    )
    final_models = _fit_kneser_ney(counts, order, max_ngrams)
    with scratch_scope(labelled.sparkSession):
        trial_models = _fit_kneser_ney(
            counts.where("NOT calibrates"), order, max_ngrams
        )
        held_out = rows.where(
            F.col("calibrates") & F.col("lang").isin(list(trial_models.models))
        )
        scored = final_models.with_guesses(
            trial_models.with_guesses(held_out, "trial"), "final"
        )
        scored = scored.select(F.xxhash64("text").alias("digest"), "trial", "final")
        max_entropy_expr = (
            "IF(final.cross_entropy > trial.cross_entropy, final, trial) AS guess"
        )
        predictions = store(
            store(scored).dropDuplicates(["digest"]).selectExpr(max_entropy_expr)
        )
        return _calibrate_thresholds(
            final_models, predictions.select("guess.*").dropna(), false_rejection_rate
        )


def drop_rejected(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Keep only the documents in one of the trained languages, preserving all columns.

    If no language was trained, all documents are returned.
    """
    if not models.models:
        return documents
    predicted = models.with_guesses(
        documents.select(F.struct("*").alias("document"), "text")
    )
    return predicted.where("NOT guess.rejected").select("document.*")


def _calibrate_thresholds(
    models: LanguageModels, predictions: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Calibrate the baselines and tolerance from predictions made with baselines of 0."""
    medians = predictions.rollup("lang").agg(F.percentile_approx("cross_entropy", 0.5))
    medians = dict(medians.collect())
    if medians.get(None) is None:
        return models
    baselines = {name: medians.get(name, medians[None]) for name in models.models}
    baseline = F.create_map(
        *(F.lit(part) for item in baselines.items() for part in item)
    )[F.col("lang")]
    excess = F.col("excess") * (1 - F.try_divide(baseline, "cross_entropy"))
    (tolerance,) = predictions.agg(
        F.percentile_approx(excess, 1 - false_rejection_rate, 100_000)
    ).first()
    return replace(
        models, usual=baselines, tolerance=max(tolerance or 0, _MIN_TOLERANCE)
    )


def _fit_kneser_ney(counts: DataFrame, order: int, max_ngrams: int) -> LanguageModels:
    """Fit a Kneser-Ney model per language from the counts ``n`` of its highest-order n-grams."""
    names = sorted(
        name for (name,) in counts.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(names) > _MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages.")
    suffixes = (
        counts.withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order))))
        .groupBy("lang", F.expr("right(gram, length) AS gram"))
        .agg(F.sum("n").alias("n"))
    )
    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    continuations = (
        suffixes.where("length(gram) > 1")
        .groupBy("lang", F.expr("substring(gram, 2) AS gram"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("count"))
    )
    highest_order = suffixes.where(F.length("gram") == order).withColumn(
        "count", F.col("n")
    )
    ngrams = store(
        highest_order.union(continuations).selectExpr(
            "*", "length(gram) AS length", "left(gram, length(gram) - 1) AS context"
        )
    )

    discounts = ngrams.groupBy("lang", "length").agg(
        F.expr(
            "(count_if(count = 1) + 1) / (sum(IF(count <= 2, count, 0)) + 2) AS discount"
        )
    )
    totals = ngrams.groupBy("lang", "context").agg(F.sum("count").alias("total"))
    joined = attach(
        attach(ngrams, discounts, ["lang", "length"]), totals, ["lang", "context"]
    )
    unpivot_expr = (
        "stack(2, gram, share, 0D, context, 0D, share) AS (gram, own, handed_on)"
    )
    table = store(
        joined.withColumn("share", F.expr("(count - discount) / total"))
        .selectExpr("lang", unpivot_expr)
        .groupBy("lang", "gram")
        .agg(F.expr("sum(own) AS discounted"), F.expr("1 - sum(handed_on) AS backoff"))
    )
    if table.count() > max_ngrams:
        return LanguageModels(order, dict.fromkeys(names), usual={}, table=table)
    return LanguageModels(
        order, _build_character_models(table.toArrow(), names, order), usual={}
    )


def _build_character_models(
    ngram_table: pa.Table, names: Iterable[str], order: int
) -> dict[str, CharacterModel]:
    lang = pc.field("lang")
    return {
        name: CharacterModel.of(ngram_table.filter(lang == name), order)
        for name in names
    }


def _get_required_ngrams(texts: pa.Array, order: int) -> pa.Array:
    """Return the distinct n-grams and contexts needed to score the texts."""
    chunks = [pa.array([""])]
    for rows in iter_text_slices(texts):
        for grams, _ in _iter_distinct_ngrams(
            _encode_texts(texts[rows], order)[0], order
        ):
            gram_strings = pa.array(grams.view(f"<U{order}").ravel(), pa.string())
            for stop in order - 1, order:
                chunks += (
                    pc.utf8_slice_codeunits(gram_strings, start, stop)
                    for start in range(stop)
                )
            chunks = [pa.chunked_array(chunks).unique()]
    return chunks[0]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts, pre-aggregated in a bounded buffer."""
    keys = ["lang", "calibrates", "gram"]

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            sums.select([*keys, "n_sum"]).rename_columns([*keys, "count"]).to_batches()
        )

    buffer = []
    for lang, is_held_out, texts in _group_by_language(batches):
        for grams, occurrences in _iter_distinct_ngrams(
            _encode_texts(texts, order)[0], order
        ):
            labels = pa.repeat(lang, len(grams)), pa.repeat(is_held_out, len(grams))
            gram_strings = pa.array(grams.view(f"<U{order}").ravel(), pa.string())
            buffer.append(
                pa.table(
                    [*labels, gram_strings, np.bincount(occurrences.values)],
                    [*keys, "n"],
                )
            )
            if sum(map(len, buffer)) >= _MERGE_ROWS:
                yield from sum_counts(buffer)
                buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bool, pa.Array]]:
    for batch in batches:
        group_ids = 2 * batch["lang"].dictionary_encode().indices.to_numpy()
        group_ids += batch["calibrates"].to_numpy(zero_copy_only=False)
        for group_id in np.unique(group_ids):
            group = batch.filter(group_ids == group_id)
            for rows in iter_text_slices(group["text"]):
                yield group["lang"][0].as_py(), group["calibrates"][0].as_py(), group[
                    "text"
                ][rows]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _encode_texts(texts: pa.Array, order: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's normalized code points, left-padded with spaces, and a has-letter mask."""
    codes = _to_code_points(concat_texts(texts, b" ")[0].decode())
    char_map = np.zeros(int(codes.max()) + 1, dtype="<u4")
    char_map[codes] = _SPACE
    is_letter = np.zeros(len(char_map), dtype=bool)
    for code in np.flatnonzero(char_map).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"

    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    has_letter = np.logical_or.reduceat(is_letter[codes], offsets[:-1])
    codes = char_map[codes]
    in_word = codes != _SPACE
    words = RaggedArray(codes, offsets).where(in_word | np.roll(in_word, 1))
    padded = np.insert(words.values, np.repeat(words.offsets[:-1], order - 1), _SPACE)
    return (
        RaggedArray(padded, lengths_to_offsets(words.lengths + order - 1)),
        has_letter,
    )


def _iter_distinct_ngrams(
    characters: RaggedArray, order: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield, per chunk, a matrix of distinct n-grams and each text's n-grams as row indices."""
    for start in range(0, len(characters.values), SLICE_BYTES):
        values = characters.values[start : start + SLICE_BYTES + order - 1]
        chunk = RaggedArray(values, np.clip(characters.offsets - start, 0, len(values)))
        hashes = hash_ngrams(chunk, order)
        # Ids are assigned in order of appearance, so each new maximum marks a first occurrence.
        gram_ids = (
            pa.array(hashes.values)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )
        first_idx = np.flatnonzero(is_run_start(np.maximum.accumulate(gram_ids)))
        text_idx = np.searchsorted(hashes.offsets, first_idx, side="right") - 1
        first_idx += (chunk.offsets - hashes.offsets)[text_idx]
        yield values[first_idx[:, None] + np.arange(order)], hashes.holding(gram_ids)


def _hash_ngrams(characters: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zero padding does not affect the hash."""
    hashes = np.zeros(len(characters), dtype=np.uint64)
    for column in characters.T:
        hashes = mix64(hashes + column)
    return hashes
