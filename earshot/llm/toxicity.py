"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and every pair of co-occurring terms adds the dot
product of their vectors (Rendle, "Factorization Machines", 2010). This lets the model learn
interactions, e.g. that an insult combined with a group mention is worse than the sum of the two.

A text's terms are its distinct words (lowercase alphanumeric runs) and their stems. A frequent
term, one that is repeated and makes up a large enough share of the text, adds an extra term.
Scores depend only on the text. A null or empty text has no terms and is scored by the bias alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import RaggedArray, mix64, is_run_start
from earshot.llm.frames import (
    broadcast_if_small,
    map_text_batches,
    store,
    apply_text_udf,
)
from earshot.llm.words import Words
from earshot.runtime import scratch_scope

_STEM_BYTES = (4, 6)
_FREQUENT_TERM_FRACTION = 0.003
_SALIENCE_WEIGHT = 3
_BATCH_SIZE = 32
_MIN_STEPS = 600
_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.2
_FACTOR_WEIGHT_DECAY = 0.02

# Prior estimate of the number of terms that are individually predictive of the label.
_N_INFORMATIVE_TERMS = 300


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``slots`` maps each hash bucket to its index in the other arrays, or -1.

    A term's feature value has two components. The first is its ``salience``, normalized by the
    text's total salience, so an informative word counts in long texts as it does in short ones. The
    second is ``1 / sqrt(n)`` for a text with ``n`` known terms, which lets every term contribute
    through interactions.
    """

    slots: np.ndarray
    salience: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the text as a whole is toxic."""
        return apply_text_udf(self._score, "double", text)

    def features(self, terms: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the feature indices (slots) and values of each text's known terms."""
        slots = terms.holding(self.slots[terms.values])
        slots = slots.where(slots.values >= 0)
        base_values = np.repeat(
            1 / np.sqrt(np.maximum(1, slots.lengths)), slots.lengths
        )
        salience = slots.holding(self.salience[slots.values])
        salience_norms = np.repeat(
            np.sqrt(np.maximum(1, salience.sums())), slots.lengths
        )
        return slots, _SALIENCE_WEIGHT * salience.values / salience_norms + base_values

    def logits(
        self, slots: RaggedArray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and latent vector sum. Pairwise terms take linear time."""
        logits = self.bias + slots.holding(self.weights[slots.values] * values).sums()
        factor_sums = np.zeros((len(self.factors), len(slots)))
        for factor, factor_sum in zip(self.factors, factor_sums):
            contributions = factor[slots.values] * values
            factor_sum += slots.holding(contributions).sums()
            logits += (factor_sum**2 - slots.holding(contributions**2).sums()) / 2
        return logits, factor_sums

    def _score(self, texts: pa.Array) -> pa.Array:
        logits, _ = self.logits(*self.features(hash_terms(texts, len(self.slots))))
        return pa.array(_sigmoid(logits))


def hash_terms(texts: pa.Array, n_buckets: int) -> RaggedArray:
    """Return the distinct hash buckets of each text's terms."""
    words = Words.alphanumeric(texts)
    stem_hashes = [mix64(words.stems(n).hashes().values + n) for n in _STEM_BYTES]
    hashes = np.array([words.hashes().values, *stem_hashes])
    keys = words.starts.owners * n_buckets + (hashes % n_buckets).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)

    text_ids, buckets = np.divmod(keys, n_buckets)
    is_frequent = (
        counts
        >= np.maximum(2, _FREQUENT_TERM_FRACTION * words.starts.lengths)[text_ids]
    )
    extra_buckets = (mix64(~buckets[is_frequent].astype(np.uint64)) % n_buckets).astype(
        np.int64
    )
    keys = np.sort(
        np.concatenate([keys, text_ids[is_frequent] * n_buckets + extra_buckets])
    )
    keys = keys[is_run_start(keys)]
    offsets = np.searchsorted(keys, n_buckets * np.arange(len(texts) + 1))
    return RaggedArray((keys % n_buckets).astype(np.int32), offsets)


def join_toxicity_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's ``text`` and its mean ``toxic`` value as ``label``."""
    mean_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.avg("toxic"))
    )
    mean_labels = broadcast_if_small(store(mean_labels.toDF("doc_id", "label")))
    return (
        documents.select("doc_id", "text")
        .join(mean_labels, "doc_id")
        .select("text", "label")
    )


def fit_toxicity(
    labelled: DataFrame,
    rank: int = 8,
    n_buckets: int = 1 << 20,
    max_examples: int = 20_000,
    max_terms: int = 10_000_000,
    epochs: int = 3,
    seed: int = 42,
) -> FactorizationMachine:
    """Fit a model on rows of ``text`` and a ``label`` from 0 to 1. ``rank`` 0 gives a linear model.

    Texts with identical terms are merged into one example with their mean label, and null labels
    are ignored. Term salience is computed on all examples. Weights and latent vectors are fitted
    with AdaGrad on a stratified sample of at most ``max_examples`` examples and about ``max_terms``
    terms, with each class capped at half; the bias is then corrected for the sampling rates. With
    no examples, every text scores 0.5.
    """

    def featurize(batch: pa.RecordBatch) -> dict:
        return {
            "terms": hash_terms(batch["text"], n_buckets).to_arrow(),
            "label": batch["label"],
        }

    rows = labelled.selectExpr("text", "CAST(label AS double) AS label").dropna(
        subset="label"
    )
    with scratch_scope(labelled.sparkSession):
        examples = map_text_batches(rows, featurize, "terms array<int>, label double")
        examples = store(examples.groupBy("terms").agg(F.avg("label").alias("label")))
        class_counts = examples.groupBy(F.expr("int(label >= 0.5)")).agg(
            F.count("*"), F.sum(F.size("terms"))
        )
        n_examples, n_terms = np.zeros((2, 2))
        for class_id, *counts in class_counts.collect():
            n_examples[class_id], n_terms[class_id] = counts

        model = _init_model(examples, n_examples, n_buckets, rank, seed)
        sampling_rates = 1 / np.maximum(
            1, 2 * np.maximum(n_examples / max_examples, n_terms / max_terms)
        )
        sample = _stratified_sample(examples, sampling_rates, max_examples, seed)

    bias_offset = math.log(sampling_rates[1] / sampling_rates[0])
    model = _run_gradient_descent(
        replace(model, bias=model.bias + bias_offset), sample, epochs, seed
    )
    return replace(model, bias=model.bias - bias_offset)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_terms(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    n_texts, n_toxic = np.zeros((2, n_buckets))
    for batch in batches:
        terms = RaggedArray.from_arrow(batch["terms"])
        labels = np.repeat(batch["label"].to_numpy(), terms.lengths)
        n_texts += np.bincount(terms.values, minlength=n_buckets)
        n_toxic += np.bincount(terms.values, labels, n_buckets)
    seen = np.flatnonzero(n_texts)
    yield pa.record_batch(
        {"term": seen, "n_texts": n_texts[seen], "n_toxic": n_toxic[seen]}
    )


def _init_model(
    examples: DataFrame, n_examples: np.ndarray, n_buckets: int, rank: int, seed: int
) -> FactorizationMachine:
    """Initialize a model over the terms found in at least two examples, and compute their salience.

    Salience is the probability that texts containing a term differ from the rest in toxicity rate,
    estimated with the Schwarz criterion (BIC), multiplied by the effect size.
    """
    counts = examples.mapInArrow(
        partial(_count_terms, n_buckets=n_buckets),
        "term long, n_texts double, n_toxic double",
    )
    counts = counts.groupBy("term").agg(F.sum("n_texts").alias("n"), F.sum("n_toxic"))
    counts = counts.where("n > 1").toArrow().sort_by("term")
    terms, n_texts, n_toxic = (column.to_numpy() for column in counts.columns)

    base_rate = (n_examples[1] + 0.5) / (n_examples.sum() + 1)
    term_rate = (n_toxic + base_rate / 2) / (n_texts + 1 / 2)
    toxic_log_ratio = np.log(term_rate / base_rate)
    nontoxic_log_ratio = np.log((1 - term_rate) / (1 - base_rate))
    log_bayes_factor = (
        n_toxic * toxic_log_ratio
        + (n_texts - n_toxic) * nontoxic_log_ratio
        - np.log(n_texts) / 2
    )
    p_informative = _sigmoid(
        log_bayes_factor - math.log1p(len(terms) / _N_INFORMATIVE_TERMS)
    )

    slots = np.full(n_buckets, -1, dtype=np.int32)
    slots[terms] = np.arange(len(terms))
    return FactorizationMachine(
        slots,
        salience=(
            p_informative
            * np.tanh(np.abs(toxic_log_ratio - nontoxic_log_ratio) / 4) ** 2
        ).astype(np.float32),
        bias=math.log(base_rate / (1 - base_rate)),
        weights=np.zeros(len(terms), dtype=np.float32),
        factors=np.random.default_rng(seed).standard_normal(
            (rank, len(terms)), np.float32
        )
        / 20,
    )


def _stratified_sample(
    examples: DataFrame, rates: np.ndarray, limit: int, seed: int
) -> pa.Table:
    """Sample each class at its rate using a seeded hash, and return the rows in random order."""
    rate = F.when(F.col("label") >= 0.5, rates[1]).otherwise(rates[0])
    hashed = examples.withColumn(
        "turn", F.abs(F.xxhash64(F.lit(seed), "terms") / 2.0**63) / rate
    )
    return hashed.where("turn <= 1").toArrow().sort_by("turn")[:limit]


def _run_gradient_descent(
    model: FactorizationMachine, sample: pa.Table, epochs: int, seed: int
) -> FactorizationMachine:
    """Minimize log loss with mini-batch AdaGrad. Small samples are trained for extra epochs."""
    if not len(sample):
        return model
    terms = RaggedArray.from_arrow(sample["terms"].combine_chunks())
    labels = sample["label"].to_numpy()
    n_batches = math.ceil(len(labels) / _BATCH_SIZE)
    parameters = np.vstack([model.weights, model.factors])
    learning_rates = np.array(
        [_LEARNING_RATE] + [_FACTOR_LEARNING_RATE] * len(model.factors)
    )[:, None]
    accumulators = np.ones_like(parameters)
    bias_accumulator = 1.0
    model = replace(model, weights=parameters[0], factors=parameters[1:])

    rng = np.random.default_rng(seed)
    for _ in range(max(epochs, math.ceil(_MIN_STEPS / n_batches))):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            active_slots, gradient, bias_gradient = _compute_gradients(
                model, terms.take(batch), labels[batch]
            )
            accumulators[:, active_slots] = sum_squares = (
                accumulators[:, active_slots] + gradient**2
            )
            parameters[:, active_slots] -= (
                learning_rates * gradient / np.sqrt(sum_squares)
            )
            bias_accumulator += bias_gradient**2
            model = replace(
                model,
                bias=model.bias
                - _LEARNING_RATE * bias_gradient / math.sqrt(bias_accumulator),
            )
    return model


def _compute_gradients(
    model: FactorizationMachine, terms: RaggedArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a batch's active slots, their weight and factor gradients, and the bias gradient."""
    slots, values = model.features(terms)
    logits, factor_sums = model.logits(slots, values)
    errors = _sigmoid(logits) - labels
    text_ids = slots.owners
    active_slots, inverse = np.unique(slots.values, return_inverse=True)

    def sum_by_slot(contributions: np.ndarray) -> np.ndarray:
        return np.bincount(inverse, contributions, len(active_slots))

    weight_grads = errors[text_ids] * values
    factor_grads = [
        sum_by_slot(weight_grads * factor_sum[text_ids]) for factor_sum in factor_sums
    ]
    gradient = np.array([sum_by_slot(weight_grads), *factor_grads], float)
    gradient[1:] += model.factors[:, active_slots] * sum_by_slot(
        (_FACTOR_WEIGHT_DECAY * values - weight_grads) * values
    )
    return active_slots, gradient, float(errors.sum())
