"""Test the table count sampler against exact distributions, and the Pitman-Yor model's invariants."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from earshot.llm import packets, routes, seating
from earshot.llm.pitman_yor import fit_pitman_yor, score_documents
from earshot.llm.stirling import log_stirling, log_stirling_at
from tests.llm.support import create_test_df, join_word_lists, split_words
from tests.support.frames import rows

VOCABULARY = [f"w{i}" for i in range(30)]


def seating_weights(n_customers, discount):
    """Return the total weight of each table count by enumerating all seating arrangements."""
    seatings = {(): 1.0}
    for _ in range(n_customers):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[(*sizes, 1)] += weight
            for i, size in enumerate(sizes):
                next_seatings[(*sizes[:i], size + 1, *sizes[i + 1 :])] += weight * (
                    size - discount
                )
        seatings = next_seatings
    return np.bincount([*map(len, seatings)], [*seatings.values()])


def test_stirling_numbers_match_enumerated_seatings():
    assert np.exp(log_stirling(7, 0.6)[7]) == pytest.approx(seating_weights(7, 0.6))


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.95])
def test_large_stirling_numbers_satisfy_recurrence(discount):
    def compute_log_stirling(customers, tables):
        return log_stirling_at(np.full(len(tables), customers), tables, discount)

    expected = log_stirling(2000, discount)[-1, 1:]
    assert compute_log_stirling(2000, np.arange(1, 2001)) == pytest.approx(
        expected, abs=1e-9
    )

    c = 10**7
    low_counts = np.geomspace(2, 10**7 / 2, 50).astype(int)
    t = np.append(low_counts, c + 2 - low_counts)
    recurrence = np.logaddexp(
        compute_log_stirling(c, t - 1),
        compute_log_stirling(c, t) + np.log(c - discount * t),
    )
    assert compute_log_stirling(c + 1, t) == pytest.approx(recurrence, abs=1e-6)


def test_table_counts_stay_in_bounds_for_extreme_customer_counts_and_rates():
    rng = np.random.default_rng(2)
    customers, rates = 10 ** rng.uniform([0, -8], [11, 13], size=(2000, 2)).T
    tables = seating.sample_table_counts(customers.astype(int), rates, 0.8, rng)
    assert np.all((tables >= 1) & (tables <= customers))


@pytest.mark.parametrize("rate", [0.01, 2.0, 80.0, 1e4])
@pytest.mark.parametrize(
    "customers, discount", [(6, 0.3), (100, 0.8), (129, 0.8), (900, 0.5), (1500, 0.95)]
)
def test_sampled_table_counts_match_exact_distribution(customers, discount, rate):
    support = np.arange(customers + 1)
    log_weights = log_stirling(customers, discount)[-1] + support * math.log(rate)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(support, weights=weights)
    std = math.sqrt(np.average((support - mean) ** 2, weights=weights))

    rng = np.random.default_rng(0)
    samples = seating.sample_table_counts(
        np.full(20_000, customers), np.full(20_000, rate), discount, rng
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(std, rel=0.15)
    empirical_pmf = np.bincount(samples, minlength=len(support)) / len(samples)
    assert empirical_pmf.cumsum() == pytest.approx(
        weights.cumsum() / weights.sum(), abs=0.013
    )


def test_gibbs_sweeps_converge_to_single_restaurant_posterior():
    customers = np.array([4, 3])
    base_probs = np.array([0.3, 0.1])
    discount = 0.5
    strength = 2.0
    first_weights, second_weights = (
        seating_weights(count, discount) * p ** np.arange(count + 1)
        for count, p in zip(customers, base_probs)
    )
    rising_factorials = np.cumprod([1, *(strength + discount * np.arange(7))])
    posterior = (
        np.outer(first_weights, second_weights)
        * rising_factorials[np.add.outer(np.arange(5), np.arange(4))]
    )

    rng = np.random.default_rng(1)
    tables = np.tile(customers, (50_000, 1))
    for _ in range(6):
        rates = np.outer(
            seating.sample_table_rates(tables.sum(1), discount, strength, rng),
            base_probs,
        )
        tiled_customers = np.tile(customers, len(tables))
        tables = seating.sample_table_counts(
            tiled_customers, rates.ravel(), discount, rng
        ).reshape(-1, 2)
    empirical_pmf = np.bincount(4 * tables[:, 0] + tables[:, 1], minlength=20) / len(
        tables
    )
    assert empirical_pmf == pytest.approx(posterior.ravel() / posterior.sum(), abs=0.01)


def generate_markov_texts(n_texts, seed):
    """Generate texts from a Markov chain in which each word has two highly likely successors."""
    rng = np.random.default_rng(seed)
    steps = np.where(
        rng.random((n_texts, 40)) < 0.9, *rng.integers([3, 30], size=(40, n_texts, 2)).T
    )
    return join_word_lists(
        [VOCABULARY[i % 30] for i in np.cumsum(np.maximum(1, text_steps))]
        for text_steps in steps
    )


@pytest.fixture(scope="module")
def training():
    return [*generate_markov_texts(150, 0), None, "", "W1\tw2"]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_pitman_yor(
        create_test_df(spark, enumerate(training)), burn_in=2, samples=2
    )


def test_held_out_perplexity_is_near_optimal(spark, model):
    scores = score_documents(
        create_test_df(spark, enumerate(generate_markov_texts(50, 1))), model
    ).toPandas()
    perplexity, base_perplexity = 10 ** (
        -scores[["score", "base_score"]].sum() / scores.n_tokens.sum()
    )
    assert perplexity < 4 and base_perplexity > 25


class ChineseRestaurantProcess:
    """Reference implementation that tracks every table and updates one customer at a time."""

    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.random = rng
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def weights(self, token):
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(token)
        )
        new_table_weight = (self.strength + self.discount * self.n_tables) * parent_prob
        return [
            *(size - self.discount for size in self.tables[token]),
            new_table_weight,
        ]

    def probability(self, token):
        return sum(self.weights(token)) / (self.strength + self.n_customers)

    def move(self, token, delta):
        """Add a customer for ``token`` if ``delta`` is 1, or remove a random one if it is -1."""
        sizes = self.tables[token]
        weights = self.weights(token) if delta > 0 else sizes
        (table_idx,) = self.random.choices(range(len(weights)), weights)
        new_sizes = [
            size + delta * (i == table_idx) for i, size in enumerate([*sizes, 0])
        ]
        self.tables[token] = [size for size in new_sizes if size]
        self.n_customers += delta
        if len(self.tables[token]) != len(sizes):
            self.n_tables += delta
            if not isinstance(self.parent, float):
                self.parent.move(token, delta)


def reference_scores(training, eval_texts, params, burn_in=20, samples=40):
    def get_bigrams(text):
        return list(pairwise([None, *split_words(text), None]))

    rng = Random(0)
    base_prob = 1 / (params.n_words + 1)
    parent = ChineseRestaurantProcess(
        params.parent_discount, params.parents[0].strength, base_prob, rng
    )
    crp_by_context = defaultdict(
        lambda: ChineseRestaurantProcess(params.discount, params.strength, parent, rng)
    )
    totals = [np.zeros(len(get_bigrams(text))) for text in eval_texts]
    for sweep in range(burn_in + samples):
        for context, token in (
            bigram for text in training for bigram in get_bigrams(text)
        ):
            if sweep:
                crp_by_context[context].move(token, -1)
            crp_by_context[context].move(token, 1)
        for total, text in zip(totals, eval_texts if sweep >= burn_in else ()):
            total += [
                crp_by_context[context].probability(token)
                for context, token in get_bigrams(text)
            ]
    return [np.log10(total / samples).sum() for total in totals]


def test_scores_match_sequential_reference_sampler(spark, monkeypatch):
    monkeypatch.setattr(seating, "draw_strength", lambda evidence, rng: 2.0)
    training = generate_markov_texts(60, 3)
    eval_texts = [*generate_markov_texts(20, 4), "w1 new w9 w3 w3 w20 w7 w0"]
    fitted_model = fit_pitman_yor(create_test_df(spark, enumerate(training)))
    actual = rows(
        score_documents(create_test_df(spark, enumerate(eval_texts)), fitted_model),
        "doc_id",
        "score",
    )
    expected = reference_scores(training, eval_texts, fitted_model.parameters)
    assert [score for _, score in actual] == pytest.approx(expected, rel=0.02)


def test_probabilities_of_all_texts_sum_to_one(spark):
    """With a one-word vocabulary, a few texts determine the transition matrix up to a change of basis."""
    corpus_df = create_test_df(
        spark, enumerate(["a a a", "a", "", "a a", "a a a a"] * 3)
    )
    eval_texts = ["", "a", "?", "a a", "a ?", "? a", "? ?"]
    scores_df = score_documents(
        create_test_df(spark, enumerate(eval_texts)), fit_pitman_yor(corpus_df, 0, 2)
    )
    p_empty, *probs = (10**score for _, score in rows(scores_df, "doc_id", "score"))
    p_one_word = np.array(probs[:2])
    p_two_words = np.reshape(probs[2:], (2, 2))
    total = p_empty + p_one_word @ np.linalg.inv(
        np.eye(2) - p_two_words / p_one_word[:, None]
    ) @ np.ones(2)
    assert total == pytest.approx(1, abs=1e-9)


def test_scores_and_unigram_baseline_on_edge_case_rows(spark, training, model):
    records = [
        (None, "w1 w2"),
        (-1, None),
        (2, ""),
        (3, "W1 w2"),
        (3, "W1 w2"),
        (4, "é  new"),
    ]
    records.append((2**62, "w1 w2 " * 800_000))
    scores = rows(score_documents(create_test_df(spark, records), model))

    counts = Counter(token for text in training for token in [*split_words(text), None])
    denominator = counts.total() + len(counts) + 1
    for (doc_id, text), actual in zip(records, scores, strict=True):
        token_counts = np.array([counts[token] for token in [*split_words(text), None]])
        assert actual[:3] == (doc_id, len(token_counts), np.count_nonzero(token_counts))
        assert actual[3] == pytest.approx(
            np.log10((token_counts + 1) / denominator).sum()
        )
        assert -math.inf < actual[4] < 0
    assert scores[0][1:] == scores[3][1:] and scores[1][1:] == scores[2][1:]


def test_model_is_independent_of_partitioning_and_block_size(
    spark, training, model, monkeypatch
):
    documents_df = create_test_df(spark, enumerate(training))
    expected = rows(score_documents(documents_df, model))
    monkeypatch.setattr(packets, "_MERGE_ROWS", 10)
    refitted_model = fit_pitman_yor(documents_df.repartition(7), burn_in=2, samples=2)
    assert rows(score_documents(documents_df.coalesce(1), refitted_model)) == expected


def test_relay_routing_does_not_change_scores(spark, training, model, monkeypatch):
    eval_df = create_test_df(
        spark, enumerate([*generate_markov_texts(40, 2), "w1 new w2", "unseen", None])
    )
    expected = rows(score_documents(eval_df, model))
    monkeypatch.setattr(routes, "_DIRECT_SHARDS", 1)
    refitted_model = fit_pitman_yor(
        create_test_df(spark, enumerate(training)).repartition(7), burn_in=2, samples=2
    )
    assert rows(score_documents(eval_df.repartition(9), refitted_model)) == expected
