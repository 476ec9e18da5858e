"""Tests for the character n-gram models: agreement with reference Kneser-Ney, accuracy and rejection."""

import math
import re
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.llm.language import drop_rejected, fit_language_models
from earshot.llm.saved_models import load_language_models, save_language_models
from tests.llm.support import collect_by_id, create_test_df
from tests.support.frames import rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu na se".split(),
    "bb": "kar it om un as ek é".split(),
    "cc": "да ни ко ля му".split(),
}


def generate_text(syllables, n_words, rng):
    words = (rng.choice(syllables, rng.integers(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def generate_corpus(docs_per_language, seed):
    rng = np.random.default_rng(seed)
    languages = list(SYLLABLES) * docs_per_language
    return [
        (i, generate_text(SYLLABLES[lang], 4 + i % 60, rng), lang)
        for i, lang in enumerate(languages)
    ]


def trigrams(text):
    padded = "  " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def kneser_ney(counts, ngram):
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(
        create_test_df(spark, generate_corpus(200, 0), LABELLED_SCHEMA)
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    training = generate_corpus(8, 0)
    test_texts = ["Kari, TO 7 mu!", "ékas itom", "дани q", "zzz"]
    models = fit_language_models(
        create_test_df(spark, training, LABELLED_SCHEMA), order=3
    )
    predictions = collect_by_id(
        create_test_df(spark, enumerate(test_texts)).select(
            "doc_id", models.identify("text")
        ),
        1,
    )
    for doc_id, text in enumerate(test_texts):
        entropies = {}
        for lang in SYLLABLES:
            counts = Counter(
                g
                for _, train_text, label in training
                if label == lang
                for g in trigrams(train_text)
            )
            entropies[lang] = -np.mean(
                [math.log2(kneser_ney(counts, g)) for g in trigrams(text)]
            )
        assert predictions[doc_id].lang == min(entropies, key=entropies.get)
        assert predictions[doc_id].cross_entropy == pytest.approx(
            min(entropies.values())
        )


def test_singleton_ngram_in_large_corpus_is_not_pruned(spark):
    training = [(0, "kari tomu nase " * 80_000 + "zyq", "aa")]
    test_text = "zyq kari"
    prediction = fit_language_models(
        create_test_df(spark, training, LABELLED_SCHEMA), order=3
    ).identify("text")
    counts = Counter(trigrams(training[0][1]))
    expected = -np.mean(
        [math.log2(kneser_ney(counts, ngram)) for ngram in trigrams(test_text)]
    )
    result_df = create_test_df(spark, [(0, test_text)]).select(
        prediction["cross_entropy"]
    )
    assert rows(result_df) == [(pytest.approx(expected),)]


def test_models_exceeding_max_ngrams_stay_distributed_and_give_same_predictions(
    spark, models, tmp_path
):
    distributed_models = fit_language_models(
        create_test_df(spark, generate_corpus(200, 0), LABELLED_SCHEMA), max_ngrams=150
    )
    assert set(distributed_models.models.values()) == {None}
    save_language_models(spark, distributed_models, str(tmp_path))

    edge_cases = [
        (-1, None, None),
        (-2, "", None),
        (-3, "zu wy kra " * 20, None),
        (-3, "kari", None),
    ]
    documents = create_test_df(
        spark, generate_corpus(20, 1) + edge_cases, LABELLED_SCHEMA
    )
    in_memory_rows, distributed_rows = (
        rows(language_models.with_guesses(documents), "doc_id", "text", "guess.*")
        for language_models in (models, load_language_models(spark, str(tmp_path)))
    )
    assert distributed_rows == [pytest.approx(row) for row in in_memory_rows]


def test_probabilities_sum_to_one(spark):
    models = fit_language_models(
        create_test_df(spark, generate_corpus(30, 0), LABELLED_SCHEMA), order=2
    )
    next_code_points = np.arange(1, sys.maxunicode + 1, dtype=np.uint32)
    bigrams = np.column_stack(
        [np.full_like(next_code_points, ord("a")), next_code_points]
    )
    assert [p.sum() for p in models.probabilities(bigrams)] == pytest.approx(
        [1, 1, 1], abs=1e-5
    )


def test_identifies_held_out_texts_and_rejects_unknown_language(spark, models):
    rng = np.random.default_rng(2)
    unknown_language_docs = [
        (-1 - n, generate_text("zu wy kra tho ni".split(), 30, rng), None)
        for n in range(20)
    ]
    documents = create_test_df(
        spark, generate_corpus(100, 1) + unknown_language_docs, LABELLED_SCHEMA
    )
    predictions = (
        documents.select("lang", models.identify("text").alias("guess"))
        .dropna()
        .collect()
    )
    is_correct = [
        lang == prediction.lang and 0.5 < prediction.score <= 1
        for lang, prediction in predictions
    ]
    assert np.mean(is_correct) > 0.99

    accepted_df = drop_rejected(documents, models)
    assert accepted_df.columns == documents.columns
    assert rows(accepted_df, "doc_id") == [(n,) for n in range(300)]


def test_handles_edge_case_rows(spark, models):
    long_text = "kari tomu " * 1000 + "дани коля " * 300_000
    records = [
        (None, "kari"),
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "KARI"),
        (4, "KARI"),
    ]
    documents = create_test_df(spark, [*records, (5, long_text), (6, "漢字" * 30)])
    result_df = documents.select("doc_id", models.identify("text").alias("guess"))
    assert rows(result_df, "doc_id", "guess.lang", "guess.rejected")[:-1] == [
        (None, "aa", False),
        (1, "und", True),
        (2, "und", True),
        (3, "und", True),
        (4, "aa", False),
        (4, "aa", False),
        (5, "cc", False),
    ]
    unknown_script = collect_by_id(result_df, 1)[6]
    assert unknown_script.lang in SYLLABLES and unknown_script.rejected


@pytest.mark.parametrize(
    "training, expected",
    [
        ([(1, "kari", None), (2, None, "aa"), (3, "42", "bb")], ("und", 0)),
        ([(1, "kari", "zz"), (None, "kari", "yy"), (2, "", "xx")], ("yy", 0.5)),
    ],
    ids=["nothing to learn", "a tie"],
)
def test_handles_degenerate_training_data(spark, training, expected):
    prediction = fit_language_models(
        create_test_df(spark, training, LABELLED_SCHEMA)
    ).identify("text")
    assert rows(
        create_test_df(spark, [(1, "kari")]).select(
            prediction["lang"], prediction["score"]
        )
    ) == [expected]


def test_heavily_duplicated_text_does_not_bias_its_language_towards_rejection(
    spark, sample_dir
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "text", "lang"
    )
    spanish_df = documents.where("lang = 'es'")
    calibration_df = spanish_df.where(F.abs(F.xxhash64("text") / 2.0**63) < 0.1)
    longest_row = calibration_df.orderBy(F.length("text").desc()).first()
    duplicates_df = spark.range(documents.count() // 2, numPartitions=2).select(
        *map(F.lit, longest_row)
    )
    prediction = fit_language_models(documents.union(duplicates_df)).identify("text")
    assert abs(spanish_df.select(F.median(prediction["excess"])).first()[0]) < 0.15
