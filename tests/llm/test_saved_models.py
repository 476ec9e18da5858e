"""Test that models produce identical scores after a save/load round trip."""

from dataclasses import replace

import pytest

from earshot.llm import saved_models
from earshot.llm.language import fit_language_models
from earshot.llm.pitman_yor import fit_pitman_yor, score_documents
from earshot.llm.toxicity import fit_toxicity
from earshot.runtime import scratch_scope
from tests.llm.support import RandomTextGenerator, create_test_df
from tests.support.failures import stop_at
from tests.support.frames import rows


@pytest.fixture(scope="module")
def documents(spark):
    # Two synthetic languages; the second is labelled toxic.
    generator = RandomTextGenerator()
    prefixes = ["kari tomu", "дани коля"]
    records = [
        (i, " ".join([prefixes[i % 2], *generator.words(9, 20)]), f"l {i % 2}", i % 2)
        for i in range(40)
    ]
    return create_test_df(
        spark, records, "doc_id long, text string, lang string, label int"
    )


def test_toxicity_model_round_trips_and_survives_interrupted_save(
    spark, documents, tmp_path
):
    model = fit_toxicity(documents)
    saved_models.save_toxicity(spark, model, str(tmp_path))
    with stop_at("manifest", 1):
        saved_models.save_toxicity(
            spark, replace(model, weights=-model.weights), str(tmp_path)
        )
    loaded = saved_models.load_toxicity(spark, str(tmp_path))
    scores = rows(
        documents.select(
            model.score("text").alias("a"), loaded.score("text").alias("b")
        )
    )
    assert all(a == b for a, b in scores) and scores[0][0] < 0.5 < scores[-1][0]
    with pytest.raises(FileNotFoundError, match="No languages model"):
        saved_models.load_language_models(spark, str(tmp_path))


def test_character_models_round_trip_with_thresholds(spark, documents, tmp_path):
    models = fit_language_models(documents)
    saved_models.save_language_models(spark, models, str(tmp_path))
    loaded = saved_models.load_language_models(spark, str(tmp_path))
    assert (loaded.usual, loaded.tolerance) == (models.usual, models.tolerance)
    predictions = documents.select(
        "lang", models.identify("text"), loaded.identify("text")
    ).collect()
    assert all(
        before == after and after.lang == lang for lang, before, after in predictions
    )


def test_pitman_yor_model_loads_after_scratch_cleanup(spark, documents, tmp_path):
    with scratch_scope(spark):
        model = fit_pitman_yor(documents, burn_in=0, samples=1)
        saved_models.save_pitman_yor(model, str(tmp_path))
        expected = rows(score_documents(documents, model))
    loaded = saved_models.load_pitman_yor(spark, str(tmp_path))
    assert rows(score_documents(documents, loaded)) == expected
