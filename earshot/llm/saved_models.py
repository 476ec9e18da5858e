"""Save and load fitted models, so that one job can train them and later jobs can score new text.

A model directory contains a Parquet ``table`` and a ``manifest`` with the remaining parameters. The
manifest is written last and references the table version, so an interrupted save leaves the
previous model intact. Loading returns the latest complete version, which produces exactly the same
scores as it did when saved.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import asdict, fields
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from earshot.llm.frames import scoped_write_conf
from earshot.llm.language import CharacterModel, LanguageModels
from earshot.llm.pitman_yor import PitmanYorParams, ParentSample, PitmanYorModel
from earshot.llm.tagger import SpanTagger, TaggerWeights
from earshot.llm.toxicity import FactorizationMachine
from earshot.runtime import create_small_dataframe
from earshot.sources.versions import write_version, publish_record, read_record

_CHUNK_BYTES = 1 << 20
_CHUNK_SCHEMA = "name string, dtype string, shape array<long>, start long, data binary"


def save_pitman_yor(model: PitmanYorModel, path: str) -> None:
    """Save a Pitman-Yor language model without collecting its shards to the driver."""
    _save_model(path, "pitman_yor", model.shards, asdict(model.parameters))


def load_pitman_yor(spark: SparkSession, path: str) -> PitmanYorModel:
    """Load the latest model saved at ``path`` by `save_pitman_yor`."""
    shards, params = _load_model(spark, path, "pitman_yor")
    parents = tuple(ParentSample(**parent) for parent in params.pop("parents"))
    return PitmanYorModel(PitmanYorParams(**params, parents=parents), shards)


def save_toxicity(spark: SparkSession, model: FactorizationMachine, path: str) -> None:
    """Save a toxicity model."""
    arrays = {name: values for name, values in vars(model).items() if name != "bias"}
    _save_model(
        path, "toxicity", _to_chunks(spark, arrays), {"bias": float(model.bias)}
    )


def load_toxicity(spark: SparkSession, path: str) -> FactorizationMachine:
    """Load the latest model saved at ``path`` by `save_toxicity`."""
    chunks, params = _load_model(spark, path, "toxicity")
    return FactorizationMachine(**_from_chunks(chunks), **params)


def save_language_models(
    spark: SparkSession, language_models: LanguageModels, path: str
) -> None:
    """Save the character models for all languages, along with their rejection thresholds."""
    arrays = {
        f"{lang} {name}": values
        for lang, model in language_models.models.items()
        for name, values in (vars(model) if model else {}).items()
    }
    has_table = language_models.table is not None
    params = {
        **vars(language_models),
        "models": list(language_models.models),
        "table": has_table,
    }
    _save_model(
        path,
        "languages",
        language_models.table if has_table else _to_chunks(spark, arrays),
        params,
    )


def load_language_models(spark: SparkSession, path: str) -> LanguageModels:
    """Load the latest models saved at ``path`` by `save_language_models`."""
    model_df, params = _load_model(spark, path, "languages")
    if params.pop("table"):
        return LanguageModels(
            models=dict.fromkeys(params.pop("models")), table=model_df, **params
        )
    arrays = _from_chunks(model_df)
    models = {
        lang: CharacterModel(
            *(arrays[f"{lang} {field.name}"] for field in fields(CharacterModel))
        )
        for lang in params.pop("models")
    }
    return LanguageModels(models=models, **params)


def save_tagger(spark: SparkSession, tagger: SpanTagger, path: str) -> None:
    """Save a PII tagger."""
    _save_model(
        path,
        "tagger",
        _to_chunks(spark, tagger.weights._asdict()),
        {"kinds": tagger.kinds},
    )


def load_tagger(spark: SparkSession, path: str) -> SpanTagger:
    """Load the latest tagger saved at ``path`` by `save_tagger`."""
    chunks, params = _load_model(spark, path, "tagger")
    return SpanTagger(tuple(params["kinds"]), TaggerWeights(**_from_chunks(chunks)))


def _save_model(
    path: str, kind: str, table: DataFrame, params: Mapping[str, object]
) -> None:
    spark = table.sparkSession
    with scoped_write_conf(spark):
        version_dir = write_version(
            spark, f"{path}/table", table.write.format("parquet")
        )
    manifest = {
        "kind": kind,
        "table": posixpath.basename(version_dir),
        "values": params,
    }
    publish_record(spark, f"{path}/manifest", manifest)


def _load_model(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, dict]:
    manifest = read_record(spark, f"{path}/manifest")
    if manifest is None or manifest.get("kind") != kind:
        raise FileNotFoundError(f"No {kind} model has been saved at {path}")
    return spark.read.parquet(f"{path}/table/{manifest['table']}"), manifest["values"]


def _to_chunks(spark: SparkSession, arrays: Mapping[str, np.ndarray]) -> DataFrame:
    """Serialize an in-memory model's arrays into a DataFrame of chunks of at most 1 MiB each."""
    chunks = []
    for name, values in arrays.items():
        data, metadata = values.tobytes(), (name, values.dtype.str, values.shape)
        offsets = range(0, max(1, len(data)), _CHUNK_BYTES)
        chunks += (
            (*metadata, start, data[start : start + _CHUNK_BYTES]) for start in offsets
        )
    return create_small_dataframe(spark, chunks, _CHUNK_SCHEMA)


def _from_chunks(chunks: DataFrame) -> dict[str, np.ndarray]:
    chunks_by_array = groupby(
        sorted(chunks.collect()), itemgetter("name", "dtype", "shape")
    )
    return {
        name: np.frombuffer(b"".join(chunk.data for chunk in group), dtype).reshape(
            shape
        )
        for (name, dtype, shape), group in chunks_by_array
    }
