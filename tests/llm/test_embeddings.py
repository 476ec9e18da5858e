"""Tests for near-duplicate vector search, checked against all-pairs cosine similarity."""

import math
from unittest import mock

import numpy as np
import pytest

from earshot.functions.batches import normalize_rows
from earshot.llm import embeddings
from earshot.llm.embeddings import CellSearchConfig, near_duplicate_vectors
from tests.llm.support import reference_components, create_test_df
from tests.support.frames import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_adjacency(vectors):
    unit_vectors = normalize_rows(vectors)[0]
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def search(spark, vectors, **config_kwargs):
    df = create_test_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    return rows(near_duplicate_vectors(df, CellSearchConfig(**config_kwargs)))


def test_full_reach_finds_every_pair_exactly_once(spark, either_plan):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(400, 6))
    cluster = scattered[0] + rng.normal(size=(150, 6)) * rng.uniform(0, 0.2, (150, 1))
    vectors = np.vstack([scattered, cluster, 2 * scattered[:30], cluster[:5]])
    adjacency = brute_force_adjacency(vectors)
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, n, component_ids[i], component_ids[i] == i)
        for i, n in enumerate(adjacency.sum(axis=1))
    ]
    assert search(spark, vectors, reach=math.sqrt(6) / 2) == expected


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(2000, 64)))[0]
    vectors = np.vstack([originals, originals + rng.normal(size=(2000, 64)) * 0.04])
    expected_counts = brute_force_adjacency(vectors).sum(axis=1)
    actual_counts = np.array([row[1] for row in search(spark, vectors)])
    assert 1000 < expected_counts.sum() < 3500
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.98 * expected_counts.sum()


@pytest.mark.parametrize(
    "spread, reach", [("latent", 1.5), ("falling", 1.5), ("latent", 0)]
)
def test_recall_for_anisotropic_vectors(spark, spread, reach):
    rng = np.random.default_rng(3)
    latent_basis = np.linalg.qr(rng.normal(size=(768, 16)))[0].T
    basis = latent_basis if spread == "latent" else np.diag(np.arange(1, 385) ** -0.5)
    originals, noise = (
        normalize_rows(rng.normal(size=(2500, len(basis))) @ basis)[0] for _ in range(2)
    )
    orthogonal = normalize_rows(
        noise - originals * (originals * noise).sum(axis=1, keepdims=True)
    )[0]
    vectors = np.vstack([originals, 0.96 * originals + 0.28 * orthogonal])
    expected_counts = brute_force_adjacency(vectors).sum(axis=1)
    actual_counts = np.array([row[1] for row in search(spark, vectors, reach=reach)])
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.95 * expected_counts.sum()


def test_counts_dense_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(9000, 32))
    vectors[:3000] = vectors[0] + 0.05 * vectors[:3000]
    probe_counts = []
    original_tiled = embeddings.tiled

    def spy_tiled(indexed_vectors, probes, *args):
        probe_counts.append(probes.where("node < 3000").count())
        return original_tiled(indexed_vectors, probes, *args)

    with mock.patch.object(embeddings, "tiled", spy_tiled):
        actual = search(spark, vectors)
    assert {row[1:3] for row in actual[:3000]} == {(2999, 0)}
    assert sum(probe_counts) < 100


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    records = [
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
    ]
    records += [(22, [1.0, 0.1]), (22, [1.0, 0.1]), (22, [0.0, 1.0]), (23, [-1.0, 0.0])]
    records += [(2**40, [1.0, 0.0, 0.0]), (30, [1.0, 0.0, 0.1])]
    assert rows(
        near_duplicate_vectors(create_test_df(spark, records, VECTORS_SCHEMA))
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (30, 1, 30, True),
        (2**40, 1, 30, False),
    ]
