"""Tests for hard negative mining, comparing the pruned columnar scan with brute-force scoring."""

import math

import numpy as np
from pyspark.sql import functions as F

from earshot.llm import negatives
from earshot.llm.negatives import ColumnarBlock, hard_negatives, negatives_for_pairs
from earshot.session import session_settings
from tests.llm.support import create_test_df
from tests.support.frames import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
PAIRS_SCHEMA = "anchor_id long, positive_id long"


def brute_force_triplets(records, anchors, n_positives=5):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in records
    }
    labels = {vec_id: label for vec_id, _, label in records}
    triplets = []
    for anchor in anchors:
        scores = {
            n: sum(a * b for a, b in zip(quantized[anchor], vector))
            for n, vector in quantized.items()
        }
        ranked = sorted(quantized.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if labels[n] == labels[anchor]][
            :n_positives
        ]:
            positive_score = scores[positive]
            candidates = [
                n
                for n in ranked
                if 80 * positive_score <= 100 * scores[n] <= 100 * positive_score
            ]
            for rank, n in enumerate(
                [n for n in candidates if labels[n] != labels[anchor]][:5], 1
            ):
                triplets.append((anchor, positive, rank, n, positive_score, scores[n]))
    return sorted(triplets)


def test_triplets_match_brute_force_across_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(negatives, "_STRIPE_BYTES", 8000)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 20)) / (8 + np.arange(20))
    vectors[::3], vectors[40] = vectors[0], 0
    records = list(
        zip(range(900), vectors.tolist(), rng.integers(4, size=900).tolist())
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        result_df = hard_negatives(
            create_test_df(spark, records, VECTORS_SCHEMA), F.expr("vec_id % 20 = 0")
        )
    assert rows(result_df) == brute_force_triplets(records, range(0, 900, 20))


def test_negatives_for_pairs_match_brute_force_with_many_positives_per_anchor(
    spark, monkeypatch
):
    monkeypatch.setattr(negatives, "_STRIPE_BYTES", 8000)
    vectors = np.random.default_rng(2).normal(0.05, 0.1, size=(600, 12))
    vectors[::7] = vectors[1]
    records = [(n, vector, n % 3) for n, vector in enumerate(vectors.tolist())]
    pairs = [(anchor, positive) for anchor in (0, 4) for positive in range(600)]
    result_df = negatives_for_pairs(
        create_test_df(spark, records, VECTORS_SCHEMA),
        create_test_df(spark, pairs, PAIRS_SCHEMA),
    )
    expected = brute_force_triplets(records, [0, 4], n_positives=None)
    assert rows(result_df) == expected and len(expected) > 500


def test_negatives_for_pairs_ignores_invalid_and_duplicate_pairs(spark):
    valid_rows = [
        (0, [1.0, 1.0], 1),
        (1, [1.0], 1),
        (2, [0.9], 2),
        (3, [], 1),
        (4, [0.0, 0.0], 2),
    ]
    vectors_df = create_test_df(
        spark, [*valid_rows, (5, None, 1), (6, [1e15, 1e15], 1)], VECTORS_SCHEMA
    )
    invalid_pairs = [
        (0, None),
        (None, 1),
        (0, 0),
        (0, 2),
        (0, 5),
        (0, 6),
        (0, 99),
        (99, 1),
    ]
    pairs_df = create_test_df(
        spark, [(0, 1), (0, 1), (0, 3), *invalid_pairs], PAIRS_SCHEMA
    )
    actual = rows(negatives_for_pairs(vectors_df, pairs_df))
    assert actual == brute_force_triplets(valid_rows, [0]) and len(actual) == 2
    assert negatives_for_pairs(vectors_df.limit(0), pairs_df.limit(0)).isEmpty()


def test_scan_prunes_most_rows_before_reading_most_columns():
    columns = np.random.default_rng(1).normal(
        0, 100 * 0.85 ** np.arange(64)[:, None], (64, 5000)
    )
    block = ColumnarBlock(
        np.arange(5000), np.zeros(5000), columns.astype(np.int16)[::-1]
    )
    anchor = block.columns[:, 0].astype(np.int64)
    scores = anchor @ block.columns
    steps = list(block.contenders(anchor, block.ids > 0, np.array([[0, 10**9]]), n=5))
    assert len(steps[0][0]) < 2500 and len(steps[1][0]) < 100
    remaining, final_scores = steps[-1]
    assert (
        set(np.argsort(-scores[1:])[:5] + 1) <= set(remaining)
        and (final_scores == scores[remaining]).all()
    )


def test_hard_negatives_handles_invalid_overflowing_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [0.9], 2),
        (3, [0.5, 0.5, 7.0], 2),
    ]
    valid_rows += [
        (4, [], 1),
        (5, [0.0, 0.0], 2),
        (6, [-1.0, 0.0], 1),
        (2**40, [1e15, -1e15], 2),
    ]
    invalid_rows = [
        (None, [1.0], 2),
        (10, None, 2),
        (11, [1.0], None),
        (12, [1.0, None], 2),
    ]
    invalid_rows += [
        (13, [1.0, math.nan], 2),
        (14, [math.inf], 2),
        (15, [1.0, 0.0, 1e300], 2),
    ]
    overflow_rows = [(16, [1e15, 1e15], 1)]
    duplicate_rows = [valid_rows[2], (2, [0.85], 2)]
    vectors_df = create_test_df(
        spark,
        valid_rows + invalid_rows + overflow_rows + duplicate_rows,
        VECTORS_SCHEMA,
    )
    actual = rows(hard_negatives(vectors_df, F.expr("vec_id IN (0, 4, 10, 11)")))
    # Row 16's score overflows only for anchor 0. For anchor 4, an empty vector, it is 0.
    assert actual == brute_force_triplets(valid_rows, [0]) + brute_force_triplets(
        valid_rows + overflow_rows, [4]
    )
    assert len(actual) == 20
    assert hard_negatives(vectors_df.limit(0), F.lit(True)).isEmpty()
