"""Tests for k-core filtering against a dense NumPy reference, and for the pruning job."""

from unittest import mock

import numpy as np
import pytest

from earshot import cli
from earshot.operators import pruning
from earshot.operators.pruning import filter_k_core
from earshot.plans.pruning import prune_ratings_job
from earshot.runtime import create_small_dataframe
from earshot.session import session_settings
from earshot.sources.ratings_file import HEADER, read_ratings
from earshot.sources.versions import read_record
from tests.support.failures import stop_at
from tests.support.frames import rows

PAIRS_SCHEMA = "user_id bigint, track_id bigint"


def reference_k_core(mask, min_tracks, min_users):
    while True:
        pruned = (
            mask
            & (mask.sum(axis=1) >= min_tracks)[:, None]
            & (mask.sum(axis=0) >= min_users)
        )
        if (pruned == mask).all():
            return list(map(tuple, np.argwhere(pruned).tolist()))
        mask = pruned


@pytest.mark.parametrize("task_rows", ["400", "4000000"])
def test_k_core_matches_reference(spark, task_rows):
    mask = (
        np.random.default_rng(0).random((300, 200)) < 1.5 / (3 + np.arange(200)) ** 0.8
    )
    expected = reference_k_core(mask, 9, 8)
    cells = create_small_dataframe(spark, np.argwhere(mask).tolist(), PAIRS_SCHEMA)
    with session_settings(spark, {"spark.earshot.taskRows": task_rows}):
        assert rows(filter_k_core(cells, min_tracks=9, min_users=8)) == expected
    assert 0 < len(expected) < 0.9 * mask.sum()


def test_long_chain_is_pruned_in_few_iterations(spark):
    core = [(-user, -track) for user in range(1, 11) for track in range(1, 11)]
    ids = np.random.default_rng(1).permutation(3001).tolist()
    chain = []
    for node, next_node in zip(ids, ids[1:]):
        chain += [(node, node), (node, next_node)]
        chain += [cell for n in range(1, 9) for cell in ((node, -n), (-n, node))]
    with mock.patch.object(pruning, "attach", wraps=pruning.attach) as attach_spy:
        assert rows(
            filter_k_core(create_small_dataframe(spark, core + chain, PAIRS_SCHEMA))
        ) == sorted(core)
    assert attach_spy.call_count <= 2 * 4


def test_prune_job_overwrites_interrupted_run_and_is_idempotent(spark, tmp_path):
    lines = [
        '0,"a, b",1,1,1,5',
        "1,,,1,2,0",
        "2,a,1,2,1,1",
        "3,b,1,2,2,1",
        "4,c,1,3,1,1",
    ]
    (tmp_path / "ratings.csv").write_text(
        "\n".join([HEADER, *lines, "3,newer,7,2,2,4"])
    )
    source = f"{tmp_path}/ratings.csv"
    output = f"{tmp_path}/core"
    with stop_at("ratings", 0):
        prune_ratings_job(spark, source, output, minimum=2)
    cli.main(["prune", source, output, "--minimum", "2"])

    expected = [(0, "a, b", 1, 1, 1, 5), (1, None, None, 1, 2, 0)]
    expected += [(2, "a", 1, 2, 1, 1), (3, "newer", 7, 2, 2, 4)]
    assert rows(read_ratings(spark, f"{output}/ratings").drop("line_no")) == expected
    assert read_record(spark, f"{output}/report") == {
        "before": {"n_ratings": 5, "n_users": 3, "n_tracks": 2},
        "after": {"n_ratings": 4, "n_users": 2, "n_tracks": 2},
    }
    assert (
        rows(prune_ratings_job(spark, f"{output}/ratings", f"{tmp_path}/again", 2))
        == expected
    )
