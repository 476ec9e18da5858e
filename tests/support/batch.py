"""Run the queries under test concurrently, since a single query on small tables leaves cores idle."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot.runtime import checkpoint
from earshot.session import session_settings
from tests.support.frames import CLUSTER_SETTINGS


def parametrize_query_results(*queries, on=("sample", "odd")):
    """Parametrize a test by query and dataset for the ``result`` and ``data_dir`` fixtures."""
    cases = [
        pytest.param(query, dataset, id=f"{query.__name__}-{dataset}")
        for dataset in on
        for query in queries
    ]
    return pytest.mark.parametrize("query, dataset", cases)


def run_selected_queries(spark, tests, dataset, data_dir):
    """Run the queries that the tests need on a dataset and return a completed future for each.

    On the edge-case ("odd") dataset, queries use the execution plans intended for large data.
    """
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    queries = dict.fromkeys(
        case["query"] for case in cases if case["dataset"] == dataset
    )

    def run(query):
        return checkpoint(query(spark, data_dir))

    settings = CLUSTER_SETTINGS if dataset == "odd" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run, query) for query in queries}
