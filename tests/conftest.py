import os

import pytest

from earshot.session import build_session, session_settings
from tests.support import odd_tables
from tests.support.batch import run_selected_queries
from tests.support.frames import CLUSTER_SETTINGS


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Allow two attempts per task so tests can inject a failure into the first.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        # Tests run many small plans once each, which is faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.earshot.tableBuckets": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("earshot tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    """Force small inputs to use the same query plans as large inputs."""
    with session_settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request):
    if request.param == "large plans":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(odd_tables.build_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request, dataset):
    return request.getfixturevalue(f"{dataset}_dir")


@pytest.fixture(scope="session")
def finished_queries():
    return {}


@pytest.fixture
def result(request, spark, finished_queries, query, dataset, data_dir):
    """Return the query's result; see `tests.support.batch.parametrize_query_results`."""
    if dataset not in finished_queries:
        finished_queries[dataset] = run_selected_queries(
            spark, request.session.items, dataset, data_dir
        )
    return finished_queries[dataset][query].result()
