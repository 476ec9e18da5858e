"""Test that every query runs on empty tables."""

from earshot.cli import get_available_queries
from tests.support.batch import parametrize_query_results

# Reports have a fixed row count even on empty input: one summary row, or one row for each
# setting or model compared.
FIXED_ROW_COUNTS = {
    "dataset_stats": 1,
    "reconstruction_rmse": 1,
    "holdout_rmse": 1,
    "blend_predictions": 1,
    "release_model_job": 2,
    "compare_models_holdout": 3,
    "als_parameter_sweep": 4,
    "knn_support_sweep": 4,
    "knn_cross_validation": 5,
    "knn_sweep": 12,
}


@parametrize_query_results(*get_available_queries().values(), on=["empty"])
def test_query_on_empty_tables(result, query):
    actual = result.collect()
    assert len(actual) == FIXED_ROW_COUNTS.get(query.__name__, 0)
    for row in actual:
        assert all(
            value is None for column, value in row.asDict().items() if "rmse" in column
        )
