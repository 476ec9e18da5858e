"""Check that each query with a reference SQL definition returns the same rows as that SQL."""

from earshot.queries import (
    evaluation,
    evaluation_sql,
    factors,
    factors_sql,
    insights,
    insights_sql,
    neighbors,
    neighbors_sql,
    preparation,
    preparation_sql,
    ratings,
    ratings_sql,
    streams,
    streams_sql,
)
from tests.support.batch import parametrize_query_results
from tests.support.frames import assert_same_rows, run_duckdb_query

SQL_DEFINITIONS = {
    preparation.load_play_log: preparation_sql.LOADED_PLAYS,
    preparation.play_log_quality_report: preparation_sql.LOG_QUALITY_REPORT,
    preparation.prepare_ratings_job: preparation_sql.RATINGS_FROM_LOG,
    preparation.recover_track_keys: preparation_sql.RECOVERED_KEYS,
    insights.session_next_tracks: insights_sql.NEXT_TRACKS,
    preparation.drop_incomplete: preparation_sql.COMPLETE_PLAYS,
    preparation.clean_plays: preparation_sql.CLEAN_PLAYS,
    preparation.play_counts: preparation_sql.PLAY_COUNTS,
    preparation.bin_ratings: preparation_sql.BINNED_COUNTS,
    preparation.encode_ids: preparation_sql.ID_DICTIONARIES,
    preparation.extend_id_dictionaries: preparation_sql.EXTENDED_ID_DICTIONARIES,
    preparation.ratings_from_plays: preparation_sql.RATINGS_FROM_PLAYS,
    preparation.refresh_ratings_by_month: preparation_sql.MONTHLY_RATING_CHANGES,
    ratings.load_ratings_file: ratings_sql.LOADED_RATINGS,
    ratings.export_ratings_file: ratings_sql.EXPORTED_RECORDS,
    ratings.prune_ratings_job: ratings_sql.K_CORE_RATINGS,
    ratings.validate_ratings: ratings_sql.RATING_QUALITY_ISSUES,
    ratings.dedupe_ratings: ratings_sql.DEDUPED_RATINGS,
    ratings.track_catalog: ratings_sql.TRACK_CATALOG,
    ratings.dataset_stats: ratings_sql.DATASET_STATS,
    ratings.user_means: ratings_sql.USER_MEANS,
    ratings.user_profiles: ratings_sql.USER_PROFILES,
    ratings.rating_grid: ratings_sql.UPDATED_CELLS_IN_GRID,
    ratings.split_ratings: ratings_sql.SPLIT_RATINGS,
    ratings.upsert_ratings: ratings_sql.UPSERTED_RATINGS,
    neighbors.knn_recommend_job: neighbors_sql.NAMED_RECOMMENDATIONS_FROM_FILE,
    neighbors.play_log_to_knn_recs: neighbors_sql.NAMED_RECOMMENDATIONS_FROM_LOG,
    neighbors.co_ratings: neighbors_sql.CO_RATINGS,
    neighbors.user_similarity: neighbors_sql.SIMILAR_PAIRS,
    neighbors.similarity_graph: neighbors_sql.SIMILARITY_GRAPH,
    neighbors.top_neighbors: neighbors_sql.USER_NEIGHBORS,
    neighbors.track_neighbors: neighbors_sql.TRACK_NEIGHBORS,
    neighbors.knn_predict: neighbors_sql.HELD_OUT_PREDICTIONS,
    neighbors.knn_recommend_two_neighbors: neighbors_sql.TWO_NEIGHBOR_RECOMMENDATIONS,
    neighbors.knn_recommend_unseen: neighbors_sql.UNSEEN_RECOMMENDATIONS,
    neighbors.knn_recommend_requested: neighbors_sql.REQUESTED_RECOMMENDATIONS,
    neighbors.knn_recommend_updated: neighbors_sql.REQUESTED_RECOMMENDATIONS_AFTER_UPDATES,
    neighbors.item_knn_recommend: neighbors_sql.ITEM_BASED_RECOMMENDATIONS,
    neighbors.artist_recommend: neighbors_sql.ARTIST_RECOMMENDATIONS,
    neighbors.hybrid_recommend: neighbors_sql.HYBRID_RECOMMENDATIONS,
    neighbors.popular_fallback: neighbors_sql.POPULARITY_RECOMMENDATIONS,
    neighbors.publish_listener_lists_job: neighbors_sql.RECOMMENDATIONS_WITH_FALLBACK,
    neighbors.refresh_user_similarity: neighbors_sql.AFFECTED_PAIRS,
    neighbors.publish_recommendation_changes: neighbors_sql.RECOMMENDATION_CHANGES,
    factors.init_factors: factors_sql.STARTING_FACTORS,
    factors.als_predict: factors_sql.MODEL_PREDICTIONS,
    factors.reconstruction_rmse: factors_sql.RECONSTRUCTION_ERROR,
    factors.als_recommend_saved_model: factors_sql.NAMED_BEST_TRACKS,
    factors.als_recommend_requested: factors_sql.REQUESTED_BEST_TRACKS,
    evaluation.holdout_rmse: evaluation_sql.HOLDOUT_ERROR,
    evaluation.knn_sweep: evaluation_sql.ERROR_BY_NEIGHBORS,
    evaluation.knn_support_sweep: evaluation_sql.ERROR_BY_SUPPORT,
    evaluation.knn_cross_validation: evaluation_sql.ERROR_BY_FOLD,
    evaluation.knn_ranking_quality: evaluation_sql.PRECISION_AND_RECALL,
    evaluation.recommendation_coverage: evaluation_sql.CATALOG_COVERAGE,
    evaluation.next_month_backtest: evaluation_sql.BACKTESTED_LISTS,
    evaluation.genre_agreement_knn: evaluation_sql.NEIGHBOR_GENRE_AGREEMENT,
    evaluation.genre_agreement_als: evaluation_sql.MODEL_GENRE_AGREEMENT,
    insights.neighbor_communities: insights_sql.COMMUNITIES,
    streams.stream_ingest_play_log: streams_sql.INGESTED_PLAYS,
    streams.stream_ratings: preparation_sql.BINNED_COUNTS,
    streams.stream_dedupe_plays: streams_sql.DISTINCT_PLAYS,
    streams.stream_weekly_top_tracks: streams_sql.WEEKLY_CHART,
    streams.stream_user_means: streams_sql.UPDATED_USER_MEANS,
    streams.stream_model_error: streams_sql.DAILY_MODEL_ERROR,
    streams.stream_serve_requests: streams_sql.ANSWERED_REQUESTS,
    streams.stream_recommendation_uptake: streams_sql.SERVED_TRACKS_WITH_CONVERSIONS,
}


@parametrize_query_results(*SQL_DEFINITIONS)
def test_query_matches_reference_sql(result, query, data_dir):
    expected = run_duckdb_query(SQL_DEFINITIONS[query], data_dir)
    assert len(expected) > 0
    assert_same_rows(result, expected)
