"""Reference SQL for the queries in `earshot.queries.factors` that need no matrix inversion."""

from earshot.queries.inputs_sql import (
    BEST_TRACKS_CTE,
    CURRENT_RATINGS_CTE,
    DOT_PRODUCT,
    MODEL_SCORES_CTE,
    VALID_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    md5_hash32_sql,
    query,
)

STARTING_FACTORS = query(
    VALID_RATINGS_CTE,
    "slots AS (SELECT DISTINCT track_id, unnest(range(15))::INT AS factor FROM usable)",
    f"""
    SELECT *, ({md5_hash32_sql("'als:42:' || track_id || ':' || factor")} + 0.5) / pow(2, 32) AS value
    FROM slots""",
)

MODEL_PREDICTIONS = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    f"""
    SELECT user_id, track_id, rating, {DOT_PRODUCT} AS prediction
    FROM cells JOIN user_vectors USING (user_id) JOIN track_vectors USING (track_id)""",
)

RECONSTRUCTION_ERROR = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    MODEL_SCORES_CTE,
    """
    SELECT (SELECT count(*) FROM user_vectors) AS n_users,
           (SELECT count(*) FROM track_vectors) AS n_tracks,
           count(rating) AS n_rated,
           sqrt(avg(pow(coalesce(rating, 0) - score, 2))) AS rmse_all,
           sqrt(avg(pow(rating - score, 2))) AS rmse_rated
    FROM model_scores""",
)

NAMED_BEST_TRACKS = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    BEST_TRACKS_CTE,
    "names AS (SELECT track_id, arg_min(song, row_id) AS song FROM usable GROUP BY ALL)",
    "SELECT user_id, track_id, song, score, seen FROM best_tracks LEFT JOIN names USING (track_id)",
)

REQUESTED_BEST_TRACKS = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    BEST_TRACKS_CTE,
    "SELECT user_id, track_id, score FROM best_tracks SEMI JOIN rec_requests USING (user_id)",
)
