"""DuckDB reference SQL for the final tables of the queries in `earshot.queries.streams`."""

from earshot.queries.inputs_sql import (
    BEST_TRACKS_CTE,
    CURRENT_RATINGS_CTE,
    DOT_PRODUCT,
    IS_VALID_RATING,
    MODEL_SCORES_CTE,
    PARSED_LOG_CTE,
    UPDATED_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    clean_plays_cte,
    query,
    rank_by_sql,
)

_HAS_PLAY_KEY = (
    "user_key IS NOT NULL AND played_at IS NOT NULL AND track_key IS NOT NULL"
)

INGESTED_PLAYS = query(
    PARSED_LOG_CTE,
    clean_plays_cte("logged"),
    r"""
    SELECT user_key,
           CASE WHEN regexp_full_match(played_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(played_at, '%Y-%m-%dT%H:%M:%SZ') END AS played_at,
           track_key, song
    FROM cleaned""",
)

DISTINCT_PLAYS = (
    f"SELECT DISTINCT user_key, played_at, track_key FROM plays WHERE {_HAS_PLAY_KEY}"
)

WEEKLY_CHART = query(
    f"""
    totals AS (
        SELECT date_trunc('week', played_at)::DATE AS week_start, track_key,
               count(*) AS n_plays, count(DISTINCT user_key) AS n_listeners
        FROM plays WHERE {_HAS_PLAY_KEY} GROUP BY ALL
    )""",
    """
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, track_key)::INT rank,
           track_key, n_plays, n_listeners
    FROM totals QUALIFY rank <= 10""",
)

UPDATED_USER_MEANS = query(
    CURRENT_RATINGS_CTE,
    UPDATED_RATINGS_CTE,
    "SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM updated GROUP BY ALL",
)

DAILY_MODEL_ERROR = query(
    FACTOR_VECTORS_CTE,
    f"""
    SELECT updated_at::DATE AS day, count(*) AS n_updates, count({DOT_PRODUCT}) AS n_scored,
           sqrt(avg(pow(rating - {DOT_PRODUCT}, 2))) AS rmse
    FROM (SELECT DISTINCT * FROM rating_updates WHERE {IS_VALID_RATING})
    LEFT JOIN user_vectors USING (user_id) LEFT JOIN track_vectors USING (track_id)
    GROUP BY ALL""",
)

ANSWERED_REQUESTS = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    BEST_TRACKS_CTE,
    """
    SELECT request_id, requested_at, user_id, track_id, score
    FROM (SELECT DISTINCT * FROM rec_requests) LEFT JOIN best_tracks USING (user_id)""",
)

SERVED_TRACKS_WITH_CONVERSIONS = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    MODEL_SCORES_CTE,
    f"""
    served AS (
        SELECT user_id, {rank_by_sql("score")}, track_id FROM model_scores
        WHERE rating IS NULL AND user_id IN (SELECT user_id FROM rec_requests) QUALIFY rank <= 5
    )""",
    """
    SELECT request_id, rank, r.user_id, s.track_id,
           EXISTS (SELECT 1 FROM rating_updates u
                   WHERE u.user_id = r.user_id AND u.track_id = s.track_id AND u.rating IS NOT NULL
                     AND updated_at BETWEEN requested_at AND requested_at + INTERVAL 7 DAY)
               AS taken_up
    FROM (SELECT DISTINCT * FROM rec_requests) r JOIN served s ON s.user_id = r.user_id""",
)
