"""DuckDB reference SQL for the queries in `earshot.queries.preparation`."""

from earshot.queries.inputs_sql import (
    PLAY_COUNTS_CTE,
    PARSED_LOG_CTE,
    clean_plays_cte,
    ratings_from_plays_cte,
    query,
    rating_bin_sql,
)

_SELECT_RATINGS_FILE_COLUMNS = "SELECT * EXCLUDE (user_key, track_key) FROM usable"

LOADED_PLAYS = query(PARSED_LOG_CTE, "SELECT * FROM logged")

LOG_QUALITY_REPORT = query(
    PARSED_LOG_CTE,
    r"""
    SELECT file_name,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN user_key || artist_name || track_key || track_name IS NULL THEN 'incomplete'
                WHEN regexp_matches(artist_name, '[\x00-\x7F]')
                 AND regexp_matches(track_name, '[\x00-\x7F]') THEN 'kept'
                ELSE 'no_ascii_name' END AS outcome,
           count(*) AS n_lines,
           count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
    FROM parsed_lines GROUP BY file_name, outcome""",
)

RATINGS_FROM_LOG = query(
    PARSED_LOG_CTE, ratings_from_plays_cte("logged"), _SELECT_RATINGS_FILE_COLUMNS
)

RATINGS_FROM_PLAYS = query(
    ratings_from_plays_cte("plays"), _SELECT_RATINGS_FILE_COLUMNS
)

COMPLETE_PLAYS = """
    SELECT user_key, track_key, artist_name, track_name FROM plays
    WHERE user_key || track_key || artist_name || track_name IS NOT NULL"""

CLEAN_PLAYS = query(
    clean_plays_cte("plays"),
    "SELECT user_key, track_key, artist_name, track_name, song FROM cleaned",
)

PLAY_COUNTS = query(clean_plays_cte("plays"), PLAY_COUNTS_CTE, "SELECT * FROM counts")

BINNED_COUNTS = query(
    clean_plays_cte("plays"),
    PLAY_COUNTS_CTE,
    f"SELECT *, {rating_bin_sql('user_key')} AS rating FROM counts",
)

ID_DICTIONARIES = query(
    clean_plays_cte("plays"),
    """
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY raw_key) - 1 AS id
    FROM (SELECT 'user' AS kind, user_key AS raw_key FROM cleaned
          UNION SELECT 'track', track_key FROM cleaned)""",
)

EXTENDED_ID_DICTIONARIES = query(
    """
    keys AS (
        SELECT kind, raw_key, bool_and(coalesce(played_at >= '2024-06-01', false)) AS is_new
        FROM (SELECT 'user' AS kind, user_key AS raw_key, played_at FROM plays
              UNION ALL SELECT 'track', track_key, played_at FROM plays)
        WHERE raw_key IS NOT NULL GROUP BY ALL
    )""",
    """
    SELECT kind, raw_key,
           row_number() OVER (PARTITION BY kind ORDER BY is_new, raw_key) - 1 AS id, is_new
    FROM keys""",
)

MONTHLY_RATING_CHANGES = query(
    clean_plays_cte("plays"),
    "months AS (SELECT DISTINCT date_trunc('month', played_at)::DATE AS month FROM cleaned)",
    """
    running AS (
        SELECT month, user_key, track_key, song, count(*) AS play_count
        FROM months JOIN cleaned ON date_trunc('month', played_at) <= month GROUP BY ALL
    )""",
    f"rated AS (SELECT *, {rating_bin_sql('month, user_key')} AS rating FROM running)",
    """
    SELECT month, user_key, track_key, song, play_count,
           lag(rating) OVER (PARTITION BY user_key, track_key, song ORDER BY month) AS old_rating,
           rating
    FROM rated QUALIFY rating IS DISTINCT FROM old_rating""",
)

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

RECOVERED_KEYS = f"""
SELECT translate(trim(artist_name, ' '), {_LOWERCASE_TRANSLATE_ARGS}) AS artist,
       translate(trim(track_name, ' '), {_LOWERCASE_TRANSLATE_ARGS}) AS title,
       count(*) - count(plays.track_key) AS n_plays,
       count(DISTINCT plays.track_key) AS n_candidates,
       CASE n_candidates WHEN 0 THEN 'name:' || md5(artist || chr(9) || title)
                         WHEN 1 THEN min(plays.track_key) END AS track_key
FROM plays WHERE artist != '' AND title != '' GROUP BY artist, title HAVING n_plays > 0"""
