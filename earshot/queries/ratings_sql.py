"""DuckDB reference SQL for the queries in `earshot.queries.ratings`."""

from earshot.queries.inputs_sql import (
    CURRENT_RATINGS_CTE,
    IS_VALID_RATING,
    TRAIN_TEST_SPLIT_CTE,
    UPDATED_RATINGS_CTE,
    VALID_RATINGS_CTE,
    query,
    rating_bin_sql,
)

_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 6)


def _unquote_field_sql(field: str) -> str:
    return (
        f"""if(f.{field} LIKE '"%', replace(f.{field}[2:-2], '""', '"'), f.{field})"""
    )


def _parse_integer_sql(field: str, data_type: str = "BIGINT") -> str:
    return f"""CASE WHEN regexp_full_match({_unquote_field_sql(field)}, ' *[+-]?[0-9]+ *')
        THEN try_cast({_unquote_field_sql(field)} AS {data_type}) END AS {field}"""


PARSED_RATINGS_CTE = f"""
records AS (
    SELECT line_no, regexp_extract(line, '^{_CSV_RECORD_PATTERN}$',
        ['row_id', 'song', 'play_count', 'user_id', 'track_id', 'rating']) AS f
    FROM rating_lines
),
typed AS (
    SELECT line_no, {_parse_integer_sql("row_id")}, nullif({_unquote_field_sql("song")}, '') AS song,
           {_parse_integer_sql("play_count")}, {_parse_integer_sql("user_id")}, {_parse_integer_sql("track_id")},
           {_parse_integer_sql("rating", "INT")}
    FROM records
),
file_rows AS (SELECT * FROM typed WHERE {IS_VALID_RATING}),
usable AS (SELECT line_no AS row_id, song, user_id, track_id, rating FROM file_rows)"""

LOADED_RATINGS = query(PARSED_RATINGS_CTE, "SELECT * EXCLUDE (line_no) FROM file_rows")

EXPORTED_RECORDS = r"""
    SELECT row_id,
           concat(row_id, ',',
                  CASE WHEN regexp_matches(song, '[,"\r\n]')
                       THEN '"' || replace(song, '"', '""') || '"' ELSE song END,
                  ',', play_count, ',', user_id, ',', track_id, ',', rating) AS line
    FROM ratings"""

RATING_QUALITY_ISSUES = query(
    VALID_RATINGS_CTE,
    f"""
    SELECT row_id, 'missing_field' AS problem, user_id, track_id, rating FROM ratings
    WHERE NOT ({IS_VALID_RATING})
    UNION ALL SELECT row_id, 'out_of_range', user_id, track_id, rating FROM usable
    WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT row_id, 'superseded', user_id, track_id, rating FROM usable
    QUALIFY row_id < max(row_id) OVER (PARTITION BY user_id, track_id)
    UNION ALL SELECT row_id, 'count_mismatch', user_id, track_id, rating FROM usable
    WHERE play_count IS NOT NULL QUALIFY rating != {rating_bin_sql("user_id")}""",
)

DEDUPED_RATINGS = query(
    VALID_RATINGS_CTE,
    """
    SELECT user_id, track_id, arg_max(rating, row_id) AS rating, max(row_id) AS row_id,
           count(*) AS n_rows
    FROM usable GROUP BY ALL""",
)

TRACK_CATALOG = query(
    VALID_RATINGS_CTE,
    """
    SELECT track_id, arg_min(song, row_id) AS first_song, arg_max(song, row_id) AS last_song,
           count(DISTINCT song) AS n_labels, count(DISTINCT user_id) AS n_users
    FROM usable GROUP BY ALL""",
)

DATASET_STATS = query(
    VALID_RATINGS_CTE,
    """
    SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings,
           count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks,
           count(DISTINCT (user_id, track_id)) AS n_cells,
           n_cells / nullif(n_users * n_tracks, 0) AS density
    FROM usable""",
)

USER_MEANS = query(
    CURRENT_RATINGS_CTE,
    "SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM cells GROUP BY 1",
)

USER_PROFILES = query(
    CURRENT_RATINGS_CTE,
    """
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           list(track_id ORDER BY track_id) AS track_ids, list(rating ORDER BY track_id) AS ratings
    FROM cells GROUP BY ALL""",
)

UPDATED_CELLS_IN_GRID = query(
    CURRENT_RATINGS_CTE,
    UPDATED_RATINGS_CTE,
    """
    SELECT user_id, track_id, coalesce(old_rating, 0)::DOUBLE AS rating,
           coalesce(old_rating, 0) >= 1 AS seen
    FROM updated WHERE updated_at IS NOT NULL""",
)

SPLIT_RATINGS = query(
    CURRENT_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    "SELECT *, 'train' AS subset FROM train UNION ALL SELECT *, 'test' FROM test",
)

UPSERTED_RATINGS = query(
    CURRENT_RATINGS_CTE, UPDATED_RATINGS_CTE, "SELECT * FROM updated"
)

K_CORE_RATINGS = query(
    VALID_RATINGS_CTE,
    """
    passes (pass, row_id, user_id, track_id, shrank) AS (
        SELECT 0, max(row_id), user_id, track_id, true FROM usable GROUP BY user_id, track_id
        UNION ALL
        SELECT pass + 1, row_id, user_id, track_id, bool_or(is_short) OVER ()
        FROM (
            SELECT *, least(count(*) OVER (PARTITION BY user_id),
                            count(*) OVER (PARTITION BY track_id)) < 10 AS is_short
            FROM passes WHERE shrank)
        QUALIFY NOT is_short
    )""",
    "FROM ratings WHERE row_id IN (SELECT row_id FROM passes WHERE NOT shrank)",
)
