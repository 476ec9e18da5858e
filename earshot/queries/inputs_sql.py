"""Shared common table expressions (CTEs), in DuckDB's dialect, for the reference queries.

They favor clarity over scalability and use brute-force all-pairs joins.
"""

from __future__ import annotations

from earshot.sources.play_log import MISSING_MARKERS


def query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def md5_hash32_sql(expr: str) -> str:
    """Return SQL for the first 32 bits of the MD5 hash of ``expr``, as an integer."""
    return f"('0x' || left(md5({expr}), 8))::BIGINT"


RATING_KEY_HASH = md5_hash32_sql("'42:' || user_id || ':' || track_id")
IS_VALID_RATING = "user_id IS NOT NULL AND track_id IS NOT NULL AND rating IS NOT NULL"

VALID_RATINGS_CTE = f"usable AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"

LATEST_RATINGS_CTE = """
cells AS (
    SELECT user_id, track_id, arg_max(rating, row_id) AS rating FROM usable GROUP BY ALL
)"""

CURRENT_RATINGS_CTE = f"{VALID_RATINGS_CTE},{LATEST_RATINGS_CTE}"

TRAIN_TEST_SPLIT_CTE = f"""
train AS (SELECT * FROM cells WHERE {RATING_KEY_HASH} % 10 < 7),
test AS (SELECT * FROM cells WHERE {RATING_KEY_HASH} % 10 >= 7)"""

UPDATED_RATINGS_CTE = f"""
latest AS (
    SELECT * FROM rating_updates WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, track_id ORDER BY updated_at DESC, update_id DESC) = 1
),
updated AS (
    SELECT user_id, track_id, coalesce(latest.rating, cells.rating) AS rating,
           cells.rating AS old_rating, updated_at
    FROM cells FULL JOIN latest USING (user_id, track_id)
)"""

_IS_VALID_VECTOR = (
    "len(features) = 15 AND len(list_filter(features, lambda x: isfinite(x))) = 15"
)

FACTOR_VECTORS_CTE = f"""
user_vectors AS (SELECT user_id, features AS x FROM user_factors WHERE {_IS_VALID_VECTOR}),
track_vectors AS (SELECT track_id, features AS y FROM track_factors WHERE {_IS_VALID_VECTOR})"""

DOT_PRODUCT = "(" + " + ".join(f"x[{i}] * y[{i}]" for i in range(1, 16)) + ")"

MODEL_SCORES_CTE = f"""
model_scores AS NOT MATERIALIZED (
    SELECT user_id, track_id, score, rating, coalesce(rating >= 1, false)::INT AS seen
    FROM (SELECT user_id, track_id, {DOT_PRODUCT} AS score FROM user_vectors, track_vectors)
    LEFT JOIN cells USING (user_id, track_id)
)"""

BEST_TRACKS_CTE = f"""{MODEL_SCORES_CTE},
best_tracks AS (
    SELECT user_id,
           unnest(arg_min({{track_id: track_id, score: score, seen: seen}},
                          (-round(score - 5 * seen, 9), track_id)))
    FROM model_scores GROUP BY user_id
)"""

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))

PARSED_LOG_CTE = f"""
split_lines AS (
    SELECT file_name, list_transform(
        string_split(line, chr(9)), lambda v: CASE WHEN v NOT IN ({_MISSING_MARKERS_SQL}) THEN v END) AS f
    FROM play_log_lines
),
parsed_lines AS (
    SELECT file_name, len(f) = 6 AS well_formed, f[1] AS user_key, f[2] AS played_at,
           f[3] AS artist_key, f[4] AS artist_name, f[5] AS track_key, f[6] AS track_name
    FROM split_lines
),
logged AS (SELECT * EXCLUDE (file_name, well_formed) FROM parsed_lines WHERE well_formed)"""


def clean_plays_cte(source: str) -> str:
    """Build the ``cleaned`` CTE: the valid plays in ``source`` with a ``song`` label."""
    return rf"""
    cleaned AS (
        SELECT *, track_name || ' :by ' || artist_name AS song
        FROM (
            SELECT * REPLACE (
                regexp_replace(artist_name, '[^\x00-\x7F]', '', 'g') AS artist_name,
                regexp_replace(track_name, '[^\x00-\x7F]', '', 'g') AS track_name)
            FROM {source})
        WHERE user_key IS NOT NULL AND track_key IS NOT NULL
          AND artist_name != '' AND track_name != ''
    )"""


PLAY_COUNTS_CTE = """
counts AS (SELECT user_key, track_key, song, count(*) AS play_count FROM cleaned GROUP BY ALL)"""


def rating_bin_sql(partition_by: str) -> str:
    """Return SQL that bins ``play_count`` into a 1-5 rating using its partition's min and max."""
    lo, hi = (
        f"{agg}(play_count) OVER (PARTITION BY {partition_by})"
        for agg in ("min", "max")
    )
    return f"""CASE WHEN {lo} = {hi} THEN 3
        ELSE greatest(1, ceil(5 * (play_count - {lo}) / ({hi} - {lo}))) END::INT"""


def ratings_from_plays_cte(source: str) -> str:
    """Build the ``usable`` CTE: ratings file rows derived from plays in ``source``, with raw keys."""
    return f"""{clean_plays_cte(source)},{PLAY_COUNTS_CTE},
    usable AS (
        SELECT row_number() OVER (ORDER BY user_key, track_key, song) - 1 AS row_id,
               song, play_count,
               dense_rank() OVER (ORDER BY user_key) - 1 AS user_id,
               dense_rank() OVER (ORDER BY track_key) - 1 AS track_id,
               {rating_bin_sql("user_key")} AS rating, user_key, track_key
        FROM counts
    )"""


def implicit_ratings_cte(item_col: str, condition: str = "true") -> str:
    """Build the ``cells`` CTE: binned play counts per user and ``item_col``, with raw keys as ids."""
    return f"""
    cells AS (
        SELECT user_id, track_id, {rating_bin_sql("user_id")} AS rating
        FROM (SELECT user_key AS user_id, {item_col} AS track_id, count(*) AS play_count FROM plays
              WHERE user_key IS NOT NULL AND {item_col} IS NOT NULL AND {condition} GROUP BY ALL)
    )"""


def neighbors(source: str, k: int = 200, min_common: int = 10) -> str:
    """Build ``<source>_edges`` (similar pairs, both directions) and ``<source>_neighbors`` (top k)."""
    return f"""
    {source}_edges AS (
        SELECT a.user_id, b.user_id AS neighbor_id,
               coalesce(sum(a.rating * b.rating) / nullif(
                   sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)), 0), 0)
                   AS similarity,
               count(*) AS n_common
        FROM {source} a JOIN {source} b ON a.track_id = b.track_id AND a.user_id != b.user_id
        GROUP BY a.user_id, b.user_id HAVING count(*) >= {min_common}
    ),
    {source}_neighbors AS (
        SELECT user_id,
               row_number() OVER (
                   PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INT
                   AS rank,
               neighbor_id, similarity, n_common
        FROM {source}_edges QUALIFY rank <= {k}
    )"""


def rank_by_sql(score_expr: str) -> str:
    """Return SQL for a ``rank`` column that orders each user's tracks by descending score."""
    order_by = f"round({score_expr}, 9) DESC, track_id"
    return f"row_number() OVER (PARTITION BY user_id ORDER BY {order_by})::INT AS rank"


def lists(source: str, k: int = 200, n: int = 5, unrated: bool = False) -> str:
    """Build the ``<source>_lists`` CTE: each user's top ``n`` tracks, scored by ``k`` neighbors."""
    return f"""{neighbors(source, k)},
    {source}_scores AS (
        SELECT n.user_id, r.track_id, sum(similarity * rating) / sum(similarity) AS score,
               count(*) AS n_raters, arg_min(neighbor_id, rank) AS nearest_rater_id
        FROM {source}_neighbors n JOIN {source} r ON r.user_id = n.neighbor_id
        GROUP BY n.user_id, r.track_id HAVING sum(similarity) != 0
    ),
    {source}_lists AS (
        SELECT user_id, {rank_by_sql("score")}, track_id, score, n_raters, nearest_rater_id
        FROM {source}_scores {f"ANTI JOIN {source} USING (user_id, track_id)" if unrated else ""}
        QUALIFY rank <= {n}
    )"""


def predictions_cte(k: int = 200) -> str:
    """Build the ``predictions`` CTE: ``test`` ratings predicted by the top ``k`` ``train_neighbors``."""
    return f"""
    means AS (SELECT user_id, avg(rating) AS mean FROM train GROUP BY ALL),
    shifts AS (
        SELECT t.user_id, t.track_id, count(*) AS n_raters,
               sum(similarity * (r.rating - mean)) / nullif(sum(abs(similarity)), 0) AS shift
        FROM test t
        JOIN train_neighbors n ON n.user_id = t.user_id AND n.rank <= {k}
        JOIN train r ON r.user_id = n.neighbor_id AND r.track_id = t.track_id
        JOIN means m ON m.user_id = n.neighbor_id
        GROUP BY t.user_id, t.track_id
    ),
    predictions AS (
        SELECT user_id, track_id, rating, coalesce(mean, 0) + coalesce(shift, 0) AS prediction,
               coalesce(n_raters, 0) AS n_raters
        FROM test LEFT JOIN means USING (user_id) LEFT JOIN shifts USING (user_id, track_id)
    )"""
