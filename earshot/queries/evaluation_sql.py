"""Reference SQL for the queries in `earshot.queries.evaluation` that need no factor training."""

from collections.abc import Iterable

from earshot.queries.inputs_sql import (
    BEST_TRACKS_CTE,
    RATING_KEY_HASH,
    CURRENT_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    FACTOR_VECTORS_CTE,
    implicit_ratings_cte,
    lists,
    neighbors,
    predictions_cte,
    query,
)

_RMSE = "sqrt(avg(pow(rating - prediction, 2))) AS rmse"


def _union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({subquery})" for subquery in queries)


def _genre_agreement_sql(source: str) -> tuple[str, ...]:
    return (
        """
        genres AS (
            SELECT DISTINCT track_id, lower(trim(genre, ' ')) AS genre FROM track_genres
            WHERE trim(genre, ' ') != ''
        )""",
        """
        favourites AS (
            SELECT user_id, genre FROM cells JOIN genres USING (track_id) GROUP BY user_id, genre
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
        )""",
        f"""
        SELECT l.user_id, l.track_id, f.genre AS top_genre, g.genre IS NOT NULL AS agrees
        FROM {source} l LEFT JOIN favourites f USING (user_id)
        LEFT JOIN genres g ON g.track_id = l.track_id AND g.genre = f.genre""",
    )


HOLDOUT_ERROR = query(
    CURRENT_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    neighbors("train"),
    predictions_cte(),
    f"SELECT count(*) AS n_test, {_RMSE}, avg(abs(rating - prediction)) AS mae FROM predictions",
)

ERROR_BY_NEIGHBORS = query(
    CURRENT_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    neighbors("train"),
    _union_all(
        query(
            predictions_cte(k),
            f"SELECT {k} AS k, count(*) AS n_test, {_RMSE} FROM predictions",
        )
        for k in range(10, 121, 10)
    ),
)

ERROR_BY_SUPPORT = query(
    CURRENT_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    _union_all(
        query(
            neighbors("train", min_common=min_common),
            predictions_cte(),
            f"""
            SELECT {min_common} AS min_common, count(*) AS n_test,
                   count(*) FILTER (n_raters > 0) AS n_covered, {_RMSE}
            FROM predictions""",
        )
        for min_common in (5, 10, 20, 40)
    ),
)

ERROR_BY_FOLD = query(
    CURRENT_RATINGS_CTE,
    _union_all(
        query(
            f"train AS (SELECT * FROM cells WHERE {RATING_KEY_HASH} % 5 != {fold})",
            f"test AS (SELECT * FROM cells WHERE {RATING_KEY_HASH} % 5 = {fold})",
            neighbors("train"),
            predictions_cte(),
            f"SELECT {fold} AS fold, count(*) AS n_test, {_RMSE} FROM predictions",
        )
        for fold in range(5)
    ),
)

PRECISION_AND_RECALL = query(
    CURRENT_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    lists("train", unrated=True),
    """
    SELECT user_id, count(*) AS n_test, count(rank) AS n_hits,
           n_hits / 5 AS precision_at_5, n_hits / n_test AS recall_at_5
    FROM test LEFT JOIN train_lists USING (user_id, track_id) GROUP BY user_id""",
)

CATALOG_COVERAGE = query(
    CURRENT_RATINGS_CTE,
    lists("cells"),
    """
    SELECT track_id, count(rating) AS n_users, count(rank) AS n_lists,
           count(*) FILTER (rating IS NULL) AS n_new
    FROM cells FULL JOIN cells_lists USING (user_id, track_id) GROUP BY ALL""",
)

BACKTESTED_LISTS = query(
    implicit_ratings_cte("track_key", "played_at < '2024-06-01'"),
    lists("cells", unrated=True),
    """
    SELECT user_id AS user_key, rank, track_id AS track_key, score,
           EXISTS (SELECT 1 FROM plays p WHERE p.user_key = user_id AND p.track_key = track_id
                   AND played_at >= '2024-06-01') AS played_later
    FROM cells_lists""",
)

NEIGHBOR_GENRE_AGREEMENT = query(
    CURRENT_RATINGS_CTE, lists("cells"), *_genre_agreement_sql("cells_lists")
)

MODEL_GENRE_AGREEMENT = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    BEST_TRACKS_CTE,
    *_genre_agreement_sql("best_tracks"),
)
