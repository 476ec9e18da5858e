"""DuckDB reference SQL for the queries in `earshot.queries.neighbors`."""

from earshot.queries.inputs_sql import (
    CURRENT_RATINGS_CTE,
    DOT_PRODUCT,
    LATEST_RATINGS_CTE,
    PARSED_LOG_CTE,
    TRAIN_TEST_SPLIT_CTE,
    UPDATED_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    implicit_ratings_cte,
    lists,
    neighbors,
    ratings_from_plays_cte,
    predictions_cte,
    query,
    rank_by_sql,
)
from earshot.queries.ratings_sql import PARSED_RATINGS_CTE

_TRANSPOSED_RATINGS_CTE = (
    "flipped AS (SELECT track_id AS user_id, user_id AS track_id, rating FROM cells)"
)

NAMED_RECOMMENDATIONS_FROM_FILE = query(
    PARSED_RATINGS_CTE,
    LATEST_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    lists("train"),
    "names AS (SELECT track_id, arg_max_null(song, row_id) AS song FROM usable GROUP BY ALL)",
    "SELECT user_id, rank, track_id, song, score FROM train_lists JOIN names USING (track_id)",
)

NAMED_RECOMMENDATIONS_FROM_LOG = query(
    PARSED_LOG_CTE,
    ratings_from_plays_cte("logged"),
    LATEST_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    lists("train"),
    "names AS (SELECT track_id, track_key, arg_max(song, row_id) AS song FROM usable GROUP BY ALL)",
    """
    SELECT user_key, rank, track_key, song, score
    FROM train_lists JOIN names USING (track_id)
    JOIN (SELECT DISTINCT user_id, user_key FROM usable) USING (user_id)""",
)

CO_RATINGS = query(
    CURRENT_RATINGS_CTE,
    """
    SELECT a.user_id AS user_a, b.user_id AS user_b, a.track_id,
           a.rating AS rating_a, b.rating AS rating_b
    FROM cells a JOIN cells b ON a.track_id = b.track_id AND a.user_id < b.user_id
    QUALIFY count(*) OVER (PARTITION BY user_a, user_b) >= 10""",
)

SIMILAR_PAIRS = query(
    CURRENT_RATINGS_CTE,
    neighbors("cells"),
    """
    SELECT user_id AS user_a, neighbor_id AS user_b, similarity, n_common FROM cells_edges
    WHERE user_id < neighbor_id""",
)

SIMILARITY_GRAPH = query(
    CURRENT_RATINGS_CTE, neighbors("cells"), "SELECT * FROM cells_edges"
)

USER_NEIGHBORS = query(
    CURRENT_RATINGS_CTE, neighbors("cells"), "SELECT * FROM cells_neighbors"
)

TRACK_NEIGHBORS = query(
    CURRENT_RATINGS_CTE,
    _TRANSPOSED_RATINGS_CTE,
    neighbors("flipped", k=20),
    "SELECT * RENAME (user_id AS track_id) FROM flipped_neighbors",
)

HELD_OUT_PREDICTIONS = query(
    CURRENT_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    neighbors("train"),
    predictions_cte(),
    "SELECT * FROM predictions",
)

TWO_NEIGHBOR_RECOMMENDATIONS = query(
    CURRENT_RATINGS_CTE,
    TRAIN_TEST_SPLIT_CTE,
    lists("train", k=2),
    "SELECT user_id, rank, track_id, score FROM train_lists",
)

UNSEEN_RECOMMENDATIONS = query(
    CURRENT_RATINGS_CTE, lists("cells", unrated=True), "SELECT * FROM cells_lists"
)

REQUESTED_RECOMMENDATIONS = query(
    CURRENT_RATINGS_CTE,
    lists("cells"),
    "names AS (SELECT track_id, arg_max(song, row_id) AS song FROM usable GROUP BY ALL)",
    """
    SELECT user_id, rank, track_id, song, score FROM cells_lists JOIN names USING (track_id)
    WHERE user_id IN (SELECT user_id FROM rec_requests)""",
)

REQUESTED_RECOMMENDATIONS_AFTER_UPDATES = query(
    CURRENT_RATINGS_CTE,
    UPDATED_RATINGS_CTE,
    lists("updated", unrated=True),
    "SELECT * FROM updated_lists WHERE user_id IN (SELECT user_id FROM rec_requests)",
)

ITEM_BASED_RECOMMENDATIONS = query(
    CURRENT_RATINGS_CTE,
    _TRANSPOSED_RATINGS_CTE,
    neighbors("flipped", k=20),
    """
    scores AS (
        SELECT r.user_id, n.user_id AS track_id, sum(similarity * rating) / sum(similarity) AS score
        FROM flipped_neighbors n JOIN cells r ON r.track_id = n.neighbor_id
        GROUP BY r.user_id, n.user_id HAVING sum(similarity) != 0
    )""",
    f"""
    SELECT user_id, {rank_by_sql("score")}, track_id, score
    FROM scores ANTI JOIN cells USING (user_id, track_id) QUALIFY rank <= 5""",
)

ARTIST_RECOMMENDATIONS = query(
    implicit_ratings_cte("artist_key"),
    lists("cells", unrated=True),
    "SELECT user_id AS user_key, rank, track_id AS artist_key, score FROM cells_lists",
)

HYBRID_RECOMMENDATIONS = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    lists("cells", n=50, unrated=True),
    f"""
    candidates AS (
        SELECT user_id, track_id, score, {DOT_PRODUCT} AS model_score
        FROM cells_lists JOIN user_vectors USING (user_id) JOIN track_vectors USING (track_id)
    )""",
    f"""
    SELECT user_id, {rank_by_sql("model_score")}, track_id, score, model_score
    FROM candidates QUALIFY rank <= 5""",
)

POPULARITY_RECOMMENDATIONS = query(
    CURRENT_RATINGS_CTE,
    "audiences AS (SELECT track_id, count(*) AS n_users FROM cells GROUP BY ALL)",
    """
    cold AS (
        SELECT user_id FROM cells UNION SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL
        EXCEPT SELECT user_id FROM cells GROUP BY ALL HAVING count(*) >= 10
    )""",
    f"""
    SELECT user_id, {rank_by_sql("n_users")}, track_id, n_users
    FROM (SELECT * FROM cold, audiences) ANTI JOIN cells USING (user_id, track_id)
    QUALIFY rank <= 5""",
)

AFFECTED_PAIRS = query(
    CURRENT_RATINGS_CTE,
    UPDATED_RATINGS_CTE,
    neighbors("cells"),
    neighbors("updated"),
    """
    touched AS (
        SELECT DISTINCT a.user_id, b.user_id AS neighbor_id
        FROM updated a JOIN updated b ON a.track_id = b.track_id AND a.user_id < b.user_id
        WHERE a.rating IS DISTINCT FROM a.old_rating OR b.rating IS DISTINCT FROM b.old_rating
    )""",
    """
    SELECT user_id AS user_a, neighbor_id AS user_b, was.similarity AS old_similarity,
           now.similarity, now.n_common
    FROM updated_edges now JOIN touched USING (user_id, neighbor_id)
    LEFT JOIN cells_edges was USING (user_id, neighbor_id)""",
)

RECOMMENDATION_CHANGES = query(
    CURRENT_RATINGS_CTE,
    UPDATED_RATINGS_CTE,
    lists("cells", unrated=True),
    lists("updated", unrated=True),
    """
    SELECT user_id, track_id, was.rank AS old_rank, now.rank AS new_rank
    FROM cells_lists was FULL JOIN updated_lists now USING (user_id, track_id)
    WHERE was.rank IS DISTINCT FROM now.rank""",
)

RECOMMENDATIONS_WITH_FALLBACK = query(
    CURRENT_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
    lists("cells", unrated=True),
    "names AS (SELECT track_id, arg_max(song, row_id) AS song FROM usable GROUP BY ALL)",
    "tastes AS (FROM user_vectors WHERE len([v FOR v IN x IF v != 0]) > 0)",
    """
    everyone AS (
        SELECT user_id FROM cells UNION SELECT user_id FROM tastes
        UNION SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL
    )""",
    f"""
    offers AS (
        SELECT user_id, track_id, 1 AS turn, 'knn' AS source, score FROM cells_lists
        UNION ALL
        SELECT user_id, track_id, 2, 'als', {DOT_PRODUCT}
        FROM tastes, track_vectors WHERE len([v FOR v IN y IF v != 0]) > 0
        UNION ALL
        SELECT user_id, track_id, 3, 'popular', n
        FROM everyone, (SELECT track_id, count(*) AS n FROM cells GROUP BY ALL)
    )""",
    """
    first_offers AS (
        FROM offers ANTI JOIN cells USING (user_id, track_id)
        QUALIFY turn = min(turn) OVER (PARTITION BY user_id, track_id)
    )""",
    """
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY turn, round(score, 9) DESC, track_id)::INT AS rank,
           track_id, song, source, score
    FROM first_offers LEFT JOIN names USING (track_id) QUALIFY rank <= 5""",
)
