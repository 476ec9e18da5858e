"""Reference SQL for the queries in `earshot.queries.insights` that have exact results."""

from earshot.queries.inputs_sql import CURRENT_RATINGS_CTE, neighbors, query

COMMUNITIES = query(
    CURRENT_RATINGS_CTE,
    neighbors("cells", k=10),
    """
    links AS MATERIALIZED (
        SELECT user_id AS a, neighbor_id AS b FROM cells_neighbors
        INTERSECT SELECT neighbor_id, user_id FROM cells_neighbors
    )""",
    """
    reachable AS (
        SELECT user_id, user_id AS other FROM cells
        UNION SELECT user_id, b FROM reachable JOIN links ON other = a
    )""",
    "SELECT user_id, min(other) AS community_id, count(*) AS n_members FROM reachable GROUP BY ALL",
)

NEXT_TRACKS = query(
    """
    steps AS (
        SELECT user_key, track_key, lead(track_key) OVER history AS next_track_key,
               lead(played_at) OVER history <= played_at + INTERVAL 30 MINUTE AS in_session
        FROM (SELECT DISTINCT user_key, played_at, track_key FROM plays)
        WHERE COLUMNS(*) IS NOT NULL
        WINDOW history AS (PARTITION BY user_key ORDER BY played_at, track_key)
    )""",
    """
    counted AS (
        SELECT track_key, next_track_key, count(DISTINCT user_key) AS n_users,
               count(*) AS n_transitions
        FROM steps WHERE in_session AND track_key != next_track_key GROUP BY ALL
    )""",
    """
    SELECT track_key,
           row_number() OVER (
               PARTITION BY track_key ORDER BY n_users DESC, n_transitions DESC, next_track_key
           )::INT AS rank,
           next_track_key, n_users, n_transitions,
           n_transitions / sum(n_transitions) OVER (PARTITION BY track_key) AS share
    FROM counted QUALIFY rank <= 5""",
)
