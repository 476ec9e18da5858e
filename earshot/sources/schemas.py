"""Explicit schemas for the music service's tables. Schema inference is never used."""

PLAY_LOG_SCHEMA = (
    "user_key string, played_at string, artist_key string, artist_name string, "
    "track_key string, track_name string"
)
PLAYS_SCHEMA = (
    "user_key string, played_at timestamp_ntz, artist_key string, artist_name string, "
    "track_key string, track_name string"
)
RATINGS_SCHEMA = "row_id bigint, song string, play_count bigint, user_id bigint, track_id bigint, rating int"
RATING_UPDATES_SCHEMA = "update_id bigint, updated_at timestamp_ntz, user_id bigint, track_id bigint, rating int"
REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, user_id bigint"

TABLE_SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "play_log_lines": "line_no bigint, file_name string, line string",
    "rating_lines": "line_no bigint, line string",
    "ratings": RATINGS_SCHEMA,
    "rating_updates": RATING_UPDATES_SCHEMA,
    "rec_requests": REQUESTS_SCHEMA,
    "track_genres": "track_id bigint, genre string",
    "user_factors": "user_id bigint, features array<double>",
    "track_factors": "track_id bigint, features array<double>",
}
