"""Genre-based evaluation of recommendations, and genre inference for untagged tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import DEFAULT_SEED, seeded_bucket
from earshot.operators.ranking import first_n
from earshot.operators.search import TARGET_RECALL, approx_cosine_neighbors
from earshot.operators.skew import attach
from earshot.runtime import materialize


def clean_genres(tags: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate each track's genres."""
    cleaned = tags.selectExpr("track_id", "lower(trim(genre)) AS genre")
    return cleaned.where("track_id IS NOT NULL AND genre != ''").distinct()


def _most_common_genre(df: DataFrame, group_key: str) -> DataFrame:
    counts = df.groupBy(group_key, "genre").count()
    return first_n(counts, group_key, 1, F.desc("count"), "genre").select(
        group_key, "genre"
    )


def genre_agreement(
    recommendations: DataFrame, ratings: DataFrame, genres: DataFrame
) -> DataFrame:
    """Flag whether each recommended track has the ``top_genre`` of the user's rated tracks."""
    top_genres = _most_common_genre(attach(ratings, genres, "track_id"), "user_id")
    expected = recommendations.join(top_genres, "user_id", "left")
    actual = genres.withColumn("carried", F.lit(True))
    return attach(expected, actual, ["track_id", "genre"], "left").selectExpr(
        "user_id",
        "track_id",
        "genre AS top_genre",
        "coalesce(carried, false) AS agrees",
    )


def predict_genres(
    tracks: DataFrame,
    labeled_tracks: DataFrame,
    genres: DataFrame,
    dim: int,
    k: int = 10,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Add a ``genre`` to ``tracks`` by a vote of the ``k`` most cosine-similar ``labeled_tracks``.

    ``genres`` holds the labels. Tracks with a zero vector fall back to the most common genre.
    About a fraction ``recall`` of the neighbors are exact; see `approx_cosine_neighbors`.
    """
    neighbors = approx_cosine_neighbors(tracks, labeled_tracks, dim, k, recall)
    votes = neighbors.join(
        genres.withColumnRenamed("track_id", "neighbor_id"), "neighbor_id"
    )
    fallback_genre = (
        genres.groupBy("genre").count().orderBy(F.desc("count"), "genre").limit(1)
    )
    predicted = tracks.drop("features").join(
        _most_common_genre(votes, "track_id"), "track_id", "left"
    )
    return predicted.withColumn(
        "genre", F.coalesce("genre", fallback_genre.select("genre").scalar())
    )


def infer_genres(
    vectors: DataFrame,
    genres: DataFrame,
    dim: int,
    seed: int = DEFAULT_SEED,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Predict a ``genre`` for untagged tracks and for a 30% ``held_out`` split of tagged ones."""
    tagged = genres.select("track_id").distinct().withColumn("tagged", F.lit(True))
    is_training = F.col("tagged") & (seeded_bucket(10, seed, "track_id") < 7)
    tracks = materialize(
        vectors.join(tagged, "track_id", "left").fillna({"tagged": False})
    )
    training_tracks = tracks.where(is_training).select("track_id", "features")
    query_tracks = tracks.where(~is_training).withColumnRenamed("tagged", "held_out")
    training_tags = materialize(genres.join(training_tracks, "track_id", "left_semi"))
    return predict_genres(
        query_tracks, training_tracks, training_tags, dim, recall=recall
    )


def genre_accuracy(inferred: DataFrame, genres: DataFrame) -> DataFrame:
    """Return one row with ``n_held_out`` and the fraction tagged with their inferred genre."""
    actual = genres.withColumn("carried", F.lit(True))
    joined = inferred.where("held_out").join(actual, ["track_id", "genre"], "left")
    return joined.selectExpr(
        "count(*) AS n_held_out", "try_divide(count(carried), count(*)) AS accuracy"
    )
