"""Segment users by connected components of the neighbor graph and by k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import DEFAULT_SEED
from earshot.operators.search import normalize_vectors
from earshot.operators.skew import attach
from earshot.runtime import materialize, create_small_dataframe


def mutual_neighbor_edges(neighbors: DataFrame) -> DataFrame:
    """Return an undirected edge ``a < b`` for each pair of users who are mutual neighbors."""
    pairs = neighbors.selectExpr(
        "least(user_id, neighbor_id) AS a", "greatest(user_id, neighbor_id) AS b"
    )
    return pairs.groupBy("a", "b").count().where("count = 2").drop("count")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``label`` that identifies its connected component.

    Uses randomized contraction. Each iteration draws a new random ordering, relabels every node
    with the minimum of itself and its neighbors, and merges nodes that share a label. The graph
    shrinks by a constant factor regardless of its shape, so even a long path needs only a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database Connected Component
    Analysis", 2020).
    """
    edges = materialize(edges)
    label_maps = []
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64({len(label_maps)}, a) < xxhash64({len(label_maps)}, b), a, b) AS choice",
        )
        min_hash_label = F.expr(
            f"min_by(choice, xxhash64({len(label_maps)}, choice)) AS label"
        )
        label_map = materialize(candidates.groupBy("node").agg(min_hash_label))
        relabeled_edges = edges.join(label_map.toDF("a", "x"), "a").join(
            label_map.toDF("b", "y"), "b"
        )
        edges = materialize(
            relabeled_edges.where("x != y")
            .selectExpr("least(x, y) a", "greatest(x, y) b")
            .distinct()
        )
        label_maps.append(label_map)

    labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        labels = attach(
            label_map, labels.toDF("label", "later"), "label", "left"
        ).selectExpr("node", "coalesce(later, label) AS label")
    return labels


def assign_communities(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each user's ``community_id`` (the lowest id in their component) and its ``n_members``."""
    labels = materialize(
        connected_components(edges).withColumnRenamed("node", "user_id")
    )
    component_stats = labels.groupBy("label").agg(
        F.expr("min(user_id) lowest"), F.expr("count(*) size")
    )
    memberships = attach(labels, component_stats, "label")
    return (
        users.select("user_id")
        .distinct()
        .join(memberships, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(lowest, user_id) AS community_id",
            "coalesce(size, 1) AS n_members",
        )
    )


def cluster_users(
    users: DataFrame,
    n_features: int,
    k: int = 10,
    seed: int = DEFAULT_SEED,
    max_iterations: int = 1000,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on L2-normalized user vectors and return each user's ``cluster`` and the centroids.

    Zero vectors cannot be normalized and are excluded. Raises `RuntimeError` if k-means does not
    converge within ``max_iterations``.
    """
    unit_vectors = materialize(normalize_vectors(users, n_features))
    if unit_vectors.isEmpty():
        assignments = unit_vectors.selectExpr("user_id", "0 AS cluster")
        centroids = []
    else:
        points = unit_vectors.withColumn("features", array_to_vector("features"))
        kmeans = KMeans(k=k, seed=seed, maxIter=max_iterations + 1, tol=1e-3)
        model = kmeans.setPredictionCol("cluster").fit(points)
        if model.summary.numIter > max_iterations:
            raise RuntimeError(
                f"The clusters did not settle in {max_iterations} iterations."
            )
        assignments = model.transform(points).select("user_id", "cluster")
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    schema = "cluster int, centre array<double>"
    return assignments, create_small_dataframe(
        users.sparkSession, list(enumerate(centroids)), schema
    )
