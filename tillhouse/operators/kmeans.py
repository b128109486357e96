"""Lloyd's k-means with custom initial centroids, which `pyspark.ml` does not support."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

Centroids = Mapping[int, Sequence[float]]

_DISTANCE_EPSILON = 1e-24


def k_means(
    points: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    k: int,
    tolerance: float = 0.02,
) -> Column:
    """Return an expression for each point's cluster, 0 to `k - 1`. No cluster is empty given `k` distinct points.

    Converges when the fraction of points that would be reassigned to another cluster is at most `tolerance`.
    Every earlier iteration lowers the squared error, so it always terminates with a fit no worse than the initial one.
    Each iteration scans `points`, which should be materialized, and collects at most k * k rows to the driver.
    """
    if not centroids:
        return lit(0)
    prev_centroids = centroids
    check_convergence = False
    while True:
        prev_cluster = _nearest_centroid(features, prev_centroids)
        new_cluster = _nearest_centroid(features, centroids)
        transitions = (
            points.groupBy(prev_cluster.alias("origin"), new_cluster.alias("target"))
            .agg(
                count("*").alias("size"),
                *(F.sum(feature).alias(feature) for feature in features),
            )
            .collect()
        )
        reassigned_count = sum(
            row.size for row in transitions if row.origin != row.target
        )
        if check_convergence and reassigned_count <= tolerance * sum(
            row.size for row in transitions
        ):
            return prev_cluster
        means = _compute_centroids(transitions, features)
        prev_centroids = centroids
        centroids = _reseed_empty_clusters(points, features, means, k)
        check_convergence = len(centroids) == len(means)


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = (
        (
            _squared_distance_sql(features, centroids[n])
            if n in centroids
            else "double('inf')"
        )
        for n in range(max(centroids) + 1)
    )
    return expr(
        f"int(array_position(array({', '.join(distances)}), {_min_distance_sql(features, centroids)}) - 1)"
    )


def _min_distance_sql(features: Sequence[str], centroids: Centroids) -> str:
    return f"least(double('inf'), {', '.join(_squared_distance_sql(features, centroid) for centroid in centroids.values())})"


def _squared_distance_sql(features: Sequence[str], centroid: Sequence[float]) -> str:
    offsets = (
        f"({feature} - ({coordinate!r}D))"
        for feature, coordinate in zip(features, centroid)
    )
    return " + ".join(f"{offset} * {offset}" for offset in offsets)


def _compute_centroids(
    transitions: Sequence[Row], features: Sequence[str]
) -> Centroids:
    means = {}
    for cluster in sorted({row.target for row in transitions}):
        cluster_rows = sorted(row for row in transitions if row.target == cluster)
        size = sum(row.size for row in cluster_rows)
        means[cluster] = [
            sum(row[feature] for row in cluster_rows) / size for feature in features
        ]
    return means


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    centroids = dict(centroids)
    for cluster in sorted(set(range(k)) - set(centroids)):
        [[distance, *point]] = points.agg(
            F.max(struct(expr(_min_distance_sql(features, centroids)), *features))
        ).first()
        if distance <= _DISTANCE_EPSILON:
            break
        centroids[cluster] = point
    return centroids
