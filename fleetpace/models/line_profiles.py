"""Cluster lines by their slowdown during the morning and afternoon peaks."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.measures import kmph_where, overall_kmph
from fleetpace.models.features import feature_vector
from fleetpace.session import materialize

MIN_LEGS = 100
PEAK_HOURS = {"morning_ratio": (6, 9), "afternoon_ratio": (14, 17)}

_TOLERANCE = 1e-12

Centroid = tuple[float, ...]


def build_line_profiles(legs: DataFrame) -> DataFrame:
    """Return the peak-to-overall speed ratios of each line with enough legs, defaulting to 1 for a peak with no data."""
    line_stats = (
        legs.filter("line IS NOT NULL")
        .groupBy("line")
        .agg(
            F.count("*").alias("legs"),
            overall_kmph().alias("overall"),
            *(
                kmph_where(F.hour("ping_time").between(*hours)).alias(name)
                for name, hours in PEAK_HOURS.items()
            ),
        )
        .filter(f"legs >= {MIN_LEGS} AND overall > 0")
    )
    return line_stats.select(
        "line",
        *(
            F.coalesce(F.try_divide(name, "overall"), F.lit(1.0)).alias(name)
            for name in PEAK_HOURS
        ),
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the ``distance`` to a profile's nearest centroid and that centroid's index, ``number``."""
    distances = (
        F.hypot(*(F.col(name) - value for name, value in zip(PEAK_HOURS, centroid)))
        for centroid in centroids
    )
    candidates = (
        F.struct(distance.alias("distance"), F.lit(i).alias("number"))
        for i, distance in enumerate(distances)
    )
    return F.array_min(F.array(*candidates))


def refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], clusters: int
) -> list[Centroid]:
    """Run k-means iterations until there are ``clusters`` non-empty clusters and the centroids converge.

    A missing cluster is seeded with the profile farthest from its centroid. Like every other step, this lowers the sum
    of squared distances, so the loop terminates. ``profiles`` must contain at least ``clusters`` distinct points.
    """
    while True:
        by_cluster = profiles.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).groupBy("nearest.number")
        farthest = F.max(F.struct("nearest.distance", *PEAK_HOURS)).alias("farthest")
        cluster_stats = sorted(
            by_cluster.agg(
                F.struct(*map(F.avg, PEAK_HOURS)).alias("mean"), farthest
            ).collect()
        )
        new_centroids = [tuple(cluster.mean) for cluster in cluster_stats]
        if len(cluster_stats) < clusters:
            new_centroids.append(max(cluster.farthest for cluster in cluster_stats)[1:])
        elif max(map(math.dist, centroids, new_centroids)) <= _TOLERANCE:
            return centroids
        centroids = new_centroids


def cluster_profiles(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Run k-means to convergence and add ``cluster_no``. Cluster 0 has the largest peak-hour slowdown."""
    points = materialize(profiles)
    k = len(points.select(*PEAK_HOURS).distinct().take(clusters))
    if k < 2:
        return points.withColumn("cluster_no", F.lit(0))
    initial_model = KMeans(k=k, seed=0, tol=_TOLERANCE).fit(
        points.select(feature_vector([*map(F.col, PEAK_HOURS)]))
    )
    centroids = refine_centroids(
        points,
        [tuple(centroid.tolist()) for centroid in initial_model.clusterCenters()],
        k,
    )
    return points.withColumn(
        "cluster_no",
        _nearest_centroid(
            sorted(centroids, key=lambda centroid: (sum(centroid), centroid))
        ).number,
    )
