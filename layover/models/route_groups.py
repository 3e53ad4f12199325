"""Cluster routes by punctuality using k-means."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.analytics.punctuality import is_early, is_late
from layover.operators.frames import materialized
from layover.operators.percentiles import frequency_where, build_histogram, percentile

FEATURES = ("median_delay", "early_share", "late_share")

# Number of k-means initialisations to run in parallel. The result with the lowest inertia is kept.
NUM_INITS = 8


def build_route_features(delays: DataFrame, min_events: int = 30) -> DataFrame:
    """Compute the median delay and the early and late shares for each route with at least ``min_events`` events."""
    event_count = F.sum("frequency")
    return (
        build_histogram(
            delays.filter(F.isnotnull("route_id")), ["route_id"], "delay_seconds"
        )
        .filter(F.col("total") >= min_events)
        .groupBy("route_id")
        .agg(
            percentile("delay_seconds", 50).alias("median_delay"),
            (frequency_where(is_early()) / event_count).alias("early_share"),
            (frequency_where(is_late()) / event_count).alias("late_share"),
        )
    )


def _standardise_features(routes: DataFrame) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    feature_stats = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in FEATURES
    ]
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, routes.agg(*feature_stats).first())
    ]
    return F.array(*scaled)


def _nearest_centroid(centroids: Column) -> Column:
    """Return the squared ``distance`` from ``point`` to its nearest centroid, and that centroid's index as ``centre``."""

    def distance_to(centroid: Column, index: Column) -> Column:
        squared_distance = sum(
            (F.col("point")[axis] - centroid[axis]) ** 2
            for axis in range(len(FEATURES))
        )
        return F.struct(squared_distance.alias("distance"), index.alias("centre"))

    return F.array_min(F.transform(centroids, distance_to))


def _fit_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialisation.

    Sampling uses hashes of the route ID, so the result does not depend on partitioning.
    """
    points_per_init = points.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(NUM_INITS - 1)))
    )

    def assign_points(centroids: np.ndarray) -> DataFrame:
        centroids_literal = F.from_json(
            F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
        )
        return points_per_init.select(
            "*", F.inline(F.array(_nearest_centroid(F.get(centroids_literal, "start"))))
        )

    centroids = np.empty((NUM_INITS, 0, len(FEATURES)))
    for step in range(num_clusters):
        exponential_draw = -F.log(
            (F.shiftrightunsigned(F.xxhash64("route_id", "start", F.lit(step)), 11) + 1)
            / 2.0**53
        )
        candidates = (
            assign_points(centroids)
            if step
            else points_per_init.withColumn("distance", F.lit(1.0))
        )
        sampled = (
            candidates.groupBy("start")
            .agg(F.min_by("point", F.try_divide(exponential_draw, "distance")))
            .collect()
        )
        centroids = np.concatenate(
            [centroids, [[point] for _, point in sorted(sampled)]], axis=1
        )

    mean = F.array(*[F.avg(F.col("point")[axis]) for axis in range(len(FEATURES))])
    farthest = F.max(F.struct("distance", "point"))
    while True:
        cluster_stats = (
            assign_points(centroids)
            .groupBy("start", "centre")
            .agg(mean, F.sum("distance"), farthest)
            .collect()
        )
        new_centroids = np.full_like(centroids, np.nan)
        inertias = np.zeros(NUM_INITS)
        for (
            init_index,
            cluster_index,
            cluster_mean,
            cluster_inertia,
            _,
        ) in cluster_stats:
            new_centroids[init_index, cluster_index] = cluster_mean
            inertias[init_index] += cluster_inertia
        # Reinitialise empty clusters at the point farthest from its assigned centroid.
        for init_index, cluster_index in np.argwhere(np.isnan(new_centroids[..., 0])):
            new_centroids[init_index, cluster_index] = max(
                row[-1] for row in cluster_stats if row.start == init_index
            ).point
        if len(cluster_stats) == NUM_INITS * num_clusters and np.allclose(
            new_centroids, centroids, rtol=0, atol=1e-9
        ):
            return centroids[inertias.round(6).argmin()]
        centroids = new_centroids


def _assign_clusters(routes: DataFrame, max_clusters: int) -> DataFrame:
    """Add a ``cluster`` column, numbered in ascending order of median delay. No cluster is empty."""
    num_clusters = len(routes.select(*FEATURES).distinct().take(max_clusters))
    if num_clusters < 2:
        return routes.withColumn("cluster", F.lit(0))
    points = routes.withColumn("point", _standardise_features(routes))
    centroids = F.array(
        *map(F.lit, sorted(_fit_centroids(points, num_clusters).tolist()))
    )
    return points.select(
        *routes.columns, _nearest_centroid(centroids)["centre"].alias("cluster")
    )


def train(delays: DataFrame, path: str, max_clusters: int = 4) -> DataFrame:
    """Return each route with its features and cluster, and write the unscaled centroids to ``centres``."""
    routes = _assign_clusters(materialized(build_route_features(delays)), max_clusters)
    centroids = routes.groupBy("cluster").agg(
        F.count("*").alias("routes"), *[F.avg(name).alias(name) for name in FEATURES]
    )
    centroids.write.parquet(f"{path}/centres")
    return routes
