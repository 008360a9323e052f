"""Weighted k-means with explicit initial centroids, which MLlib's DataFrame API does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]


def nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return the 1-based index of the nearest centroid by squared distance, breaking ties by lowest index."""

    def build_distance_struct(centroid: Column, index: Column) -> Column:
        diffs = [F.col(name) - centroid[dim] for dim, name in enumerate(feature_cols)]
        return F.struct(
            sum(diff * diff for diff in diffs).alias("distance"),
            (index + 1).alias("number"),
        )

    return F.array_min(F.transform(F.lit(centroids), build_distance_struct))["number"]


def refine_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centroids: Centroids,
    max_iterations: int,
) -> Centroids:
    """Return the centroids after up to `max_iterations` of Lloyd's algorithm; empty clusters keep their centroid.

    Each iteration is one aggregation that returns a row per cluster. `points` should be checkpointed.
    """
    weighted_means = [
        F.sum(F.col(name) * F.col(weight_col)) / F.sum(weight_col)
        for name in feature_cols
    ]
    for _ in range(max_iterations):
        clusters = points.groupBy(
            nearest_centroid(feature_cols, centroids).alias("number")
        ).agg(*weighted_means)
        updated = {cluster_id: coords for cluster_id, *coords in clusters.collect()}
        previous, centroids = centroids, [
            updated.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, 1)
        ]
        if centroids == previous:
            break
    return centroids
