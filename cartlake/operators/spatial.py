"""Radius aggregation on an adaptive grid, avoiding all-pairs comparisons in dense areas."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from cartlake.operators.joins import lookup_join, union_all
from cartlake.operators.lineage import stage

CELL_CAPACITY = 256

_AXES = "xyz"
# A power of two, so that cells nest exactly in floating point.
_SPLIT_FACTOR = 4
# One millimetre: the rounding tolerance for cell bounds, and the size below which cells are not split.
_TOLERANCE_KM = 1e-6


def within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the total `weight` and minimum distance `nearest_km` of targets in range, for each `origin` that has any.

    Origins have `origin`, `lat` and `lng`; targets have `lat`, `lng` and an integer `weight`. Both are
    read several times and should be checkpointed.

    Each origin is joined to the grid cells that its search radius overlaps. Distances to individual
    targets are computed only in cells with at most `cell_capacity` points. Denser cells are tested by
    bounding box: they are pruned if out of range and aggregated whole if fully in range, and are split
    only if they cross the radius or may contain the nearest target. The result is exact.
    """
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    cell_size = 2 * (chord_km + _TOLERANCE_KM)
    origin_cells = (
        origins.select("origin", "lat", "lng", F.lit(False).alias("counted"))
        .withColumns(cartesian_km("lat", "lng"))
        .withColumn("cell", F.explode(_neighbour_cells(cell_size)))
    )
    points = (
        targets.groupBy(
            F.col("lat").alias("target_lat"), F.col("lng").alias("target_lng")
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumns(cartesian_km("target_lat", "target_lng"))
        .withColumn("cell", _cell(cell_size))
    )

    matches = []
    while cell_size > _TOLERANCE_KM:
        dense_cells = stage(
            _compute_bounding_boxes(points).filter(F.col("points") > cell_capacity)
        )
        if dense_cells.isEmpty():
            break
        matches.append(
            _compute_distances(
                origin_cells,
                lookup_join(points, dense_cells, "cell", "left_anti"),
                radius_km,
            )
        )

        candidate_boxes = _prune_boxes(
            lookup_join(origin_cells, dense_cells, "cell"), chord_km
        )
        contained_boxes = candidate_boxes.filter(F.col("inside") & ~F.col("counted"))
        matches.append(
            contained_boxes.select(
                "origin", "weight", F.lit(None).cast("double").alias("km")
            )
        )

        cell_size /= _SPLIT_FACTOR
        points = stage(
            lookup_join(points, dense_cells, "cell", "left_semi").withColumns(
                {"parent": F.col("cell"), "cell": _cell(cell_size)}
            )
        )
        cells_to_split = candidate_boxes.filter(
            ~F.col("inside") | F.col("may_be_nearest")
        ).select(
            "origin",
            "lat",
            "lng",
            *_AXES,
            F.col("inside").alias("counted"),
            F.col("cell").alias("parent"),
        )
        origin_cells = lookup_join(
            stage(cells_to_split), points.select("parent", "cell").distinct(), "parent"
        ).drop("parent")

    matches.append(_compute_distances(origin_cells, points, radius_km))
    return (
        union_all(matches)
        .groupBy("origin")
        .agg(F.sum("weight").alias("weight"), F.min("km").alias("nearest_km"))
    )


def _cell(cell_size: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / cell_size).alias(axis) for axis in _AXES))


def _neighbour_cells(cell_size: float) -> Column:
    """Return the eight cells that a sphere with a diameter below `cell_size` can intersect."""
    min_index = {axis: F.floor(F.col(axis) / cell_size - 0.5) for axis in _AXES}
    axis_indices = [
        [(min_index[axis] + offset).alias(axis) for offset in (0, 1)] for axis in _AXES
    ]
    return F.array(*(F.struct(*indices) for indices in product(*axis_indices)))


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    return points.groupBy("cell").agg(
        F.count("*").alias("points"),
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _prune_boxes(origin_boxes: DataFrame, chord_km: float) -> DataFrame:
    """Drop out-of-range bounding boxes and add `inside` and `may_be_nearest` flags to the rest."""
    gaps = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance = (
        F.sqrt(sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in gaps))
        - _TOLERANCE_KM
    )
    max_distance = (
        F.sqrt(sum(F.least(below, above) ** 2 for below, above in gaps)) + _TOLERANCE_KM
    )
    in_range = origin_boxes.withColumns(
        {"near": min_distance, "far": max_distance}
    ).filter(F.col("near") <= chord_km)
    nearest_upper_bound = F.min("far").over(Window.partitionBy("origin"))
    return in_range.withColumns(
        {
            "inside": F.col("far") <= chord_km,
            "may_be_nearest": F.col("near") <= nearest_upper_bound,
        }
    )


def _compute_distances(
    origin_cells: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    candidates = lookup_join(
        origin_cells,
        points.select("cell", "target_lat", "target_lng", "weight"),
        "cell",
    )
    distance_km = great_circle_km("lat", "lng", "target_lat", "target_lng")
    return candidates.select(
        "origin",
        F.when(~F.col("counted"), F.col("weight")).alias("weight"),
        distance_km.alias("km"),
    ).filter(F.col("km") <= radius_km)
