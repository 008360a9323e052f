"""Zip prefix coordinates and city names, seller coverage, and delivery hub placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import text
from cartlake.functions.geo import great_circle_km
from cartlake.functions.parsing import read_number
from cartlake.operators import kmeans, ranking
from cartlake.operators.joins import lookup_join
from cartlake.operators.lineage import checkpoint, stage
from cartlake.operators.spatial import within_radius
from cartlake.sources import frames

ZIP = "zip_code_prefix"
_AXES = ["lat", "lng"]


def _with_zip_prefix(bronze_geolocation: DataFrame) -> DataFrame:
    return bronze_geolocation.withColumnRenamed(f"geolocation_{ZIP}", ZIP).filter(
        F.col(ZIP).isNotNull()
    )


def _with_position(df: DataFrame, prefix: str) -> DataFrame:
    """Parse `<prefix>_lat` and `<prefix>_lng` into `lat` and `lng`. Both are null if either is invalid."""
    parsed = df.withColumns(
        {axis: read_number(F.col(f"{prefix}_{axis}")) for axis in _AXES}
    )
    is_valid = (F.abs("lat") <= 90) & (F.abs("lng") <= 180)
    return parsed.withColumns({axis: F.when(is_valid, F.col(axis)) for axis in _AXES})


def _distinct_points(bronze_geolocation: DataFrame) -> DataFrame:
    """Deduplicate coordinates per zip prefix. Invalid ones collapse into a single row with null coordinates."""
    return (
        _with_position(_with_zip_prefix(bronze_geolocation), "geolocation")
        .select(ZIP, *_AXES)
        .distinct()
    )


def _median_positions(points: DataFrame) -> DataFrame:
    """Compute the exact median coordinates per zip prefix. Unlike the mean, the median is robust to outliers."""
    return (
        ranking.distribution(
            points.unpivot(ZIP, _AXES, "axis", "degrees"), [ZIP, "axis"], "degrees"
        )
        .withColumns(
            {axis: F.when(F.col("axis") == axis, F.col("degrees")) for axis in _AXES}
        )
        .groupBy(ZIP)
        .agg(*(ranking.median_of(axis).alias(f"centre_{axis}") for axis in _AXES))
    )


def zip_centroids(bronze_geolocation: DataFrame) -> DataFrame:
    """Compute each zip prefix's centroid from distinct points, so reloading a file does not change it."""
    points_by_zip = _distinct_points(bronze_geolocation).groupBy(ZIP)
    return points_by_zip.agg(
        F.count("lat").alias("point_count"),
        *(F.avg(axis).alias(axis) for axis in _AXES),
    )


def zip_positions(bronze_geolocation: DataFrame) -> DataFrame:
    """Return the non-null centroids, materialized once so that a prefix's distance to itself is exactly 0."""
    return stage(
        zip_centroids(bronze_geolocation)
        .filter(F.col("point_count") > 0)
        .select(ZIP, *_AXES)
    )


def robust_positions(bronze_geolocation: DataFrame) -> DataFrame:
    """Return coordinates like `zip_positions`, but use the approximate median for robustness to outliers."""
    medians = (
        F.percentile_approx(axis, 0.5, accuracy=1000).alias(axis) for axis in _AXES
    )
    return stage(
        _distinct_points(bronze_geolocation).groupBy(ZIP).agg(*medians).dropna()
    )


def outlier_points(
    bronze_geolocation: DataFrame, threshold_km: float = 25
) -> DataFrame:
    """Return the points more than `threshold_km` from their zip prefix's median position."""
    points = checkpoint(_distinct_points(bronze_geolocation)).filter(
        F.col("lat").isNotNull()
    )
    distance = great_circle_km("lat", "lng", "centre_lat", "centre_lng")
    with_distance = lookup_join(points, _median_positions(points), ZIP).withColumn(
        "distance_km", distance
    )
    return with_distance.filter(F.col("distance_km") > threshold_km)


def misplaced_prefixes(
    geolocation: DataFrame,
    bronze_geolocation: DataFrame,
    customers: DataFrame,
    threshold_km: float = 25,
) -> DataFrame:
    """Among prefixes with a median position, find those whose silver point is invalid or over `threshold_km` away."""
    silver_points = geolocation.select(f"geolocation_{ZIP}", *_AXES).toDF(
        ZIP, "stored_lat", "stored_lng"
    )
    customer_counts = customers.groupBy(F.col(f"customer_{ZIP}").alias(ZIP)).count()
    return (
        _with_position(silver_points, "stored")
        .join(_median_positions(_distinct_points(bronze_geolocation)), ZIP)
        .withColumn(
            "distance_km", great_circle_km("lat", "lng", "centre_lat", "centre_lng")
        )
        .filter(F.col("distance_km").isNull() | (F.col("distance_km") > threshold_km))
        .join(customer_counts, ZIP, "left")
        .withColumn("customer_count", F.zeroifnull("count"))
        .select(
            *silver_points.columns,
            "centre_lat",
            "centre_lng",
            "distance_km",
            "customer_count",
        )
    )


def city_names(bronze_geolocation: DataFrame) -> DataFrame:
    """Return the most common city name per zip prefix after normalizing case, accents and whitespace."""
    # Aggregate by raw spelling first so there are fewer values to normalize.
    spelling_counts = (
        _with_zip_prefix(bronze_geolocation).groupBy(ZIP, "geolocation_city").count()
    )
    city_counts = (
        spelling_counts.withColumn("city", text.plain_name(F.col("geolocation_city")))
        .filter(F.col("city") != "")
        .groupBy(ZIP, "city")
        .agg(F.sum("count").alias("votes"))
    )
    return city_counts.groupBy(ZIP).agg(
        F.min_by("city", F.struct(-F.col("votes"), "city")).alias("city"),
        F.max("votes").alias("city_votes"),
        F.sum("votes").alias("total_votes"),
        F.count("*").alias("name_count"),
    )


def _weighted_locations(
    parties: DataFrame, role: str, positions: DataFrame
) -> DataFrame:
    """Count customers or sellers as `weight` for each zip prefix with known coordinates."""
    counts = parties.groupBy(F.col(f"{role}_{ZIP}").alias(ZIP)).agg(
        F.count("*").alias("weight")
    )
    return stage(counts.join(positions, ZIP))


def seller_coverage(
    customers: DataFrame,
    sellers: DataFrame,
    positions: DataFrame,
    radius_km: float = 50,
) -> DataFrame:
    """Count the sellers within `radius_km` of each customer zip prefix and report the distance to the nearest."""
    origins = _weighted_locations(customers, "customer", positions).withColumnsRenamed(
        {ZIP: "origin", "weight": "customer_count"}
    )
    coverage = within_radius(
        origins, _weighted_locations(sellers, "seller", positions), radius_km
    )
    return origins.join(coverage, "origin", "left").select(
        F.col("origin").alias(ZIP),
        "customer_count",
        F.zeroifnull("weight").alias("sellers_in_reach"),
        F.col("nearest_km").alias("nearest_seller_km"),
    )


def delivery_hubs(
    customers: DataFrame, positions: DataFrame, num_hubs: int = 10, iterations: int = 10
) -> DataFrame:
    """Place hubs using k-means on zip prefixes weighted by customer count, seeded with the top prefixes by weight."""
    locations = _weighted_locations(customers, "customer", positions)
    schema = "hub_no int, lat double, lng double"
    initial_centroids = [
        list(row)
        for row in locations.orderBy(F.desc("weight"), ZIP)
        .select(*_AXES)
        .take(num_hubs)
    ]
    if not initial_centroids:
        return frames.empty(
            locations.sparkSession, f"{schema}, zip_count bigint, customer_count bigint"
        )

    centroids = kmeans.refine_centroids(
        locations, _AXES, "weight", initial_centroids, iterations
    )
    cluster_sizes = locations.groupBy(
        kmeans.nearest_centroid(_AXES, centroids).alias("hub_no")
    ).agg(F.count("*").alias("zip_count"), F.sum("weight").alias("customer_count"))
    rows = (
        {"hub_no": hub_no, "lat": lat, "lng": lng}
        for hub_no, (lat, lng) in enumerate(centroids, 1)
    )
    hub_positions = frames.from_rows(locations.sparkSession, rows, schema)
    return hub_positions.join(cluster_sizes, "hub_no", "left").fillna(
        0, ["zip_count", "customer_count"]
    )
