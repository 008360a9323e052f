"""Geospatial distance and coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km between two points given in degrees; exactly 0 for identical points."""

    def haversine(start_col: str, end_col: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end_col) - F.col(start_col)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    )
    # Floating-point error can push this above 1 for antipodal points. Avoid `least`, which turns null into 1.
    clamped = F.when(half_chord > 1, 1.0).otherwise(half_chord)
    return 2 * EARTH_RADIUS_KM * F.asin(clamped)


def cartesian_km(lat: str, lng: str) -> dict[str, Column]:
    """Convert to Earth-centered x, y and z in km, which are continuous at the poles and the antimeridian."""
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": xy_radius * F.cos(F.radians(lng)),
        "y": xy_radius * F.sin(F.radians(lng)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }
