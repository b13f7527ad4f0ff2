"""Geospatial column expressions for coordinates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, expr, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that `latitude` is within ±90 and `longitude` within ±180. Null and NaN do not pass."""
    return expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def cartesian_coordinates() -> dict[str, Column]:
    """Return geocentric `x`, `y` and `z` in km, which need no special handling at the poles or the antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    axis_distance_km = EARTH_RADIUS_KM * cos(latitude)
    return {
        "x": axis_distance_km * cos(longitude),
        "y": axis_distance_km * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def grid_cell_id() -> Column:
    """Return the id of the 1° × 1° grid cell for `latitude` and `longitude`, or null if they are invalid."""
    return when(has_valid_coordinates(), floor("latitude") * 1000 + floor("longitude"))
