"""Geospatial column expressions. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, coalesce, cos, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are non-null, in range and not the placeholder (0, 0)."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def to_unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """Convert coordinates to a unit vector (x, y, z), safe to average across the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    hav_lat = sin(radians(lat_b - lat_a) / 2) ** 2
    hav_lon = sin(radians(lon_b - lon_a) / 2) ** 2
    half_chord = sqrt(hav_lat + cos(radians(lat_a)) * cos(radians(lat_b)) * hav_lon)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
