"""Coordinate and distance calculations on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points given in degrees, using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which avoid grid discontinuities at the date line and poles."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }
