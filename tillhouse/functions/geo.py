"""Coordinates and distances on a spherical Earth. Angles are in degrees and lengths in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check that the coordinates are in range and not (0, 0), which geocoders return on failure."""
    return (
        longitude.between(-180, 180)
        & latitude.between(-90, 90)
        & ((longitude != 0) | (latitude != 0))
    )


def to_cartesian(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, avoiding edge cases at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS * F.sin(F.radians(latitude)),
    }


def chord_length(distance: float) -> float:
    """Convert a great-circle ``distance`` to the straight-line distance between its endpoints."""
    return 2 * EARTH_RADIUS * math.sin(distance / (2 * EARTH_RADIUS))


def great_circle_distance(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
