"""Geospatial column expressions. Latitudes and longitudes are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range and are not the (0, 0) placeholder."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def haversine_m(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the great-circle distance in metres."""
    latitude_term = F.sin(F.radians(other_latitude - latitude) / 2) ** 2
    longitude_term = F.sin(F.radians(other_longitude - longitude) / 2) ** 2
    half_chord = F.sqrt(
        latitude_term
        + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * longitude_term
    )
    # Clamp to 1, since floating-point error can push the value slightly above 1 for antipodal points.
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_M
    )


def cartesian_m(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, which avoids edge cases at the poles and the antimeridian."""
    xy_radius = F.cos(F.radians(latitude)) * EARTH_RADIUS_M
    return (
        xy_radius * F.cos(F.radians(longitude)),
        xy_radius * F.sin(F.radians(longitude)),
        F.sin(F.radians(latitude)) * EARTH_RADIUS_M,
    )
