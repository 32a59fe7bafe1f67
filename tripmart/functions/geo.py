"""Distances between airports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two `latitude`/`longitude` structs (degrees)."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    half_chord = F.sqrt(
        haversine(end.latitude - start.latitude)
        + cos_lat_product * haversine(end.longitude - start.longitude)
    )
    # Clamp the asin input: floating point error can push it above 1 for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
