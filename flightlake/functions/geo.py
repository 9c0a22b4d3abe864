"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in miles, or null if a coordinate (in degrees) is invalid."""
    has_valid_coords = (
        lat_a.between(-90, 90)
        & lat_b.between(-90, 90)
        & lon_a.between(-180, 180)
        & lon_b.between(-180, 180)
    )
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return F.when(
        has_valid_coords,
        2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))),
    )
