"""Distances between coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

from marketloom.functions.columns import ColumnOrName, cap

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null if any is null."""
    from_lat_rad = radians(from_lat)
    to_lat_rad = radians(to_lat)
    lat_term = sin((to_lat_rad - from_lat_rad) / 2) ** 2
    lng_term = sin((radians(to_lng) - radians(from_lng)) / 2) ** 2
    haversine = F.abs(lat_term + cos(from_lat_rad) * cos(to_lat_rad) * lng_term)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(cap(haversine, 1.0)))
