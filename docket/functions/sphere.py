"""Distances on the Earth taken as a sphere, from columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance by the haversine formula, exact for near points too.
    Null if any coordinate is."""
    north, east = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    part = F.pow(F.sin(north), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east), 2)
    # Rounding may take opposite points past 1; a null stays null.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def space_coordinates(lat: Column, lon: Column) -> list[Column]:
    """The point as x, y and z in km from the Earth's centre.  Near points have near
    coordinates everywhere, also across the date line and at the poles."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_KM * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
