"""Positions and distances on a sphere, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_placed(lon: Column, lat: Column) -> Column:
    """True for a real position: in range and not the (0, 0) of stations nobody has placed."""
    return F.coalesce(lon.between(-180, 180) & lat.between(-90, 90) & ~((lon == 0) & (lat == 0)), F.lit(False))


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance by the haversine formula; positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    square = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def unit_vector(lon: Column, lat: Column) -> list[Column]:
    """The position as x, y and z on a sphere of radius 1, where neither date line nor poles are special."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
