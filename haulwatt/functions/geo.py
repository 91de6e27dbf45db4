"""Distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwatt.functions.columns import as_column, clamp

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the haversine distance between two positions given in degrees, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = (as_column(coord) for coord in (lat1, lon1, lat2, lon2))
    lat_term, lon_term = (
        F.pow(F.sin(F.radians(delta) / 2), 2) for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))


def cartesian_km(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred Cartesian coordinates in km, continuous at the poles and the date line."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return (
        EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    )


def km_to_rounded_metres(km: Column) -> Column:
    """Convert kilometres to metres, rounded to the nearest integer."""
    return F.round(km * 1000).try_cast("long")
