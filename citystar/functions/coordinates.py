"""Coordinate decoders and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citystar.functions.numbers import decimal
from citystar.functions.text import piece

EARTH_RADIUS_KM = 6371.0


def hemisphere_degrees(col: Column, positive: str, negative: str) -> Column:
    """Decode text like ``39.38N`` into signed degrees.

    The last character gives the sign (``positive`` or ``negative`` exactly, upper case); the rest
    must be a decimal number. Anything else - another suffix, empty or NULL text, junk - is NULL.
    There is no range check.
    """
    suffix = F.substring(col, -1, 1)
    magnitude = decimal(_head(col))
    return F.when(suffix == positive, magnitude).when(suffix == negative, -magnitude)


def _head(col: Column) -> Column:
    """All but the last character."""
    return F.left(col, F.length(col) - 1)


def latitude_from_text(col: Column) -> Column:
    return hemisphere_degrees(col, "N", "S")


def longitude_from_text(col: Column) -> Column:
    return hemisphere_degrees(col, "E", "W")


def pair_longitude(coordinate: Column) -> Column:
    """First number of a ``"longitude, latitude"`` pair."""
    return decimal(piece(coordinate, ",", 0))


def pair_latitude(coordinate: Column) -> Column:
    """Second number of a ``"longitude, latitude"`` pair; NULL when missing."""
    return decimal(piece(coordinate, ",", 1))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
