"""Geodesy and text rules as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; NULL if any coordinate is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def tail_number(registration: Column) -> Column:
    """Normalised tail number: surrounding white space removed, letters upper-cased; '' becomes NULL."""
    t = F.upper(F.regexp_replace(registration, r"(?U)^\s+|\s+\z", ""))
    return F.when(t != "", t)


def manufacturer(model: Column) -> Column:
    """Text before the first space of an aircraft model, or all of it; no trimming or case folding."""
    return F.substring_index(model, " ", 1)


def is_known_code(code: Column) -> Column:
    """An airport or airline code that is present: not NULL, not '' and not the 'N/A' sentinel."""
    return code.isNotNull() & (code != "") & (code != "N/A")
