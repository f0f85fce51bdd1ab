"""Great-circle distance as native Spark expressions (no Python UDF)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_term(lat1, lon1, lat2, lon2) -> Column:
    """The haversine ``a`` clamped to [0, 1]; stays NULL when an input is NULL."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = F.radians(_col(lat2) - _col(lat1))
    dlon = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km on a sphere of radius 6371, as a double."""
    a = haversine_term(lat1, lon1, lat2, lon2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def whole_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance truncated to whole kilometres, as int."""
    return F.floor(distance_km(lat1, lon1, lat2, lon2)).cast("int")


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_km(km: float) -> float:
    """Straight-line distance on the unit sphere of an arc of ``km`` kilometres."""
    angle = min(km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)
