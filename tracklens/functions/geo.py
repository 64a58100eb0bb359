"""Great-circle geometry and grid helpers expressed as Spark column expressions.

Everything here builds native Catalyst expressions, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in nautical miles used by every distance in the library.
EARTH_RADIUS_NM = 3440.065
# Metres per nautical mile.
METRES_PER_NM = 1852.0
# Degrees of latitude per nautical mile used by the flat box prefilter.
DEG_PER_NM_FLAT = 1.0 / 60.0
# Default grid cell size in degrees for proximity blocking.
DEFAULT_CELL_DEG = 0.15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_nm(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in nautical miles between two points given in degrees.

    ``2·R·asin(min(1, √h))`` with ``h = sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2)``.
    The clamp uses ``when`` rather than ``least`` so that a NULL input stays NULL.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2.0), 2)
    root = F.sqrt(h)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_NM) * F.asin(clamped)


def grid_cell(coord: Column | str, cell_deg: float = DEFAULT_CELL_DEG) -> Column:
    """Index of the grid cell holding ``coord`` (degrees), rounding down, not toward zero."""
    return F.floor(_col(coord) / F.lit(float(cell_deg))).cast("int")


def flat_box(centre_lat: float, centre_lon: float, radius_nm: float) -> tuple[float, float, float, float]:
    """Flat latitude/longitude box around a centre: ``lat ± r/60``, ``lon ± r/(60·cos lat)``.

    Returns ``(lat_min, lat_max, lon_min, lon_max)``. It neither wraps at ±180° nor
    is guaranteed to hold the whole circle far from the equator.
    """
    dlat = radius_nm * DEG_PER_NM_FLAT
    dlon = radius_nm * DEG_PER_NM_FLAT / math.cos(math.radians(centre_lat))
    return centre_lat - dlat, centre_lat + dlat, centre_lon - dlon, centre_lon + dlon


def flat_box_predicate(lat: Column | str, lon: Column | str, centre_lat: float, centre_lon: float,
                       radius_nm: float) -> Column:
    lat_min, lat_max, lon_min, lon_max = flat_box(centre_lat, centre_lon, radius_nm)
    return _col(lat).between(lat_min, lat_max) & _col(lon).between(lon_min, lon_max)


def safe_box_predicate(lat: Column | str, lon: Column | str, centre_lat: float, centre_lon: float,
                       radius_nm: float) -> Column:
    """A literal box that always contains the great-circle disc, used as a cheap prefilter.

    It is at least as wide as the flat box, widens longitude to ``asin(sin δ / cos φ)``
    where that is larger, wraps across ±180°, and drops the longitude bound when the
    disc holds a pole. Catalyst folds it to constants, so on typed Parquet input the
    bounds reach the scan as pushed filters.
    """
    lat_c = _col(lat)
    lon_c = _col(lon)
    delta = radius_nm / EARTH_RADIUS_NM  # angular radius, radians
    pad = 1e-9
    dlat = max(math.degrees(delta), radius_nm * DEG_PER_NM_FLAT) + pad
    lat_pred = lat_c.between(centre_lat - dlat, centre_lat + dlat)
    phi = math.radians(centre_lat)
    if delta >= math.pi / 2 - abs(phi) or delta >= math.pi:
        return lat_pred
    dlon = math.degrees(math.asin(min(1.0, math.sin(delta) / math.cos(phi))))
    flat = radius_nm * DEG_PER_NM_FLAT / math.cos(phi)
    dlon = max(dlon, flat) + pad
    if dlon >= 180.0:
        return lat_pred
    lo = centre_lon - dlon
    hi = centre_lon + dlon
    if lo < -180.0:
        lon_pred = (lon_c >= lo + 360.0) | (lon_c <= hi)
    elif hi > 180.0:
        lon_pred = (lon_c >= lo) | (lon_c <= hi - 360.0)
    else:
        lon_pred = lon_c.between(lo, hi)
    return lat_pred & lon_pred
