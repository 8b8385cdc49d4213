"""Coordinates from location text and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hivewatch.functions.parsing import finite_decimal, has_fields

EARTH_RADIUS_KM = 6371.0087714
"""Mean Earth radius used for distances, in kilometres."""


# White space ignored around each coordinate: space, tab, line feed, carriage return,
# form feed and vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"


def parse_latlon(geolocation: Column | str) -> Column:
    """``struct(lat, lon)`` from ``"lat,lon"`` text; both null unless the text has exactly one comma,
    each side (surrounding white space ignored) is a plain decimal number, |lat| <= 90 and
    |lon| <= 180.  Built from byte-level checks, so it stays cheap when Catalyst inlines it
    into filters."""
    g = F.col(geolocation) if isinstance(geolocation, str) else geolocation
    one_comma = has_fields(g, 2) & ~has_fields(g, 3)
    lat = finite_decimal(F.btrim(F.substring_index(g, ",", 1), F.lit(_WHITE_SPACE)))
    lon = finite_decimal(F.btrim(F.substring_index(g, ",", -1), F.lit(_WHITE_SPACE)))
    ok = F.coalesce(one_comma & (F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))
    return F.struct(F.when(ok, lat).alias("lat"), F.when(ok, lon).alias("lon"))


def haversine_km(lat: Column, lon: Column, lat0: float, lon0: float) -> Column:
    """Great-circle distance in km from ``(lat0, lon0)``; null when a coordinate is null.

    The haversine form wraps the antimeridian and the poles without special cases.
    """
    phi1, phi0 = F.radians(lat), F.lit(math.radians(lat0))
    dphi = F.radians(lat - F.lit(lat0))
    dlmb = F.radians(lon - F.lit(lon0))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi0) * F.pow(F.sin(dlmb / 2), 2)
    distance = 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    return F.when(lat.isNotNull() & lon.isNotNull(), distance)


def latitude_band(lat: Column, lat0: float, km: float) -> Column:
    """A cheap necessary condition for ``distance <= km``: the latitude differs by at most the
    arc of ``km``.  Longitude gets no box, which would be wrong near the poles and antimeridian."""
    degrees = math.degrees(km / EARTH_RADIUS_KM) + 1e-9
    return (lat >= F.lit(lat0 - degrees)) & (lat <= F.lit(lat0 + degrees))
