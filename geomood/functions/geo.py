"""Point geometry as plain columns: WKT text plus numeric lat and lon."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# A number as the JVM or any JSON writer may spell it, exponent allowed.
_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_WKT_POINT = rf"^\s*POINT\s*\(\s*({_NUMBER})\s+({_NUMBER})\s*\)\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def geotagged(coordinates: Column | str = "geo.coordinates") -> Column:
    """True when a coordinate array holds at least two non-null leading values."""
    c = _c(coordinates)
    return F.coalesce(
        (F.size(c) >= 2) & F.get(c, 0).isNotNull() & F.get(c, 1).isNotNull(),
        F.lit(False))


def first(coordinates: Column | str) -> Column:
    return F.get(_c(coordinates), 0)


def second(coordinates: Column | str) -> Column:
    return F.get(_c(coordinates), 1)


def wkt_point(lon: Column | str, lat: Column | str) -> Column:
    """``POINT (lon lat)`` with numbers printed as the JVM prints doubles."""
    return F.concat(F.lit("POINT ("), _c(lon).cast("string"), F.lit(" "),
                    _c(lat).cast("string"), F.lit(")"))


def wkt_x(wkt: Column | str) -> Column:
    """The x (longitude) of a WKT point; null when it does not parse."""
    c = _c(wkt)
    return F.when(c.rlike(_WKT_POINT),
                  F.regexp_extract(c, _WKT_POINT, 1).try_cast("double"))


def wkt_y(wkt: Column | str) -> Column:
    """The y (latitude) of a WKT point; null when it does not parse."""
    c = _c(wkt)
    return F.when(c.rlike(_WKT_POINT),
                  F.regexp_extract(c, _WKT_POINT, 2).try_cast("double"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def trimmed_double(text: Column | str) -> Column:
    """Text without surrounding spaces and tabs, read as a double."""
    return F.regexp_replace(_c(text), r"^[ \t\r\n\f]+|[ \t\r\n\f]+$", "").try_cast("double")
