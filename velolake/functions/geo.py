"""Great-circle distance between docking stations as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velolake.settings import EARTH_RADIUS_KM


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def great_circle_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    same_point_km: float | None = None,
    radius_km: float = EARTH_RADIUS_KM,
    places: int = 2,
) -> Column:
    """Spherical law of cosines distance in km, rounded half away from zero.

    ``radius * acos(sin p1 sin p2 + cos p1 cos p2 cos(l1 - l2))`` with the
    ``acos`` argument clamped to [-1, 1] so rounding error never yields NaN.
    Exactly equal coordinate pairs give ``same_point_km`` (NULL by default, as
    round trips carry no distance), and any NULL coordinate gives NULL.
    """
    lat1, lon1, lat2, lon2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cos_angle = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(
        F.radians(lon1) - F.radians(lon2)
    )
    clamped = F.when(cos_angle > 1.0, F.lit(1.0)).when(cos_angle < -1.0, F.lit(-1.0)).otherwise(cos_angle)
    km = F.round(F.lit(radius_km) * F.acos(clamped), places)
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    same_point = (lat1 == lat2) & (lon1 == lon2)
    return (
        F.when(any_null, F.lit(None).cast("double"))
        .when(same_point, F.lit(same_point_km).cast("double"))
        .otherwise(km)
    )


def is_located(lat: Column | str, lon: Column | str) -> Column:
    """Both coordinates present and not NaN."""
    lat, lon = _c(lat), _c(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
