"""Small numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Averages and correlations are rounded to this many decimals, so a stored
# result is identical whatever order partitions were combined in.
STABLE_DECIMALS = 10


def fill_zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def guarded_percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half to even; NULL unless ``whole > 0``."""
    ratio = part.cast("double") * F.lit(100.0) / whole.cast("double")
    return F.when(whole > 0, F.bround(ratio, places))


def stable(col: Column) -> Column:
    """A floating-point result rounded to ``STABLE_DECIMALS`` places."""
    return F.round(col, STABLE_DECIMALS)


def non_null_key(col: Column) -> Column:
    """A group key with NULL replaced by empty text."""
    return F.coalesce(col, F.lit(""))


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in kilometres between two points given in degrees.

    NULL when any coordinate is NULL.  The haversine term is capped at 1 so
    that rounding on nearly opposite points cannot leave ``asin``'s domain;
    the cap is a ``CASE``, since ``least`` would turn a NULL term into 1.
    """
    half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    half_dlng = F.sin(F.radians(lng2 - lng1) / 2)
    term = half_dlat * half_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_dlng * half_dlng
    capped = F.when(term > 1.0, F.lit(1.0)).otherwise(term)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(capped))


def great_circle_km_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """``great_circle_km`` as a DuckDB expression."""
    half_dlat = f"sin(radians({lat2} - {lat1}) / 2)"
    half_dlng = f"sin(radians({lng2} - {lng1}) / 2)"
    term = (
        f"({half_dlat} * {half_dlat} + cos(radians({lat1})) * cos(radians({lat2})) * {half_dlng} * {half_dlng})"
    )
    return f"({2 * EARTH_RADIUS_KM} * asin(sqrt(CASE WHEN {term} > 1.0 THEN 1.0 ELSE {term} END)))"
