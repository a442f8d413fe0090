"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcraft.functions.text import col_of

# Earth radius in miles used by the haversine formula, and miles per kilometre factor.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Haversine distance between two points given in degrees, in miles
    (``unit='mi'``) or kilometres (``unit='km'``)."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dlat = p2 - p1
    dlon = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def with_distance(
    pairs: DataFrame, lat1: str = "lat_1", lon1: str = "lon_1", lat2: str = "lat_2", lon2: str = "lon_2",
    unit: str = "mi", out: str = "distance",
) -> DataFrame:
    """Add the great-circle distance of each row's point pair."""
    return pairs.withColumn(out, haversine_distance(lat1, lon1, lat2, lon2, unit))
