"""Distances between warehouses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, greatest, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two structs of non-null ``latitude`` and ``longitude``.

    Coordinates are subtracted as decimals, before conversion to floating point, so points equally
    far east and west get exactly the same distance.
    """

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(destination[axis] - origin[axis]) / 2), 2)

    lon_scale = cos(radians(origin["latitude"])) * cos(radians(destination["latitude"]))
    hav = haversine("latitude") + lon_scale * haversine("longitude")
    return 2 * EARTH_RADIUS_KM * asin(sqrt(greatest(lit(0.0), least(lit(1.0), hav))))
