"""Coordinate and distance expressions for a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    avg,
    col,
    cos,
    degrees,
    hypot,
    isnotnull,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    when,
)

from shopshed.functions import ColumnOrName, to_column

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Longitude and latitude in degrees.
Point = tuple[ColumnOrName, ColumnOrName]
DEFAULT_POINT: Point = ("lon", "lat")
STORE_POINT: Point = ("store_lon", "store_lat")
SITE_POINT: Point = ("site_lon", "site_lat")
AXES = ("x", "y", "z")


def longitude(value: ColumnOrName) -> Column:
    """Return the value if it is a valid longitude, otherwise null."""
    return when(F.abs(value) <= 180.0, to_column(value))


def latitude(value: ColumnOrName) -> Column:
    """Return the value if it is a valid latitude, otherwise null."""
    return when(F.abs(value) <= 90.0, to_column(value))


def has_coordinates(point: Point = DEFAULT_POINT) -> Column:
    """Check whether both coordinates are non-null."""
    return isnotnull(point[0]) & isnotnull(point[1])


def alias_coordinates(point: Point) -> list[Column]:
    """Alias ``lon`` and ``lat`` to the point's column names to avoid name collisions in a join."""
    return [col("lon").alias(point[0]), col("lat").alias(point[1])]


def centroid() -> list[Column]:
    """Return aggregates for the unweighted means of ``lon`` and ``lat``, ignoring nulls in each independently."""
    return [avg("lon").alias("lon"), avg("lat").alias("lat")]


def distance_m(a: Point, b: Point) -> Column:
    """Compute the haversine great-circle distance in metres. Return null if any coordinate is null."""
    half_degree_rad = math.pi / 360.0
    sin_half_dlon = sin((to_column(b[0]) - to_column(a[0])) * half_degree_rad)
    sin_half_dlat = sin((to_column(b[1]) - to_column(a[1])) * half_degree_rad)
    haversine = F.pow(sin_half_dlat, 2.0) + cos(radians(a[1])) * cos(
        radians(b[1])
    ) * F.pow(sin_half_dlon, 2.0)
    # Rounding error can push the term above 1 for antipodal points. Clamping with ``least`` would not propagate nulls.
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def distance_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build a SQL expression over the named columns that matches ``distance_m`` exactly."""
    lon_term, lat_term = (
        f"pow(sin(({b} - {a}) * (pi() / 360)), 2)"
        for a, b in ((lon_a, lon_b), (lat_a, lat_b))
    )
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    return f"(nanvl(asin(sqrt({haversine})), pi() / 2) * {2 * EARTH_RADIUS_M}D)"


def metres_to_km(metres: ColumnOrName) -> Column:
    """Convert metres to kilometres, rounded to 3 decimal places for reporting."""
    return F.round(to_column(metres) / 1000.0, 3)


def to_unit_vector(point: Point = DEFAULT_POINT) -> list[Column]:
    """Convert a point to unit-sphere ``x``, ``y``, ``z``, avoiding special cases at the poles and antimeridian."""
    lon = radians(point[0])
    lat = radians(point[1])
    return [
        (cos(lat) * cos(lon)).alias("x"),
        (cos(lat) * sin(lon)).alias("y"),
        sin(lat).alias("z"),
    ]


def vector_to_lon_lat(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a vector of any magnitude to longitude and latitude."""
    return degrees(atan2(y, x)), degrees(atan2(z, hypot(x, y)))
