"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from citymetrics.schemas import LATITUDE, LONGITUDE

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance. Decimal subtraction is exact, so symmetric offsets tie."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(haversine.isNotNull(), 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Return an Earth-centred (x, y, z) struct in km, avoiding pole and antimeridian edge cases."""
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    return expr(f"""named_struct(
        'x', {EARTH_RADIUS_KM}D * cos({lat}) * cos({lon}),
        'y', {EARTH_RADIUS_KM}D * cos({lat}) * sin({lon}),
        'z', {EARTH_RADIUS_KM}D * sin({lat}))""")


def chord_km(arc_km: float) -> float:
    """Return the straight-line distance between two points ``arc_km`` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def format_point(latitude: str, longitude: str) -> str:
    """Return SQL for a ``latitude,longitude`` string that uniquely identifies a vertex."""
    return f"concat({latitude}, ',', {longitude})"


def format_degrees(degrees: str) -> str:
    """Return SQL that formats a coordinate with all its decimals. A plain cast may give 1E-8."""
    fraction = f"substr(string(abs({degrees}) - floor(abs({degrees})) + 1), 2)"
    return f"concat(if({degrees} < 0, '-', ''), int(abs({degrees})), {fraction})"


def parse_point(point: str, prefix: str = "") -> list[str]:
    """Return SQL that splits a `format_point` string into latitude and longitude columns."""
    return [
        f"cast(split_part({point}, ',', 1) as {LATITUDE.sql_type}) AS {prefix}latitude",
        f"cast(split_part({point}, ',', 2) as {LONGITUDE.sql_type}) AS {prefix}longitude",
    ]


def z_order(latitude: str, longitude: str) -> Column:
    """Return a Z-order sort key that tends to cluster nearby points, at about 10 m resolution."""
    row, column = (f"bigint(({axis} + 1000) * 8192)" for axis in (latitude, longitude))
    interleave = (
        f"(key, bit) -> key * 4 + getbit({row}, bit) * 2 + getbit({column}, bit)"
    )
    return expr(f"aggregate(sequence(23, 0), 0L, {interleave})")
