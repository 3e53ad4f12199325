"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from layover.functions.values import ColumnOrName, to_column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that coordinates are in range and not (0, 0), which GPS receivers report without a signal. Never null."""
    latitude = to_column(latitude)
    longitude = to_column(longitude)
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def distance(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(to_column(lat_b) - to_column(lat_a)) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(to_column(lon_b) - to_column(lon_a)) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Floating-point error can push the haversine of antipodal points above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def wrap_longitude(degrees: Column) -> Column:
    """Normalize a longitude or longitude difference to the range [-180, 180)."""
    return F.pmod(degrees + 180, F.lit(360)) - 180


def to_cartesian(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, which avoids special cases at the poles and the antimeridian."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return (
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )
