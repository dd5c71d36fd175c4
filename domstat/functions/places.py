"""Points on the earth, given as latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The earth's radius in metres, taken as a sphere.
EARTH_RADIUS = 6_371_000.0


def is_point(latitude: Column, longitude: Column) -> Column:
    """Whether the pair names a place; null, NaN, out of range and twice zero don't."""
    there = latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0))
    return F.coalesce(there, F.lit(False))


def great_circle(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Metres between two points along the sphere, exact to a micrometre for near and for opposite points."""
    a, b, turn = F.radians(latitude), F.radians(other_latitude), F.radians(other_longitude - longitude)
    across = F.cos(b) * F.sin(turn)
    along = F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn)
    towards = F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn)
    return EARTH_RADIUS * F.atan2(F.sqrt(across * across + along * along), towards)
