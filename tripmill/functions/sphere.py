"""Spherical geometry. Coordinates are longitudes (x) and latitudes (y) in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180

Coordinates = tuple[Column, Column]


def coordinate_columns(prefix: str) -> Coordinates:
    """Return the columns `<prefix>_x` and `<prefix>_y`."""
    return F.col(f"{prefix}_x"), F.col(f"{prefix}_y")


def distance_km(start: Coordinates, end: Coordinates) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    (start_x, start_y), (end_x, end_y) = start, end
    lat_term = F.pow(F.sin(F.radians(end_y - start_y) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(end_x - start_x) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(start_y)) * F.cos(F.radians(end_y)) * lon_term
    )
    # Between antipodes, floating-point error can push the sine just above 1.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def trip_length_km() -> Column:
    """Return the distance between a row's `origin` and `destination` coordinates."""
    return distance_km(coordinate_columns("origin"), coordinate_columns("destination"))


def to_unit_vector(point: Coordinates) -> tuple[Column, Column, Column]:
    """Convert coordinates to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    longitude = F.radians(point[0])
    latitude = F.radians(point[1])
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )


def vector_to_coordinates(u: Column, v: Column, w: Column) -> Coordinates:
    """Convert a 3D vector of any length to longitude and latitude."""
    return F.degrees(F.atan2(v, u)), F.degrees(F.atan2(w, F.hypot(u, v)))


def circle_bounding_box(centre: Coordinates, radius_km: Column) -> dict[str, Column]:
    """Return a circle's bounding box; `west > east` if it crosses the antimeridian."""
    x, y = centre
    radius_degrees = radius_km / KM_PER_DEGREE + 1e-6
    contains_pole = F.abs(y) + radius_degrees >= 90
    half_width = F.degrees(
        F.asin(F.sin(F.radians(radius_degrees)) / F.cos(F.radians(y)))
    )
    return {
        "west": F.when(contains_pole, -180.0).otherwise(
            F.pmod(x - half_width + 180, 360) - 180
        ),
        "south": y - radius_degrees,
        "east": F.when(contains_pole, 180.0).otherwise(
            F.pmod(x + half_width + 180, 360) - 180
        ),
        "north": y + radius_degrees,
    }
