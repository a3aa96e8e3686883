"""Great-circle distances and spatial grid indexing on a spherical Earth."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between points given in degrees; exactly 0 for equal points."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    lon_term = (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * haversine(lon_b - lon_a)
    )
    hav_angle = F.least(F.abs(haversine(lat_b - lat_a) + lon_term), F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(hav_angle))


def spatial_cell(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """Return the id of the 3D grid cell, ``2 * radius_km`` wide, containing a surface point.

    Unlike a latitude/longitude grid, a 3D grid has no edge cases at the poles or the antimeridian.
    """
    return F.xxhash64(
        *map(F.floor, _to_grid_coordinates(latitude, longitude, radius_km))
    )


def neighbor_cells(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """Return the eight :func:`spatial_cell` ids covering a ``radius_km`` radius around a point."""
    lower = [
        F.floor(coord - 0.5)
        for coord in _to_grid_coordinates(latitude, longitude, radius_km)
    ]
    corners = product(*((index, index + 1) for index in lower))
    return F.array(*(F.xxhash64(*corner) for corner in corners))


def _to_grid_coordinates(
    latitude: Column, longitude: Column, radius_km: float
) -> list[Column]:
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [coord * (EARTH_RADIUS_KM / (2 * radius_km)) for coord in unit_vector]
