"""Distances and grid cells on a spherical Earth.

Cells are 3D Cartesian cubes rather than latitude/longitude boxes, so the poles and the antimeridian
need no special handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are non-null and in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_unit_sphere(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to an [x, y, z] point on the unit sphere."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def _axis_cell_index(
    coordinate: Column, cell_km: float, offset_km: float = 0.0
) -> Column:
    return F.floor((coordinate * EARTH_RADIUS_KM + offset_km) / cell_km)


def grid_cell_id(point: Column, cell_km: float) -> Column:
    """Return the id of the grid cell containing a point on the unit sphere."""
    return F.xxhash64(*(_axis_cell_index(point[axis], cell_km) for axis in range(3)))


def nearby_cell_ids(point: Column, radius_km: float, cell_km: float) -> Column:
    """Return the ids of all cells that may contain a location within ``radius_km`` of ``point``."""
    xs, ys, zs = (
        F.sequence(
            _axis_cell_index(point[axis], cell_km, -radius_km),
            _axis_cell_index(point[axis], cell_km, radius_km),
        )
        for axis in range(3)
    )
    cell_ids = F.transform(
        xs,
        lambda x: F.transform(
            ys, lambda y: F.transform(zs, lambda z: F.xxhash64(x, y, z))
        ),
    )
    return F.flatten(F.flatten(cell_ids))
