"""Great-circle distance and a spatial grid for range joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371.0 km."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * (2 * F.atan2(F.sqrt(a), F.sqrt(1 - a)))


def _cell_size(max_km: float) -> float:
    """Edge of a cube cell on the unit sphere's 3-D embedding.

    Two points within ``max_km`` along the surface are within the chord
    ``2 sin(max_km / 2R)`` in space; a small margin absorbs rounding.
    """
    return 2 * math.sin(max_km / (2 * EARTH_RADIUS_KM)) * 1.001 + 1e-12


def grid_cell(lat: Column, lon: Column, max_km: float) -> Column:
    """Struct (x, y, z) of the cube cell holding the point.

    Works at the poles and across the antimeridian, unlike a lat/lon grid.
    """
    size = _cell_size(max_km)
    la, lo = F.radians(lat), F.radians(lon)
    x = F.cos(la) * F.cos(lo)
    y = F.cos(la) * F.sin(lo)
    z = F.sin(la)
    return F.struct(
        F.floor(x / size).alias("x"),
        F.floor(y / size).alias("y"),
        F.floor(z / size).alias("z"),
    )


def neighbour_cells(cell: Column) -> Column:
    """Array of the 27 cells around and including ``cell``."""
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return F.flatten(F.transform(steps, lambda dx: F.flatten(F.transform(
        steps, lambda dy: F.transform(steps, lambda dz: F.struct(
            (cell["x"] + dx).alias("x"),
            (cell["y"] + dy).alias("y"),
            (cell["z"] + dz).alias("z"),
        )))))
    )
