"""Great-circle distance and the grid used to join points within a radius."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def cell_height_deg(radius_m: float) -> float:
    """Height of a grid row: half again the radius, so neighbours are always one row away."""
    return 1.5 * radius_m / METRES_PER_DEGREE


def grid_row(lat: Column, height: float) -> Column:
    return F.floor(lat / F.lit(height)).cast("long")


def cell_width_deg(row: Column, height: float) -> Column:
    """Width in longitude of the cells of a row: wide enough that a point within the radius
    of any probe in this row or its neighbours lies at most one cell away. Near the poles
    the whole row is one cell."""
    edge = F.greatest(F.abs(row * F.lit(height)), F.abs((row + 1) * F.lit(height))) + F.lit(height)
    cos_edge = F.cos(F.radians(F.least(edge, F.lit(89.9))))
    width = F.lit(height) / cos_edge
    # A whole number of equal cells, so that the last one is no narrower than the rest.
    fitted = F.lit(360.0) / F.greatest(F.floor(F.lit(360.0) / width), F.lit(1))
    return F.when(edge >= F.lit(89.9), F.lit(360.0)).otherwise(fitted)


def cells_in_row(width: Column) -> Column:
    return F.round(F.lit(360.0) / width).cast("long")


def grid_cell(lon: Column, width: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / width).cast("long"), cells_in_row(width))
