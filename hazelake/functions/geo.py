"""Geospatial expressions for grid cells and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, least, lit, radians, sin, sqrt

from hazelake.functions import ColumnOrName

EARTH_RADIUS_M = 6_371_000
CELLS_PER_DEGREE = 4


def grid_cell() -> list[Column]:
    """Map a row's coordinates to ``cell_row`` and ``cell_col`` on the quarter-degree grid."""
    return [
        floor(col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_row"),
        floor(col("longitude") * CELLS_PER_DEGREE).cast("int").alias("cell_col"),
    ]


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` in metres.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    axis_distance = cos(radians(latitude)) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(radians(longitude)),
        "y": axis_distance * sin(radians(longitude)),
        "z": sin(radians(latitude)) * EARTH_RADIUS_M,
    }


def great_circle_metres(dx: Column, dy: Column, dz: Column) -> Column:
    """Compute the great-circle distance, in whole metres, from two points' Cartesian deltas."""
    chord = sqrt(dx * dx + dy * dy + dz * dz)
    diameter = 2 * EARTH_RADIUS_M
    return floor(asin(least(chord / diameter, lit(1.0))) * diameter + 0.5).cast("int")
