"""Spatial interpolation of AQI between measured grid cells."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, explode, floor, lit, when

from hazelake.functions.geo import grid_cell
from hazelake.models.solver import conjugate_gradient
from hazelake.sources.bronze import read_aqi_readings
from hazelake.sources.storage import materialize

MAP_MARGIN = 2
TILE_SIDE = 64
TOLERANCE = 1e-3

_MONTH = ("year", "month")
_CELL = ("cell_row", "cell_col")


def interpolate_map(
    aqi_readings: DataFrame, tile_side: int = TILE_SIDE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return monthly AQI for measured cells, and fill nearby cells by Laplace interpolation.

    Each unmeasured cell takes the mean of its edge-adjacent neighbours. Every cell is close to a
    measured one, so the influence of distant cells decays exponentially. Tiles are therefore solved
    independently, each with a half-tile halo whose boundary is fixed at the current estimate. Each
    cell also tracks the fraction of the initial error that may remain in it (``doubt``). Sweeps
    repeat until the error bound is within ``tolerance``; one is usually enough.
    """
    cells = _initial_estimates(aqi_readings)
    schema = cells.schema

    def solve(key: tuple, padded_tile: pd.DataFrame) -> pd.DataFrame:
        return _solve_tile(padded_tile, np.array(key[-2:]) * tile_side, tile_side)[
            schema.names
        ]

    while True:
        tiled_cells = cells
        for axis in _CELL:
            first_tile = floor((col(axis) - tile_side // 2) / tile_side)
            tiled_cells = tiled_cells.withColumn(
                f"tile_{axis}", explode(array(first_tile, first_tile + 1))
            )
        tiles = tiled_cells.groupBy(*_MONTH, *(f"tile_{axis}" for axis in _CELL))
        cells = materialize(tiles.applyInPandas(solve, schema))
        error_bound = cells.agg(F.max("doubt") * (F.max("aqi") - F.min("aqi"))).first()[
            0
        ]
        if (error_bound or 0) <= tolerance:
            return cells.drop("doubt")


def _initial_estimates(aqi_readings: DataFrame) -> DataFrame:
    """Build each month's grid, initialising unmeasured cells to the mean of nearby measured cells."""
    offsets = lit(list(range(-MAP_MARGIN, MAP_MARGIN + 1)))
    measured_aqi = F.max(when((col("down") == 0) & (col("across") == 0), col("aqi")))
    return (
        aqi_readings.groupBy(*_MONTH, *grid_cell())
        .agg(avg("aqi").alias("aqi"))
        .withColumn("down", explode(offsets))
        .withColumn("across", explode(offsets))
        .groupBy(
            *_MONTH,
            (col("cell_row") + col("down")).alias("cell_row"),
            (col("cell_col") + col("across")).alias("cell_col"),
        )
        .agg(
            measured_aqi.isNotNull().alias("measured"),
            coalesce(measured_aqi, avg("aqi")).alias("aqi"),
            measured_aqi.isNull().cast("double").alias("doubt"),
        )
    )


def _solve_tile(
    padded_tile: pd.DataFrame, origin: np.ndarray, tile_side: int
) -> pd.DataFrame:
    """Interpolate a tile together with its half-tile halo, and return only the tile's cells."""
    positions = padded_tile[list(_CELL)].to_numpy() - origin
    in_tile = ((positions >= 0) & (positions < tile_side)).all(axis=1)
    on_boundary = np.isin(
        positions, (tile_side // 2 - tile_side, tile_side // 2 + tile_side - 1)
    ).any(axis=1)
    is_free = ~(padded_tile["measured"].to_numpy() | on_boundary)
    if not (in_tile & is_free).any():
        return padded_tile[in_tile]

    # Indices of each free cell's four neighbours. Missing ones get -1, the zero appended below.
    rows, cols = (positions - positions.min(axis=0) + 1).T
    index = np.full((rows.max() + 2, cols.max() + 2), -1)
    index[rows, cols] = np.arange(len(padded_tile))
    offsets = ((-1, 0), (1, 0), (0, -1), (0, 1))
    neighbours = np.array(
        [index[rows + d_row, cols + d_col][is_free] for d_row, d_col in offsets]
    )
    degree = (neighbours >= 0).sum(axis=0)

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.append(values, 0)[neighbours].sum(axis=0)

    def apply_laplacian(free_values: np.ndarray) -> np.ndarray:
        values = np.zeros(len(padded_tile))
        values[is_free] = free_values
        return degree * free_values - sum_neighbours(values)

    def interpolate(column: str) -> np.ndarray:
        values = np.where(is_free, 0, padded_tile[column])
        fixed_values = values[~is_free]
        solution = conjugate_gradient(
            apply_laplacian, sum_neighbours(values), 1e-11 * np.abs(fixed_values).max()
        )
        values[is_free] = solution.clip(fixed_values.min(), fixed_values.max())
        return values

    return padded_tile.assign(aqi=interpolate("aqi"), doubt=interpolate("doubt"))[
        in_tile
    ]


def map_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly AQI for grid cells without a location from nearby measured cells."""
    return interpolate_map(read_aqi_readings(spark, data_dir))
