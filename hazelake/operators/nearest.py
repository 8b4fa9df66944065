"""Exact geospatial nearest-neighbour search that avoids all-pairs joins in dense areas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from hazelake.feeds import COORDINATE_COLUMNS
from hazelake.functions.geo import to_cartesian, great_circle_metres
from hazelake.sources.storage import materialize

_AXES = ("x", "y", "z")

# Cubes with at most this many sites are searched exhaustively; denser cubes are subdivided.
MAX_LEAF_SITES = 128
_DIVISIONS = 4


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    name_cols: Sequence[str],
    radius_m: int,
    max_leaf_sites: int = MAX_LEAF_SITES,
) -> DataFrame:
    """Find each distinct point's nearest site with matching ``keys`` within the radius, if any.

    Both inputs need latitude and longitude columns. Returns the point's keys and coordinates,
    ``distance_m`` in whole metres, and ``site``, a struct of ``name_cols`` that also breaks ties.

    Uses branch-and-bound search over a grid of cubes. Each cube in range of a point provides a
    candidate site and a lower bound for all its sites. Cubes that cannot improve on the best
    candidate are pruned, leaf cubes are searched, and dense cubes are subdivided for the next
    iteration. A point is never joined to more than ``max_leaf_sites`` sites per cube.
    """
    point_cols = [*keys, *COORDINATE_COLUMNS]
    search_radius = radius_m + 1.0
    cube_size = 2 * search_radius
    sites = _with_cartesian_coordinates(
        sites.groupBy(*point_cols).agg(F.min(struct(*name_cols)).alias("site")),
        "site_at",
    )
    sites = materialize(
        sites.drop(*COORDINATE_COLUMNS).withColumn(
            "cube", _cube_index("site_at", cube_size)
        )
    )
    frontier = _explode_nearby_cubes(
        _with_cartesian_coordinates(points.select(*point_cols).distinct(), "at"),
        search_radius,
        cube_size,
    )

    candidates = []
    while True:
        sites = sites.withColumns(
            {"parent": col("cube"), "cube": _cube_index("site_at", cube_size)}
        )
        frontier = frontier.select(*point_cols, "at", col("cube").alias("parent"))
        frontier = materialize(_candidate_cubes(frontier, sites, keys, radius_m))
        is_leaf = col("sites") <= max_leaf_sites
        can_improve = col("bound") < col("best")
        leaf_pairs = frontier.filter(can_improve & is_leaf).join(sites, [*keys, "cube"])
        candidates.append(frontier.select(*point_cols, "best"))
        candidates.append(
            leaf_pairs.select(*point_cols, _site_candidate(col("site"), col("site_at")))
        )

        frontier = frontier.filter(can_improve & ~is_leaf)
        if frontier.isEmpty():
            break
        sites = materialize(sites.join(frontier, [*keys, "cube"], "left_semi"))
        cube_size /= _DIVISIONS

    return (
        reduce(DataFrame.union, candidates)
        .filter(col("best.distance_m") <= radius_m)
        .groupBy(*point_cols)
        .agg(F.min("best").alias("best"))
        .select(*point_cols, "best.*")
    )


def _with_cartesian_coordinates(df: DataFrame, name: str) -> DataFrame:
    position = to_cartesian(*COORDINATE_COLUMNS)
    return df.withColumn(name, struct(*(position[axis].alias(axis) for axis in _AXES)))


def _cube_index(position_col: str, cube_size: float) -> Column:
    return struct(
        *(floor(col(position_col)[axis] / cube_size).alias(axis) for axis in _AXES)
    )


def _explode_nearby_cubes(
    points: DataFrame, radius: float, cube_size: float
) -> DataFrame:
    """Explode each point into one row per ``cube`` within ``radius`` of it along every axis."""
    for axis in _AXES:
        bounds = (
            floor((col("at")[axis] + offset) / cube_size)
            for offset in (-radius, radius)
        )
        points = points.withColumn(axis, explode(sequence(*bounds)))
    return points.withColumn("cube", struct(*_AXES))


def _distance_site_struct(deltas: Sequence[Column], site: Column) -> Column:
    return struct(great_circle_metres(*deltas).alias("distance_m"), site.alias("site"))


def _site_candidate(site: Column, site_position: Column) -> Column:
    return _distance_site_struct(
        [col("at")[axis] - site_position[axis] for axis in _AXES], site
    )


def _candidate_cubes(
    frontier: DataFrame, sites: DataFrame, keys: Sequence[str], radius_m: int
) -> DataFrame:
    """Return the cubes in each frontier ``parent`` that may contain the point's nearest site.

    ``bound`` is the distance to the bounding box of a cube's sites, paired with their minimum name.
    ``best`` is the point's nearest candidate, taking the first site by name from each of its cubes.
    """
    cubes = sites.groupBy(*keys, "parent", "cube").agg(
        count("*").alias("sites"),
        F.min(struct("site", "site_at")).alias("first"),
        *(F.min(f"site_at.{axis}").alias(f"low_{axis}") for axis in _AXES),
        *(F.max(f"site_at.{axis}").alias(f"high_{axis}") for axis in _AXES),
    )
    position, first = col("at"), col("first")
    deltas = [
        greatest(
            col(f"low_{axis}") - position[axis],
            position[axis] - col(f"high_{axis}"),
            lit(0.0),
        )
        for axis in _AXES
    ]
    best = F.min(_site_candidate(first.site, first.site_at)).over(
        Window.partitionBy(*keys, *COORDINATE_COLUMNS)
    )
    return (
        frontier.join(cubes, [*keys, "parent"])
        .withColumn("bound", _distance_site_struct(deltas, first.site))
        .filter(col("bound.distance_m") <= radius_m)
        .select(
            *keys,
            *COORDINATE_COLUMNS,
            "at",
            "cube",
            "sites",
            "bound",
            best.alias("best"),
        )
        .filter(col("bound") <= col("best"))
    )
