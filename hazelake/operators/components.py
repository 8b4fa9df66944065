"""Connected components for graphs and for the occupied cells of a lattice."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from hazelake.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
    grows with the logarithm of a component's size rather than with its diameter, the edge count
    never increases, and no task collects a node's adjacency list.
    """
    current_edges = materialize(_canonical_edges(edges, *edges.columns))
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _canonical_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    ordered = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return ordered.filter(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), col("high") == col("node"))
    member = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonical_edges(joined.withColumn("member", member), "member", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("inner")
    )
    return nodes.filter(col("inner")).isEmpty()


def lattice_components(
    cells: DataFrame, shifts: Sequence[int], tile_bits: int = 5
) -> DataFrame:
    """Label each ``cell`` with its ``component``, the smallest cell reachable via shared faces.

    A cell ID packs one coordinate at each bit offset in ``shifts``, with enough headroom that
    incrementing one never overflows into the next. Tiles of ``2 ** tile_bits`` cells per side are
    labelled locally, so the distributed search only processes edges that cross tile boundaries.
    """
    strides = [1 << shift for shift in shifts]
    local_mask = sum(((1 << tile_bits) - 1) << shift for shift in shifts)

    def tile_id(cell_col: str) -> Column:
        return col(cell_col).bitwiseAND(~local_mask)

    def label_tile(tile_cells: pa.Table) -> pa.Table:
        cell_ids = np.sort(tile_cells["cell"].to_numpy())
        return pa.table(
            {"cell": cell_ids, "piece": _label_tile_components(cell_ids, strides)}
        )

    tiles = cells.select("cell", tile_id("cell").alias("tile")).groupBy("tile")
    local_components = materialize(
        tiles.applyInArrow(label_tile, "cell bigint, piece bigint")
    )
    neighbours = explode(array(*(col("cell") + stride for stride in strides)))
    cross_tile_edges = (
        local_components.withColumn("next", neighbours)
        .filter(tile_id("next") != tile_id("cell"))
        .join(local_components.toDF("next", "next_piece"), "next")
    )
    roots = connected_components(cross_tile_edges.select("piece", "next_piece"))
    return local_components.join(roots, col("piece") == col("node"), "left").select(
        "cell", coalesce("root", "piece").alias("component")
    )


def _label_tile_components(cell_ids: np.ndarray, strides: Sequence[int]) -> np.ndarray:
    """Return the smallest connected cell within the tile for each of its sorted ``cell_ids``."""
    neighbour_ids = cell_ids[:, None] + np.array(strides)
    positions = np.searchsorted(cell_ids, neighbour_ids).clip(max=len(cell_ids) - 1)
    src, axis = np.nonzero(cell_ids[positions] == neighbour_ids)
    dst = positions[src, axis]

    parent = np.arange(len(cell_ids))
    while (parent[src] != parent[dst]).any():
        root_pairs = np.sort([parent[src], parent[dst]], axis=0)
        np.minimum.at(parent, root_pairs[1], root_pairs[0])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return cell_ids[parent]
