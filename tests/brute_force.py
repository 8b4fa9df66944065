"""Brute-force reference implementations of what the library computes at scale."""

from collections.abc import Callable, Iterable
from math import asin, cos, floor, radians, sin, sqrt


def flood_fill_components(nodes: set, get_neighbours: Callable[..., Iterable]) -> dict:
    """Map each node to the smallest node in its connected component, using flood fill."""
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node in nodes and node not in component_ids:
                component_ids[node] = start
                stack.extend(get_neighbours(node))
    return component_ids


def haversine_metres(point1: Iterable[float], point2: Iterable[float]) -> int:
    lat1, lon1, lat2, lon2 = map(radians, (*point1, *point2))
    haversine = (
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    )
    return floor(2 * 6_371_000 * asin(sqrt(haversine)) + 0.5)
