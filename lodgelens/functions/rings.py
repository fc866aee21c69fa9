"""Planar geometry for polygon rings, stored as implicitly closed arrays of ``[x, y]`` vertices."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_KM_PER_DEGREE = 111.195
"""Kilometres per degree of latitude in a local equirectangular projection."""


def is_complete(ring: Column) -> Column:
    """Return whether the ring is non-empty and every vertex has two finite coordinates."""

    def is_finite(vertex: Column) -> Column:
        return (F.abs(F.get(vertex, 0)) < math.inf) & (
            F.abs(F.get(vertex, 1)) < math.inf
        )

    return (F.array_size(ring) > 0) & F.forall(ring, is_finite)


def bounds(vertices: Column) -> tuple[Column, Column, Column, Column]:
    """Return the bounding box (min x, min y, max x, max y); nulls if there are no vertices."""
    xs = F.transform(vertices, lambda vertex: F.get(vertex, 0))
    ys = F.transform(vertices, lambda vertex: F.get(vertex, 1))
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def edges(ring: Column) -> Column:
    """Return the edges of a complete ring as ``(x1, y1, x2, y2)``, including the closing edge."""

    def build_edge(start: Column, index: Column) -> Column:
        end = F.get(ring, (index + 1) % F.size(ring))
        return F.struct(
            start[0].alias("x1"),
            start[1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        )

    return F.transform(ring, build_edge)


def contains_point(ring_edges: Column, x: Column, y: Column) -> Column:
    """Test whether a point is in the ring by ray casting in the +x direction (even-odd rule).

    An edge includes its upper endpoint but not its lower, and a point on an edge intersects it. A
    square thus includes its top and right sides, and adjacent squares never contain the same point.
    """

    def intersects_ray(edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        spans_y = (y1 < y) != (y2 < y)
        intersection_x = F.try_divide((y - y1) * (x2 - x1), y2 - y1) + x1
        return spans_y & (x <= F.greatest(x1, x2)) & (x <= intersection_x)

    return F.array_size(F.filter(ring_edges, intersects_ray)) % 2 == 1


def km_per_degree_east(lat: Column) -> Column:
    """Return kilometres per degree of longitude in a local projection centred at ``lat``."""
    return MAP_KM_PER_DEGREE * F.cos(F.radians(lat))


def area_km2(ring: Column) -> Column:
    """Return the planar area of a ring, projected at its middle latitude; 0 if it is incomplete."""
    # Use the first vertex as the origin to keep the products small and avoid losing precision.
    x0, y0 = ring[0][0], ring[0][1]

    def add_shoelace_term(acc: Column, edge: Column) -> Column:
        return (
            acc
            + (edge["x1"] - x0) * (edge["y2"] - y0)
            - (edge["x2"] - x0) * (edge["y1"] - y0)
        )

    _, south, _, north = bounds(ring)
    square_degrees = F.abs(F.aggregate(edges(ring), F.lit(0.0), add_shoelace_term)) / 2
    area = (
        square_degrees
        * MAP_KM_PER_DEGREE
        * F.abs(km_per_degree_east((south + north) / 2))
    )
    return F.when(is_complete(ring), area).otherwise(0.0)


def outline_distance_km(
    ring_edges: Column, x: Column, y: Column, km_per_x: Column
) -> Column:
    """Return the distance from a point to the nearest edge in a local planar projection."""

    def distance_to_edge(edge: Column) -> Column:
        start_x = (edge["x1"] - x) * km_per_x
        start_y = (edge["y1"] - y) * MAP_KM_PER_DEGREE
        dx = (edge["x2"] - edge["x1"]) * km_per_x
        dy = (edge["y2"] - edge["y1"]) * MAP_KM_PER_DEGREE
        projection = F.try_divide(-(start_x * dx + start_y * dy), dx * dx + dy * dy)
        fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
        return F.hypot(start_x + fraction * dx, start_y + fraction * dy)

    return F.array_min(F.transform(ring_edges, distance_to_edge))
