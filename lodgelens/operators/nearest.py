"""Exact k-nearest-neighbour search on the sphere, with no distance limit.

No single search radius suits both dense and sparse areas, so each position first gets its own
upper bound: the distance to the k-th nearest of its neighbours along a Z-order curve. A single
radius join then finds the true neighbours.

A remote position's search circle could match an entire dense cluster. Such positions instead
traverse a bounding-box tree over segments of the curve, pruning boxes that can't hold a neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.sphere import (
    EARTH_RADIUS_KM,
    POSITION,
    haversine_km,
    unit_vector,
    z_order,
)
from lodgelens.operators.joins import (
    lookup_join,
    salted_join,
    join_results,
    repartition_if_small,
)
from lodgelens.operators.radius import radius_join
from lodgelens.operators.ranking import running_total, top_k
from lodgelens.workspace import materialize

DISTANCE_DECIMALS = 6
"""Distances that round to the same millimetre are treated as ties."""

DESCENT_PAYS_ABOVE = 10**6
"""Number of (remote position, candidate) pairs above which the tree search is used."""

_REMOTE = 4
"""A position is remote if its radius exceeds this multiple of its Z-order neighbours' extent."""
_BRANCHING_FACTOR = 8
_TIE_TOLERANCE_KM = 2 * 10.0**-DISTANCE_DECIMALS
_CENTRE = {"latitude": "centre_lat", "longitude": "centre_lon"}


def nearest_points(
    origins: DataFrame, points: DataFrame, k: int, tie_breakers: Sequence[str]
) -> DataFrame:
    """Join each origin to its ``k`` nearest points, adding ``rank`` and ``distance``.

    Both inputs must have a valid ``latitude`` and ``longitude``, and no other columns in common.
    The coordinates in the result are those of the matched point.
    """
    # Only the first k points at any one position can appear in the result.
    candidates = materialize(top_k(points, POSITION, tie_breakers, k).drop("rank"))
    circles = materialize(
        _search_circles(origins.select(*POSITION).distinct(), candidates, k)
    )
    centre_cols = list(_CENTRE.values())
    order_by = [F.round("distance", DISTANCE_DECIMALS), *tie_breakers]
    nearest = top_k(_candidate_pairs(circles, candidates, k), centre_cols, order_by, k)
    return join_results(origins.withColumnsRenamed(_CENTRE), nearest, centre_cols).drop(
        *centre_cols
    )


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other points per ``id``, as ``rank``, ``other_id``, ``distance``."""
    origins = points.select("id", *POSITION)
    matches = nearest_points(
        origins, origins.toDF("other_id", *POSITION), k + 1, ["other_id"]
    )
    neighbours = matches.filter("id <> other_id").withColumnRenamed("rank", "_place")
    return top_k(neighbours, ["id"], ["_place"], k).select(
        "id", "rank", "other_id", "distance"
    )


def _candidate_pairs(circles: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Join each centre to a superset of its ``k`` nearest candidates, adding ``distance``."""
    columns = [*_CENTRE.values(), *candidates.columns, "distance"]

    def join_within_radius(search_circles: DataFrame) -> DataFrame:
        return radius_join(
            search_circles, repartition_if_small(candidates, *POSITION)
        ).select(*columns)

    remote = circles.filter("_is_remote")
    n_candidates = candidates.count()
    if remote.count() * n_candidates <= DESCENT_PAYS_ABOVE:
        return join_within_radius(circles)
    remote_pairs = _search_box_tree(remote, candidates, n_candidates, k).select(
        *columns
    )
    return join_within_radius(circles.filter("NOT _is_remote")).union(remote_pairs)


def _search_box_tree(
    circles: DataFrame, candidates: DataFrame, n_candidates: int, k: int
) -> DataFrame:
    """Traverse the bounding-box tree level by level, down to leaves of ``k`` points.

    Boxes bound unit vectors. A box is pruned if it lies beyond all of a box with ``k`` or more points.
    """
    z_indexed = candidates.withColumn("_z", z_order(*POSITION))
    numbered = materialize(
        running_total(z_indexed, [], ["_z", *candidates.columns], "_number")
    )
    bounds = [
        agg(component).alias(f"{side}_{axis}")
        for side, agg in (("low", F.min), ("high", F.max))
        for axis, component in enumerate(unit_vector(*POSITION))
    ]
    centre_cols = list(_CENTRE.values())
    gaps = [
        (F.col(f"low_{axis}") - component, component - F.col(f"high_{axis}"))
        for axis, component in enumerate(unit_vector(*centre_cols))
    ]
    min_dist = F.sqrt(sum(F.greatest(*gap, F.lit(0.0)) ** 2 for gap in gaps))
    max_dist = F.when(F.col("n") >= k, F.sqrt(sum(F.least(*gap) ** 2 for gap in gaps)))
    cutoff = (
        F.min(max_dist).over(Window.partitionBy(*centre_cols))
        + _TIE_TOLERANCE_KM / EARTH_RADIUS_KM * 2
    )

    frontier = circles.select(*centre_cols, F.lit(0).cast("bigint").alias("_box"))
    node_size = k
    while node_size < n_candidates:
        node_size *= _BRANCHING_FACTOR
    while (node_size := node_size // _BRANCHING_FACTOR) >= k:
        boxes = materialize(
            numbered.groupBy(F.expr(f"(_number - 1) div {node_size} AS _child"))
            .agg(*bounds, F.count("*").alias("n"))
            .withColumn("_box", F.expr(f"_child div {_BRANCHING_FACTOR}"))
        )
        frontier = materialize(
            lookup_join(frontier, boxes, ["_box"])
            .select(
                *centre_cols,
                F.col("_child").alias("_box"),
                (min_dist <= cutoff).alias("_is_open"),
            )
            .filter("_is_open")
        )
    leaves = numbered.withColumn("_box", F.expr(f"(_number - 1) div {k}"))
    distance = haversine_km(*centre_cols, *POSITION)
    return lookup_join(frontier, leaves, ["_box"]).withColumn("distance", distance)


def _search_circles(centres: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return a circle per centre containing at least ``k`` candidates, or all if there are fewer."""
    positions = candidates.select(
        *POSITION, F.lit(1).alias("_is_candidate")
    ).unionByName(centres.withColumn("_is_candidate", F.lit(0)))
    positions = positions.withColumn("_z", z_order(*POSITION))
    segmented = running_total(
        positions,
        [],
        ["_z", *POSITION, "_is_candidate"],
        "_passed",
        weight="_is_candidate",
    ).withColumn("_stretch", F.expr(f"(_passed - 1) div {k}"))

    # Each curve segment has k candidates. A centre searches its own and both adjacent segments.
    segment_candidates = (
        segmented.filter("_is_candidate = 1")
        .withColumn(
            "_stretch", F.explode(F.expr("sequence(_stretch - 1, _stretch + 1)"))
        )
        .groupBy("_stretch")
        .agg(F.collect_list(F.struct(*POSITION)).alias("_near"))
    )

    def sort_by_distance(
        lat: Column | str, lon: Column | str, points: Column | str
    ) -> Column:
        def with_distance(point: Column) -> Column:
            coords = [point[name].alias(name) for name in POSITION]
            return F.struct(haversine_km(lat, lon, *coords).alias("km"), *coords)

        return F.sort_array(F.transform(points, with_distance))

    nearest = F.col("_near")[0]
    radius = F.array_max("_near.km")
    extent = F.array_max(
        sort_by_distance(nearest["latitude"], nearest["longitude"], "_near")["km"]
    )
    return (
        salted_join(
            segmented.filter("_is_candidate = 0"), segment_candidates, ["_stretch"]
        )
        .withColumn("_near", F.slice(sort_by_distance(*POSITION, "_near"), 1, k))
        .withColumns(
            {
                "radius_km": radius + _TIE_TOLERANCE_KM,
                "_is_remote": radius > _REMOTE * extent,
            }
        )
        .select(*POSITION, "radius_km", "_is_remote")
        .withColumnsRenamed(_CENTRE)
    )
