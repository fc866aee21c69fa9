"""Single-linkage spatial clustering without enumerating all pairs of nearby points.

Points are assigned to grid cells small enough that all points in a cell are linked. The cells are
then the graph's nodes, and one linked pair of points is enough to connect two of them. A small
sample from each cell nearly always finds such a pair. If it doesn't, and the cells' bounding boxes
can't rule one out, the boxes are subdivided and tested again, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import sphere
from lodgelens.functions.sphere import POSITION, TOLERANCE
from lodgelens.operators.components import connected_components
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.radius import radius_join
from lodgelens.operators.ranking import top_k
from lodgelens.workspace import materialize, materialize_with_cleanup

WITNESSES = 32
"""Number of sample points tested per bounding box before it is split."""


@dataclass(frozen=True)
class LinkCriteria:
    """Conditions that two points must meet to be linked."""

    radius_km: float
    same: Sequence[str] = ()
    """Non-null columns that must be equal for both points."""
    alike: str | None = None
    """A positive column in which the larger value must be at most ``max_ratio`` times the smaller."""
    max_ratio: Fraction = Fraction(2)

    def value(self) -> Column:
        return F.col(self.alike) if self.alike else F.lit(1.0)

    def band(self, value: Column) -> Column:
        """Return the log-scale bucket index. All values in a bucket are within ``max_ratio``."""
        return F.floor(F.log(value) / (math.log(self.max_ratio) * (1 - TOLERANCE)))

    def allows(self, value: Column, other: Column) -> Column:
        """Return whether ``value`` is at most ``max_ratio`` times ``other``."""
        return value * self.max_ratio.denominator <= other * self.max_ratio.numerator


def linked_clusters(points: DataFrame, criteria: LinkCriteria) -> DataFrame:
    """Add each point's ``cluster_id`` (the smallest ``id`` in its cluster) and ``cluster_size``.

    Points must have a unique ``id`` and a valid ``latitude`` and ``longitude``.
    """
    cell_key = F.struct(
        *criteria.same,
        criteria.band(criteria.value()).alias("_band"),
        sphere.grid_cell(*POSITION, criteria.radius_km).alias("_place"),
    )
    # Materialize to assign cells only once, since sines may differ in the last bit across machines.
    keyed_points = materialize(points.withColumn("_key", cell_key))
    sites = materialize(
        keyed_points.groupBy("_key", *POSITION, criteria.value().alias("value")).agg(
            F.min("id").alias("id"), F.count("*").alias("n_points")
        )
    )
    boxes = _bounding_boxes(sites)
    edges = materialize_with_cleanup(
        sites.sparkSession, lambda: _cell_edges(sites, boxes, criteria)
    )
    components = connected_components(edges)
    cells = materialize(
        boxes.selectExpr("_key", "box.id AS node", "box.n_points")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    cluster_stats = cells.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("n_points").alias("cluster_size")
    )
    clusters = lookup_join(cells, cluster_stats, ["component"]).drop(
        "node", "component", "n_points"
    )
    return lookup_join(keyed_points, clusters, ["_key"]).drop("_key")


def density_clusters(
    points: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN and return each point's ``id``, ``role`` and ``cluster_id``.

    A ``core`` point has at least ``min_neighbours`` other points within the radius, and connected
    core points form the clusters. An ``edge`` (border) point takes the smallest ``cluster_id`` of
    the core points within the radius. All other points are ``noise``. Points in dense cells are
    always core points, so only those in sparse cells need a neighbour search.
    """
    keyed_points = points.select(
        "id", *POSITION, sphere.grid_cell(*POSITION, radius_km).alias("_cell")
    )
    dense_cells = (
        keyed_points.groupBy("_cell").count().filter(F.col("count") > min_neighbours)
    )
    with_counts = materialize(
        lookup_join(keyed_points, dense_cells, ["_cell"], "left").drop("_cell")
    )
    sparse_points = with_counts.filter(F.col("count").isNull()).select(
        "id",
        F.col("latitude").alias("centre_lat"),
        F.col("longitude").alias("centre_lon"),
        F.lit(float(radius_km)).alias("radius_km"),
    )
    non_cores = materialize(
        radius_join(sparse_points, with_counts.select(*POSITION))
        .groupBy(*sparse_points.columns)
        .count()
        .filter(F.col("count") <= min_neighbours)
    )
    cores = with_counts.select("id", *POSITION).join(
        non_cores.select("id"), "id", "anti"
    )
    cores = materialize(linked_clusters(cores, LinkCriteria(radius_km)))
    border_points = (
        radius_join(non_cores, cores.select(*POSITION, "cluster_id"))
        .groupBy("id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    border_and_noise = non_cores.join(border_points, "id", "left").selectExpr(
        "id", "if(cluster_id IS NULL, 'noise', 'edge') AS role", "cluster_id"
    )
    return cores.selectExpr("id", "'core' AS role", "cluster_id").unionByName(
        border_and_noise
    )


def _bounding_boxes(sites: DataFrame) -> DataFrame:
    """Return one ``box`` per ``_key``, with its smallest id, counts, extent and sample points."""
    extents = sites.groupBy("_key").agg(
        F.min("id").alias("id"),
        F.count("*").alias("n_sites"),
        F.sum("n_points").alias("n_points"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *sphere.bounding_box(*POSITION),
    )
    samples = (
        top_k(sites, ["_key"], [F.xxhash64("id")], WITNESSES)
        .groupBy("_key")
        .agg(F.collect_list(F.struct(*POSITION, "value")).alias("witnesses"))
    )
    boxes = extents.withColumns(sphere.enclosing_circle()).join(samples, "_key")
    return materialize(
        boxes.select("_key", F.struct(*boxes.drop("_key").columns).alias("box"))
    )


def _cell_edges(
    sites: DataFrame, boxes: DataFrame, criteria: LinkCriteria
) -> DataFrame:
    """Return the ``source`` and ``target`` cells connected by at least one linked pair of points."""
    pairs = _adjacent_cells(boxes, criteria)
    edge_batches = []
    while True:
        tested = materialize(
            pairs.filter(_may_link(criteria)).select(
                "source",
                "target",
                F.col("a.id").alias("a_id"),
                F.col("b.id").alias("b_id"),
                _sample_points_link(criteria).alias("linked"),
                (F.greatest("a.n_sites", "b.n_sites") > WITNESSES).alias("incomplete"),
            )
        )
        edge_batches.append(tested.filter("linked").select("source", "target"))
        unresolved = tested.filter("incomplete AND NOT linked")
        unresolved = unresolved.join(edge_batches[-1], ["source", "target"], "anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_batches)

        parents = unresolved.select(F.explode(F.array("a_id", "b_id")).alias("parent"))
        sites = _bisect_boxes(
            sites, boxes.join(parents, F.col("box.id") == F.col("parent"), "semi")
        )
        boxes = _bounding_boxes(sites)
        pairs = unresolved
        for side in ("a", "b"):
            child_boxes = boxes.selectExpr(
                f"_key.parent AS {side}_id", f"box AS {side}"
            )
            pairs = pairs.join(child_boxes, f"{side}_id")


def _adjacent_cells(boxes: DataFrame, criteria: LinkCriteria) -> DataFrame:
    """Return each candidate pair of boxes ``a`` and ``b`` once, searching from the wider box."""
    join_cols = [F.col("_key")[name].alias(name) for name in criteria.same]
    ratio = float(criteria.max_ratio) * (1 + TOLERANCE)
    bands = F.sequence(
        F.greatest(criteria.band(F.col("box.low") / ratio), F.col("_key._band") - 2),
        F.least(criteria.band(F.col("box.high") * ratio), F.col("_key._band") + 2),
    )
    circles = boxes.select(
        *join_cols,
        F.explode(bands).alias("_band"),
        F.col("box").alias("a"),
        F.col("box.mid_lat").alias("centre_lat"),
        F.col("box.mid_lon").alias("centre_lon"),
        ((F.col("box.spread_km") * 2 + criteria.radius_km) * (1 + TOLERANCE)).alias(
            "radius_km"
        ),
    )
    centres = boxes.select(
        *join_cols,
        "_key._band",
        F.col("box").alias("b"),
        F.col("box.mid_lat").alias("latitude"),
        F.col("box.mid_lon").alias("longitude"),
    )
    is_wider = F.expr(
        "a.spread_km > b.spread_km OR (a.spread_km = b.spread_km AND a.id > b.id)"
    )
    join_keys = [*criteria.same, "_band"]
    pairs = radius_join(
        circles, centres, join_keys, is_wider, finest_km=2 * criteria.radius_km
    )
    return pairs.selectExpr("a.id AS source", "b.id AS target", "a", "b")


def _may_link(criteria: LinkCriteria) -> Column:
    """Return a predicate that is false only if no point in box ``a`` can link to one in ``b``."""
    lat_gap = F.expr("radians(greatest(a.south - b.north, b.south - a.north, 0))")
    lon_gap = F.expr("""radians(greatest(0, least(
        greatest(a.west - b.east, b.west - a.east),
        360 - greatest(a.east - b.west, b.east - a.west))))""")
    min_cos_product = F.expr(
        "cos(radians(greatest(-a.south, a.north))) * cos(radians(greatest(-b.south, b.north)))"
    )
    return (
        criteria.allows(F.col("a.low"), F.col("b.high"))
        & criteria.allows(F.col("b.low"), F.col("a.high"))
        & (
            sphere.arc_km(lat_gap, lon_gap, min_cos_product)
            <= criteria.radius_km * (1 + TOLERANCE)
        )
    )


def _sample_points_link(criteria: LinkCriteria) -> Column:
    def are_linked(p: Column, q: Column) -> Column:
        distance = sphere.haversine_km(
            p["latitude"], p["longitude"], q["latitude"], q["longitude"]
        )
        return (
            criteria.allows(p["value"], q["value"])
            & criteria.allows(q["value"], p["value"])
            & (distance <= criteria.radius_km)
        )

    return F.exists(
        "a.witnesses", lambda p: F.exists("b.witnesses", lambda q: are_linked(p, q))
    )


def _bisect_boxes(sites: DataFrame, boxes: DataFrame) -> DataFrame:
    """Bisect the boxes along each dimension and return their sites, re-keyed by child box."""
    child_key = F.expr("""named_struct(
        'parent', box.id,
        'northern', latitude - box.south > box.north - latitude,
        'eastern', longitude - box.west > box.east - longitude,
        'higher', value - box.low > box.high - value)""")
    extents = boxes.withColumn("box", F.col("box").dropFields("witnesses"))
    return materialize(
        lookup_join(sites, extents, ["_key"]).withColumn("_key", child_key).drop("box")
    )
