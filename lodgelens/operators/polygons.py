"""Point-in-polygon and nearest-polygon spatial joins.

Points must have a unique ``id``, and a ``longitude`` and ``latitude`` that are treated as planar
coordinates. Features must have a unique, orderable ``feature_idx`` and ``coordinates``, nested as
polygon, ring, vertex, ``[x, y]``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions import rings as geometry
from lodgelens.functions.sphere import TOLERANCE
from lodgelens.operators.grid import grid_join, add_min_label
from lodgelens.operators.joins import lookup_join, repartition_if_small
from lodgelens.workspace import materialize

Rings = Literal["first", "all"]
"""``first`` tests only the first polygon's exterior ring; ``all`` tests every polygon and hole."""

TIE_TOLERANCE_KM = 1e-9
"""Distances within this tolerance are treated as equal."""

_LEVEL_RATIO = 8.0
_LEVEL_RANGE = (-4, 340)
"""Range of grid levels, from cells of about 30 metres to the largest a double can represent."""
_BOX = ("_west", "_south", "_east", "_north")
_IN_BOX = "longitude BETWEEN _west AND _east AND latitude BETWEEN _south AND _north"


def point_in_polygon_join(
    points: DataFrame, features: DataFrame, ring_mode: Rings = "all"
) -> DataFrame:
    """Join each point to every feature that contains it."""
    columns = [*points.columns, *_attribute_columns(features)]
    matches = grid_join(
        points,
        _covering_cells(_rings(features, ring_mode)),
        _point_cell(),
        _contains_point(F.col),
    )
    if ring_mode == "first":
        return matches.select(*columns)
    # A polygon contains the point if its exterior ring (ring 0) does and none of its holes do.
    return (
        matches.repartition("id")
        .groupBy(*columns, "_polygon_no")
        .agg(F.max("_ring_no").alias("_ring_no"))
        .filter("_ring_no = 0")
        .select(*columns)
        .distinct()
    )


def first_containing_feature(
    points: DataFrame, features: DataFrame, ring_mode: Rings = "first"
) -> DataFrame:
    """Add the attributes of the first feature that contains each point, or nulls if none does."""
    if ring_mode == "first":
        # Deduplicate features by exterior ring, since only the first can ever be selected.
        grouped = repartition_if_small(_outlines(features), "_ring").groupBy("_ring")
        deduplicated = grouped.agg(_first_feature_agg(features))
        label = F.struct("_first.feature_idx", "_first").alias("_label")
        cells = _covering_cells(_with_bounding_boxes(deduplicated)).select(
            "_level",
            "_row",
            "_column",
            F.struct(label, *_BOX, "_edges").alias("_shape"),
        )
        labelled = add_min_label(
            points, cells, _point_cell(), lambda shape: _contains_point(shape.getField)
        )
        return labelled.select(*points.columns, "_label._first.*")
    matches = point_in_polygon_join(points, features, ring_mode)
    matches = matches.unionByName(points, allowMissingColumns=True)
    point_aggs = (F.first(name).alias(name) for name in points.columns if name != "id")
    return (
        matches.groupBy("id")
        .agg(_first_feature_agg(features), *point_aggs)
        .select(*points.columns, "_first.*")
    )


def nearest_feature(points: DataFrame, features: DataFrame, max_km: float) -> DataFrame:
    """Match each point ``id`` to the feature with the nearest first exterior ring within ``max_km``.

    ``distance`` uses a planar projection centred on the point. The lowest ``feature_idx`` breaks ties.
    Bounding boxes prune most features before any edge distances are computed.
    """
    exterior_rings = materialize(_rings(features, "first"))
    candidates = materialize(_candidate_features(points, exterior_rings, max_km))
    edges = exterior_rings.select(
        *_attribute_columns(features), geometry.edges(F.col("_ring")).alias("_edges")
    )
    distance_km = geometry.outline_distance_km(
        *map(F.col, ("_edges", "longitude", "latitude", "_km_per_x"))
    )
    return (
        lookup_join(candidates, edges, ["feature_idx"])
        .select("id", *_attribute_columns(features), distance_km.alias("_km"))
        .withColumn(
            "_km", F.when(F.col("_km") < TIE_TOLERANCE_KM, 0.0).otherwise(F.col("_km"))
        )
        .withColumn("distance", F.min("_km").over(Window.partitionBy("id")))
        .filter(
            (F.col("distance") <= max_km)
            & (F.col("_km") <= F.col("distance") + TIE_TOLERANCE_KM)
        )
        .groupBy("id", "distance")
        .agg(_first_feature_agg(features))
        .select("id", "_first.*", "distance")
    )


def _candidate_features(
    points: DataFrame, exterior_rings: DataFrame, max_km: float
) -> DataFrame:
    """Join points to nearby features whose bounding box is no farther than any first vertex."""
    buffer_km = max_km + TOLERANCE
    west, south, east, north = map(F.col, _BOX)
    y_margin = buffer_km / geometry.MAP_KM_PER_DEGREE
    max_abs_lat = F.least(
        F.greatest(F.abs(south), F.abs(north)) + y_margin, F.lit(90.0)
    )
    x_margin = buffer_km / geometry.km_per_degree_east(max_abs_lat)
    buffered_boxes = exterior_rings.select(
        "feature_idx",
        F.struct(*_BOX).alias("_box"),
        F.col("_ring")[0].alias("_vertex"),
        F.greatest(west - x_margin, F.lit(-180.0)).alias("_west"),
        F.greatest(south - y_margin, F.lit(-90.0)).alias("_south"),
        F.least(east + x_margin, F.lit(180.0)).alias("_east"),
        F.least(north + y_margin, F.lit(90.0)).alias("_north"),
    ).filter("_west <= _east AND _south <= _north")
    cells = _explode_grid_columns(_explode_grid_rows(buffered_boxes, F.lit(6)))

    x = F.col("longitude")
    y = F.col("latitude")
    scale = F.col("_km_per_x")
    x_gap = F.expr("greatest(_box._west - longitude, longitude - _box._east, 0)")
    y_gap = F.expr("greatest(_box._south - latitude, latitude - _box._north, 0)")
    min_dist = F.hypot(x_gap * scale, y_gap * geometry.MAP_KM_PER_DEGREE)
    vertex = F.col("_vertex")
    max_dist = F.hypot(
        (vertex[0] - x) * scale, (vertex[1] - y) * geometry.MAP_KM_PER_DEGREE
    )
    scaled = points.withColumn("_km_per_x", geometry.km_per_degree_east(y))
    return (
        grid_join(
            scaled, cells, _point_cell(), F.expr(_IN_BOX) & (min_dist <= buffer_km)
        )
        .select(
            *scaled.columns,
            "feature_idx",
            min_dist.alias("_low"),
            max_dist.alias("_high"),
        )
        .withColumn("_high", F.min("_high").over(Window.partitionBy("id")))
        .filter(F.col("_low") <= F.col("_high") + TOLERANCE)
        .drop("_low", "_high")
    )


def _attribute_columns(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name != "coordinates"]


def _first_feature_agg(features: DataFrame) -> Column:
    return F.min_by(F.struct(*_attribute_columns(features)), "feature_idx").alias(
        "_first"
    )


def _outlines(features: DataFrame) -> DataFrame:
    return features.withColumn("_ring", F.get(F.get("coordinates", 0), 0)).drop(
        "coordinates"
    )


def _rings(features: DataFrame, ring_mode: Rings) -> DataFrame:
    """Return one row per complete ring, with its bounding box."""
    features = repartition_if_small(features, "feature_idx")
    if ring_mode == "first":
        return _with_bounding_boxes(_outlines(features))
    if ring_mode != "all":
        raise ValueError(f"rings must be 'first' or 'all', not {ring_mode!r}.")
    polygons = features.select(
        "*", F.posexplode("coordinates").alias("_polygon_no", "_rings")
    )
    rings = polygons.select("*", F.posexplode("_rings").alias("_ring_no", "_ring"))
    return _with_bounding_boxes(rings.drop("coordinates", "_rings"))


def _with_bounding_boxes(rings: DataFrame) -> DataFrame:
    ring = F.col("_ring")
    # Complete rings have non-null bounds. Marking them so avoids recomputing them for null checks.
    box = map(F.zeroifnull, geometry.bounds(ring))
    return rings.filter(geometry.is_complete(ring)).withColumns(dict(zip(_BOX, box)))


def _covering_cells(rings: DataFrame) -> DataFrame:
    """Return one row per ring and grid cell that its bounding box intersects.

    Ray casting only crosses edges at the point's latitude, so each cell keeps only the edges
    that intersect its grid row. Rings with many vertices get finer cells.
    """
    cells_across = F.expr("least(greatest(sqrt(size(_ring)) / 2, 4), 32)")
    intersects_row = (
        "least(edge.y1, edge.y2) <= _low + _side AND greatest(edge.y1, edge.y2) >= _low"
    )
    grid_rows = (
        _explode_grid_rows(
            rings.withColumn("_edges", geometry.edges(F.col("_ring"))), cells_across
        )
        .withColumn("_low", F.expr("_row * _side"))
        .withColumn("_edges", F.expr(f"filter(_edges, edge -> {intersects_row})"))
        .drop("_ring", "_low")
    )
    return _explode_grid_columns(grid_rows)


def _contains_point(get_field: Callable[[str], Column]) -> Column:
    """Build a point-in-ring predicate, reading the covering cell's fields with ``get_field``."""
    x, y = F.col("longitude"), F.col("latitude")
    west, south, east, north = map(get_field, _BOX)
    in_box = x.between(west, east) & y.between(south, north)
    return in_box & geometry.contains_point(get_field("_edges"), x, y)


def _explode_grid_rows(boxes: DataFrame, cells_across: Column) -> DataFrame:
    """Explode each box into grid rows at the finest level where it spans at most ``cells_across``."""
    min_cell_size = F.expr("greatest(_east - _west, _north - _south)") / cells_across
    finest, coarsest = map(F.lit, _LEVEL_RANGE)
    level = F.least(
        F.greatest(F.ceil(F.log(_LEVEL_RATIO, min_cell_size)), finest), coarsest
    )
    row_indices = F.sequence(_cell_index(F.col("_south")), _cell_index(F.col("_north")))
    return (
        boxes.withColumn("_level", level.cast("int"))
        .withColumn("_side", _cell_side())
        .withColumn("_row", F.explode(row_indices))
    )


def _explode_grid_columns(boxes: DataFrame) -> DataFrame:
    column_indices = F.sequence(
        _cell_index(F.col("_west")), _cell_index(F.col("_east"))
    )
    return boxes.withColumn("_column", F.explode(column_indices)).drop("_side")


def _point_cell() -> dict[str, Column]:
    return {
        "_row": _cell_index(F.col("latitude")),
        "_column": _cell_index(F.col("longitude")),
    }


def _cell_side() -> Column:
    return F.pow(F.lit(_LEVEL_RATIO), "_level")


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / _cell_side())
