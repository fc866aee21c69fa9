"""Grid-based equi-join used by all spatial joins.

Shapes vary widely in size, so the grid is hierarchical, with each level coarser than the last. A
shape is indexed at the level where it covers only a few cells, and a point maps to one cell per
level in use. A point is therefore paired with a shape at most once, and only if they are close.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.broadcasts import (
    bytes_by_part,
    fits_broadcast,
    split_at_broadcast_limit,
)
from lodgelens.operators.joins import lookup_join, shard
from lodgelens.workspace import materialize

_CELL = ("_column", "_row", "_level")
POINTS_PER_SHARD = 2_000
"""A point may match many shapes, so dense cells use smaller shards than ordinary join keys."""
SHAPES_PER_SHARD = 20_000
MAX_CHAINED_LEVELS = 6
"""A map-side lookup needs one broadcast join per level. Above this limit, points are shuffled."""


def grid_join(
    points: DataFrame,
    covers: DataFrame,
    point_cell: Mapping[str, Column],
    condition: Column,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join points to shapes on the grid cell, the extra join keys in ``on``, and ``condition``.

    ``covers`` has one row per shape and cell, identified by ``_level``, ``_row`` and ``_column``.
    ``point_cell`` computes a point's row and column from the level. A left join emits an unmatched
    row for each level or shard without a match.

    The smallest levels are broadcast, up to the broadcast limit. Points are shuffled only for the
    remaining levels, where dense cells are sharded on both sides of the join, so that no task pairs
    more than one shard of a cell's points with one shard of its shapes.
    """
    return _join_levels(
        points, covers, _level_bytes(covers), point_cell, condition, on, how
    )


def add_min_label(
    points: DataFrame,
    covers: DataFrame,
    point_cell: Mapping[str, Column],
    contains: Callable[[Column], Column],
) -> DataFrame:
    """Add the minimum ``_label`` of the shapes containing each point, or null if there are none.

    Points must have a unique ``id``. ``covers`` is as in ``grid_join``, plus a ``_shape`` struct
    with the ``_label`` and the fields that ``contains`` needs. If ``covers`` can be broadcast, each
    point is joined to arrays of the shapes in its cells and filters them, so no point is shuffled.
    """
    covers = materialize(covers)
    sizes = _level_bytes(covers)
    if len(sizes) > MAX_CHAINED_LEVELS or not fits_broadcast(
        covers, sum(sizes.values())
    ):
        joined = _join_levels(
            points, covers, sizes, point_cell, contains(F.col("_shape")), (), "left"
        )
        point_columns = (
            F.first(name).alias(name) for name in points.columns if name != "id"
        )
        return joined.groupBy("id").agg(
            *point_columns, F.min("_shape._label").alias("_label")
        )

    cells = covers.groupBy(*_CELL).agg(F.collect_list("_shape").alias("_shapes"))
    cell_min_label = F.array_min(F.filter("_shapes", contains)["_label"])
    labelled = points.withColumn("_label", F.lit(None))
    for level in sizes:
        labelled = (
            _assign_cells(labelled, [level], point_cell)
            .join(F.broadcast(cells), list(_CELL), "left")
            .select(*points.columns, F.least("_label", cell_min_label).alias("_label"))
        )
    return labelled


def _level_bytes(covers: DataFrame) -> dict[int, int]:
    return bytes_by_part(covers, F.col("_level")) or {0: 0}


def _assign_cells(
    points: DataFrame, levels: list[int], point_cell: Mapping[str, Column]
) -> DataFrame:
    # Make the join keys non-nullable, or Spark evaluates them a second time to filter out nulls.
    cell = {name: F.zeroifnull(expr) for name, expr in point_cell.items()}
    return points.withColumn("_level", F.explode(F.lit(levels))).withColumns(cell)


def _join_levels(
    points: DataFrame,
    covers: DataFrame,
    sizes: Mapping[int, int],
    point_cell: Mapping[str, Column],
    condition: Column,
    on: Sequence[str],
    how: str,
) -> DataFrame:
    level_groups = split_at_broadcast_limit(
        covers, {level: sizes[level] for level in sorted(sizes, key=sizes.get)}
    )

    def join_group(levels: list[int]) -> DataFrame:
        indexed_points = _assign_cells(points, levels, point_cell)
        shapes = (
            covers
            if len(levels) == len(sizes)
            else covers.filter(F.col("_level").isin(levels))
        )
        join_keys = [*_CELL, *on]
        shape_bytes = sum(sizes[level] for level in levels)
        if not fits_broadcast(shapes, shape_bytes):
            shapes, indexed_points = shard(
                materialize(shapes),
                indexed_points,
                join_keys,
                "_lane",
                None,
                SHAPES_PER_SHARD,
            )
            join_keys.append("_lane")
        return lookup_join(
            indexed_points,
            shapes,
            join_keys,
            how,
            condition=condition,
            table_bytes=shape_bytes,
            rows_per_shard=POINTS_PER_SHARD,
        ).drop(*_CELL, "_lane")

    return reduce(
        DataFrame.unionByName, (join_group(levels) for levels in level_groups if levels)
    )
