"""Spatial join between circles on the globe and the points they contain.

The grid has rows of equal height. Each row is split into as many columns as fit its circumference,
so cells stay roughly square up to the poles. Columns wrap around at the antimeridian.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.sphere import (
    KM_PER_DEGREE,
    TOLERANCE,
    haversine_km,
    is_located,
)
from lodgelens.operators.grid import grid_join

_LEVEL_RATIO = 4.0


def radius_join(
    circles: DataFrame,
    points: DataFrame,
    on: Sequence[str] = (),
    condition: Column | None = None,
    finest_km: float = 0.001,
) -> DataFrame:
    """Join each circle to the points within its radius (inclusive) and add their ``distance``.

    Circles have ``centre_lat``, ``centre_lon`` and ``radius_km``; points have ``latitude`` and
    ``longitude``. Rows with invalid coordinates never match. A pair must also satisfy ``condition``
    and match on the join keys ``on``, the only column names the two sides may share. A larger
    ``finest_km`` saves grid levels when tiny circles are rare; it never changes the result.

    Both sides are evaluated twice, so materialize them if they are expensive to compute.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    lon_diff = F.abs(lon - F.col("centre_lon"))
    in_box = (F.abs(lat - F.col("centre_lat")) <= F.col("_lat_reach")) & (
        F.least(lon_diff, 360 - lon_diff) <= F.col("_lon_reach")
    )
    prefilter = in_box if condition is None else in_box & condition
    distance = haversine_km("centre_lat", "centre_lon", lat, lon)

    row = _row_of(lat)
    width = _columns_in(row)
    pairs = grid_join(
        points.filter(is_located()),
        _covering_cells(circles, finest_km),
        {"_row": row, "_column": F.pmod(_column_of(lon, width), width)},
        prefilter & (distance <= F.col("radius_km")),
        on,
    )
    return pairs.drop("_lat_reach", "_lon_reach").withColumn("distance", distance)


def _covering_cells(circles: DataFrame, finest_km: float) -> DataFrame:
    """Explode each circle into one row per grid cell that its bounding box intersects."""
    lat = F.col("centre_lat")
    lon = F.col("centre_lon")
    radius = F.col("radius_km")
    lat_radius = F.col("_lat_reach")
    lon_radius = F.col("_lon_reach")
    width = F.col("_width")

    padded_radius_deg = radius * ((1 + TOLERANCE) / KM_PER_DEGREE) + 1e-9
    # Cell size is 0.45 to 1.8 times the radius, so a circle spans two to six cells per axis.
    min_cell_km = F.greatest(lat_radius * (0.45 * KM_PER_DEGREE), F.lit(finest_km))
    sin_lon_offset = F.try_divide(F.sin(F.radians(lat_radius)), F.cos(F.radians(lat)))
    lon_offset = F.degrees(F.asin(F.least(sin_lon_offset, F.lit(1.0))))
    contains_pole = F.abs(lat) + lat_radius >= 90
    rows = F.sequence(
        _row_of(F.greatest(lat - lat_radius, F.lit(-90.0))),
        _row_of(F.least(lat + lat_radius, F.lit(90.0))),
    )
    first_column = _column_of(lon - lon_radius, width)
    last_column = F.least(_column_of(lon + lon_radius, width), first_column + width - 1)
    return (
        circles.filter(
            is_located("centre_lat", "centre_lon") & (radius >= 0) & ~F.isnan(radius)
        )
        .withColumn("_lat_reach", F.least(padded_radius_deg, F.lit(180)))
        .withColumn("_lon_reach", F.when(contains_pole, 180.0).otherwise(lon_offset))
        .withColumn("_level", F.ceil(F.log(_LEVEL_RATIO, min_cell_km)).cast("int"))
        .withColumn("_row", F.explode(rows))
        .withColumn("_width", _columns_in(F.col("_row")))
        .withColumn("_column", F.explode(F.sequence(first_column, last_column)))
        .withColumn("_column", F.pmod("_column", width))
        .drop("_width")
    )


def _row_height() -> Column:
    """Return the grid row height in degrees. Cells at level 0 are one kilometre high."""
    return F.pow(F.lit(_LEVEL_RATIO), "_level") / KM_PER_DEGREE


def _row_of(lat: Column) -> Column:
    return F.floor((lat + 90) / _row_height())


def _columns_in(row: Column) -> Column:
    from_south_pole = F.least((row + 0.5) * _row_height(), F.lit(180.0))
    return F.greatest(
        F.floor(360 * F.sin(F.radians(from_south_pole)) / _row_height()), F.lit(1)
    )


def _column_of(lon: Column, width: Column) -> Column:
    """Return the grid column index before wrapping, so that it is monotonic in longitude."""
    return F.floor((lon + 180) / 360 * width)
