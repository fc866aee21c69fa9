"""Price maps and local price benchmarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.sphere import POSITION, is_located
from lodgelens.operators.local_median import peer_medians

DEFAULT_MAP_CITY = "New York"
ZOOM_LEVELS = (1, 10, 100)
"""Grid resolutions, in cells per degree."""


def comparable_listings(listings: DataFrame) -> DataFrame:
    """Filter to listings with valid coordinates, a room type and a positive price."""
    is_comparable = is_located() & F.col("room_type").isNotNull() & (F.col("price") > 0)
    return listings.filter(is_comparable).select("id", "room_type", "price", *POSITION)


def price_map_points(listings: DataFrame, city: str) -> DataFrame:
    """Return the coordinates and prices of one city's listings, without validating them."""
    return listings.filter(F.col("city") == city).selectExpr(
        "id", "latitude AS lat", "longitude AS lon", "price"
    )


def price_map_grid(
    listings: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute the listing count and the mean and maximum price for each non-empty grid cell."""
    return (
        listings.filter(is_located())
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            "cells_per_degree",
            F.expr("int(floor(latitude * cells_per_degree)) AS cell_y"),
            F.expr("int(floor(longitude * cells_per_degree)) AS cell_x"),
        )
        .agg(
            F.count("*").alias("n_listings"),
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
        )
    )


def local_price_benchmark(listings: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Benchmark each comparable listing against its room type's median price within the radius."""
    return peer_medians(
        comparable_listings(listings), "price", radius_km, ["room_type"]
    ).selectExpr(
        "id",
        "price",
        "n_peers",
        "median AS median_price",
        "price / median AS price_ratio",
    )
