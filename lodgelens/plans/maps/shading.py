"""Neighbourhood metrics for choropleth maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.rings import area_km2
from lodgelens.functions.sphere import POSITION
from lodgelens.operators.polygons import point_in_polygon_join

_MIN_AREA_KM2 = 1e-6


def choropleth_boundaries(listings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each boundary's geometry, area, listing count, listing density and mean price.

    Holes and all polygons are taken into account. Where boundaries overlap, a listing counts
    towards each of them.
    """

    def sum_areas(areas: Column) -> Column:
        return F.zeroifnull(
            F.aggregate(areas, F.lit(0.0), lambda acc, area: acc + area)
        )

    def polygon_area(polygon: Column) -> Column:
        return sum_areas(
            F.transform(
                polygon,
                lambda ring, i: F.when(i == 0, 1).otherwise(-1) * area_km2(ring),
            )
        )

    points = listings.select("id", "price", *POSITION)
    listing_stats = (
        point_in_polygon_join(points, boundaries.select("feature_idx", "coordinates"))
        .groupBy("feature_idx")
        .agg(F.count("*").alias("n_listings"), F.avg("price").alias("avg_price"))
    )
    return (
        boundaries.select("feature_idx", "neighbourhood", "coordinates")
        .join(listing_stats, "feature_idx", "left")
        .fillna({"n_listings": 0})
        .withColumn("area_km2", sum_areas(F.transform("coordinates", polygon_area)))
        .withColumn("area_km2", F.expr(f"if(area_km2 < {_MIN_AREA_KM2}, 0, area_km2)"))
        .withColumn("listings_per_km2", F.try_divide("n_listings", "area_km2"))
    )
