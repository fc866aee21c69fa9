"""Spatial assignment of listings to neighbourhoods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.sphere import POSITION, is_located
from lodgelens.operators.polygons import (
    Rings,
    first_containing_feature,
    nearest_feature,
    point_in_polygon_join,
)
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.sources.tables import read_table
from lodgelens.workspace import materialize


def named_shapes(boundaries: DataFrame) -> DataFrame:
    """Select the boundary columns needed for spatial joins."""
    return boundaries.select("feature_idx", "neighbourhood", "coordinates")


def assign_neighbourhoods(
    listings: DataFrame,
    boundaries: DataFrame,
    keep: Sequence[str] = ("city",),
    rings: Rings = "first",
) -> DataFrame:
    """Return each listing's ``id``, its assigned ``neighbourhood`` and the columns in ``keep``.

    The neighbourhood is the name of the first boundary that contains the listing, regardless of
    city, or ``''`` if no boundary matches or the match is unnamed.
    """
    points = listings.select(*dict.fromkeys(["id", *POSITION, *keep]))
    joined = first_containing_feature(points, named_shapes(boundaries), rings)
    return joined.select(
        "id", F.coalesce("neighbourhood", F.lit("")).alias("neighbourhood"), *keep
    )


def read_assignments(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = ("city",),
    rings: Rings = "first",
) -> DataFrame:
    """Read the listings and boundaries from ``data_dir`` and assign neighbourhoods."""
    boundaries = read_table(spark, data_dir, "boundaries")
    return assign_neighbourhoods(
        read_listings(spark, data_dir), boundaries, keep, rings
    )


def nearest_neighbourhood(
    listings: DataFrame, boundaries: DataFrame, max_km: float
) -> DataFrame:
    """Find the nearest boundary for each located but unmatched listing; null beyond ``max_km``."""
    shapes = named_shapes(boundaries)
    points = listings.filter(is_located()).select("id", *POSITION)
    joined = first_containing_feature(points, shapes.drop("neighbourhood"))
    unmatched = materialize(
        joined.filter(F.col("feature_idx").isNull()).select(*points.columns)
    )
    return unmatched.select("id").join(
        nearest_feature(unmatched, shapes, max_km), "id", "left"
    )


def reassigned_listings(
    listings: DataFrame, boundaries: DataFrame, revised: DataFrame
) -> DataFrame:
    """Return listings whose neighbourhood differs between two versions of the boundaries."""
    old = assign_neighbourhoods(listings, boundaries)
    new = assign_neighbourhoods(listings, revised, keep=())
    return (
        old.withColumnRenamed("neighbourhood", "old_neighbourhood")
        .join(new.withColumnRenamed("neighbourhood", "new_neighbourhood"), "id")
        .filter("old_neighbourhood <> new_neighbourhood")
        .select("id", "city", "old_neighbourhood", "new_neighbourhood")
    )


def boundary_coverage(listings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count the listings assigned to each boundary and those its full geometry contains.

    Listings that are assigned but not contained are ``in_holes``. Those contained but not assigned
    are ``shadowed`` by an earlier boundary, or lie outside the first polygon (``in_other_parts``).
    """
    points = listings.select("id", *POSITION)
    shapes = boundaries.select("feature_idx", "coordinates")
    first_ring_matches, full_geometry_matches = (
        point_in_polygon_join(points, shapes, rings).withColumn("rings", F.lit(rings))
        for rings in ("first", "all")
    )
    assigned_idx = F.expr("min(if(outlined, feature_idx, NULL))").over(
        Window.partitionBy("id")
    )
    conditions = {
        "n_assigned": "assigned",
        "n_held": "held",
        "n_in_holes": "assigned AND NOT held",
        "n_shadowed": "held AND outlined AND NOT assigned",
        "n_in_other_parts": "held AND NOT outlined",
    }
    counts = (
        first_ring_matches.unionByName(full_geometry_matches)
        .repartition("id")
        .groupBy("id", "feature_idx")
        .agg(
            F.expr("any(rings = 'first') AS outlined"),
            F.expr("any(rings = 'all') AS held"),
        )
        .withColumn("assigned", F.col("feature_idx").eqNullSafe(assigned_idx))
        .groupBy("feature_idx")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    boundary_names = boundaries.select("feature_idx", "neighbourhood")
    return boundary_names.join(counts, "feature_idx", "left").fillna(
        0, list(conditions)
    )
