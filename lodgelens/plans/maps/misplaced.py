"""Detection of listings whose coordinates are invalid or are outliers for their city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.sphere import POSITION, haversine_km, is_located, unit_vector
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import medians
from lodgelens.workspace import materialize

MIN_LISTINGS = 3
_MIN_VECTOR_NORM = 1e-9


def city_centres(listings: DataFrame) -> DataFrame:
    """Compute ``centre_lat`` and ``centre_lon`` for each named city with enough located listings.

    The centre is the direction of the component-wise median of the listings' unit vectors. This is
    robust to outliers and handles cities that cross the antimeridian.
    """
    located = listings.filter(is_located() & (F.col("city") != ""))
    components = F.posexplode(F.array(*unit_vector(*POSITION))).alias("axis", "part")
    axis_medians = medians(located.select("city", components), ["city", "axis"], "part")
    x, y, z = (
        F.max(F.when(F.col("axis") == axis, F.col("median"))) for axis in range(3)
    )
    return (
        axis_medians.filter(F.col("count") >= MIN_LISTINGS)
        .groupBy("city")
        .agg(
            F.degrees(F.atan2(z, F.hypot(x, y))).alias("centre_lat"),
            F.degrees(F.atan2(y, x)).alias("centre_lon"),
            F.hypot(z, F.hypot(x, y)).alias("length"),
        )
        .filter(F.col("length") >= _MIN_VECTOR_NORM)
        .drop("length")
    )


def misplaced_listings(listings: DataFrame, max_km: float) -> DataFrame:
    """Find listings with coordinates out of range or over ``max_km`` from their city's centre.

    ``problem`` is ``swapped`` if swapping latitude and longitude puts the listing within ``max_km``,
    and otherwise ``far`` or ``out_of_range``. Listings with a missing coordinate are skipped.
    """

    def km_to_centre(lat: str, lon: str) -> Column:
        return F.when(
            is_located(lat, lon), haversine_km(lat, lon, "centre_lat", "centre_lon")
        )

    problem = (
        F.when(km_to_centre(*reversed(POSITION)) <= max_km, "swapped")
        .when(is_located(), "far")
        .otherwise("out_of_range")
    )
    points = listings.select("id", "city", *POSITION).dropna(subset=list(POSITION))
    return (
        lookup_join(points, materialize(city_centres(listings)), ["city"], "left")
        .select(
            *points.columns,
            km_to_centre(*POSITION).alias("distance"),
            problem.alias("problem"),
        )
        .filter(~is_located() | (F.col("distance") > max_km))
    )
