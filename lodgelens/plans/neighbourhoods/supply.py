"""Market metrics per neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.estimates import DEFAULT_STAY_MODEL, StayModel
from lodgelens.plans.availability.days import unavailable_rows
from lodgelens.plans.market.guests import bookings_per_listing

MARKET_COLUMNS = ("city", "host_id", "price", "reviews_per_month")


def neighbourhood_market(
    assignments: DataFrame,
    calendar: DataFrame,
    reviews: DataFrame,
    stays: StayModel = DEFAULT_STAY_MODEL,
) -> DataFrame:
    """Aggregate supply, prices, bookings and income per neighbourhood and city.

    ``assignments`` must include the ``MARKET_COLUMNS``. Calendar and reviews are pre-aggregated per
    listing to avoid join fan-out, so each listing is counted once.
    """
    return (
        assignments.join(unavailable_rows(calendar), "id", "left")
        .join(bookings_per_listing(reviews), "id", "left")
        .groupBy("neighbourhood", "city")
        .agg(
            F.count("*").alias("n_listings"),
            F.count_distinct("host_id").alias("n_hosts"),
            F.avg("price").alias("avg_price"),
            F.sum(stays.spend_per_year()).alias("spend_per_year"),
            F.expr("zeroifnull(sum(bookings)) AS bookings"),
            F.expr("zeroifnull(sum(unavailable_rows)) AS unavailable_rows"),
            F.expr("zeroifnull(sum(unavailable_rows * price)) AS income"),
        )
    )
