"""Supply, occupancy and income metrics derived from the calendar."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.estimates import DEFAULT_STAY_MODEL, StayModel
from lodgelens.plans.availability.days import (
    FREE,
    day_masks,
    explode_dates,
    mask_includes,
)
from lodgelens.plans.market.cities import filter_by_city


def available_listings(
    listings: DataFrame, calendar: DataFrame, date: datetime.date
) -> DataFrame:
    """Return the listings available on the given date."""
    available = calendar.filter((F.col("date") == date) & (F.col("available") == FREE))
    return listings.join(
        available.select(F.col("listing_id").alias("id")).distinct(), "id", "semi"
    )


def daily_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute occupancy rate and income per city and date over listings with known availability."""
    masks = _with_masks(filter_by_city(listings), calendar).withColumn(
        "known", F.expr("free | taken")
    )
    is_unavailable = mask_includes("taken", "date")
    return (
        explode_dates(masks, "known")
        .groupBy("city", "date")
        .agg(
            F.count("*").alias("n_listings"),
            F.count_if(is_unavailable).alias("n_unavailable"),
            (F.count_if(is_unavailable) / F.count("*")).alias("occupancy"),
            F.zeroifnull(F.sum(F.when(is_unavailable, F.col("price")))).alias("income"),
        )
    )


def income_estimates_compared(
    listings: DataFrame, calendar: DataFrame, stay_model: StayModel = DEFAULT_STAY_MODEL
) -> DataFrame:
    """Compare review- and calendar-based annual income per city, for listings with data for both."""
    eligible_listings = filter_by_city(listings).filter(
        "price IS NOT NULL AND reviews_per_month IS NOT NULL"
    )
    occupancy_rates = (
        day_masks(calendar)
        .groupBy(F.col("listing_id").alias("id"))
        .agg(
            F.expr(
                "sum(bit_count(taken)) / sum(bit_count(free | taken)) AS share_taken"
            )
        )
    )
    return (
        eligible_listings.join(occupancy_rates, "id")
        .groupBy("city")
        .agg(
            F.count("*").alias("n_listings"),
            F.sum(stay_model.spend_per_year()).alias("by_reviews"),
            F.expr("sum(price * 365 * share_taken) AS by_calendar"),
        )
        .withColumn("ratio", F.try_divide("by_calendar", "by_reviews"))
    )


def _with_masks(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    return listings.join(
        day_masks(calendar).withColumnRenamed("listing_id", "id"), "id"
    )
