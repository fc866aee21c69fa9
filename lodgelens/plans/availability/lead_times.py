"""Booking lead times inferred from repeated calendar scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import aggregate_preceding, range_slice, medians
from lodgelens.plans.availability.days import (
    FREE,
    TAKEN,
    block_of,
    day_masks,
    mask_includes,
)
from lodgelens.plans.market.cities import filter_by_city
from lodgelens.plans.market.guests import with_listing_columns
from lodgelens.workspace import materialize

_NIGHT_KEY = ("listing_id", "date")


def bookings(calendar: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``listing_id``, ``date`` and ``scraped_at`` for each available-to-unavailable change.

    The calendar gives each night's initial state. Ties on ``scraped_at`` use the highest ``update_id``.
    """
    scrapes = materialize(
        updates.filter(F.col("available").isin(FREE, TAKEN))
        .groupBy(*_NIGHT_KEY, "scraped_at")
        .agg((F.max_by("available", "update_id") == FREE).alias("is_free"))
    )
    order = ["scraped_at"]
    state = F.struct("scraped_at", "is_free")
    with_prev_state = aggregate_preceding(
        range_slice(scrapes, _NIGHT_KEY, order), _NIGHT_KEY, order, F.max, state, "was"
    )
    unavailable = materialize(
        with_prev_state.filter("NOT is_free").withColumn("block", block_of("date"))
    )
    initial_masks = materialize(
        day_masks(calendar.filter(F.col("available") == FREE)).drop("taken")
    )
    return (
        lookup_join(unavailable, initial_masks, ["listing_id", "block"], "left")
        .filter(F.coalesce("was.is_free", mask_includes("free", "date")))
        .select(*_NIGHT_KEY, "scraped_at")
    )


def lead_times(listings: DataFrame, booked_nights: DataFrame) -> DataFrame:
    """Aggregate ``bookings`` into counts and lead times per city, excluding negative lead times."""
    lead_days = booked_nights.selectExpr(
        "listing_id", "datediff(date, date(scraped_at)) AS lead"
    )
    lead_days = materialize(
        with_listing_columns(
            lead_days.filter("lead >= 0"), filter_by_city(listings), "city"
        )
    )
    return (
        lead_days.groupBy("city")
        .agg(F.avg("lead").alias("avg_lead_days"), F.max("lead").alias("max_lead_days"))
        .join(medians(lead_days, ["city"], "lead"), "city")
        .selectExpr(
            "city",
            "count AS n_booked_nights",
            "avg_lead_days",
            "median AS median_lead_days",
            "max_lead_days",
        )
    )
