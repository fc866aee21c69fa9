"""Availability calendar jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans.availability import days, lead_times, occupancy
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.sources.tables import read_table

DEFAULT_DATE = datetime.date(2016, 12, 15)


def available_listings(
    spark: SparkSession, data_dir: str, date: datetime.date = DEFAULT_DATE
) -> DataFrame:
    """Return the listings available on the given date."""
    calendar = read_table(spark, data_dir, "calendar")
    available = occupancy.available_listings(
        read_listings(spark, data_dir), calendar, date
    )
    return available.select("id", "name", "city", "room_type", "price")


def availability_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's runs of consecutive available days."""
    return days.free_runs(read_table(spark, data_dir, "calendar"))


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupancy and estimated income per city."""
    calendar = read_table(spark, data_dir, "calendar")
    return occupancy.daily_occupancy(read_listings(spark, data_dir), calendar)


def income_estimates_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's annual income estimates from review rates and from unavailable days."""
    calendar = read_table(spark, data_dir, "calendar")
    return occupancy.income_estimates_compared(read_listings(spark, data_dir), calendar)


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking lead times in days per city from available-to-unavailable calendar updates."""
    tables = (
        read_table(spark, data_dir, name) for name in ("calendar", "calendar_updates")
    )
    return lead_times.lead_times(
        read_listings(spark, data_dir), lead_times.bookings(*tables)
    )
