"""Statistics per city. Names are case- and whitespace-sensitive, and ``''`` counts as a city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.estimates import DEFAULT_STAY_MODEL, StayModel

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_ACCURACY = 500
"""Limits a quantile's rank error to 1/500 of its group's row count."""


def filter_by_city(listings: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Filter to listings in ``cities``, or by default to all listings with a non-null city."""
    city = F.col("city")
    return listings.filter(city.isNotNull() if cities is None else city.isin(cities))


def listings_per_city(listings: DataFrame) -> DataFrame:
    """Count listings per city. Listings without a city yield a null city with a count of 0."""
    return listings.groupBy("city").agg(F.count("city").alias("n_listings"))


def avg_price_by_city(listings: DataFrame) -> DataFrame:
    """Compute the mean nightly price per city."""
    return (
        filter_by_city(listings).groupBy("city").agg(F.avg("price").alias("avg_price"))
    )


def avg_price_by_room_type(listings: DataFrame) -> DataFrame:
    """Compute the mean nightly price per city and room type."""
    return (
        filter_by_city(listings)
        .groupBy("city", "room_type")
        .agg(F.avg("price").alias("avg_price"))
    )


def avg_reviews_by_city(listings: DataFrame) -> DataFrame:
    """Compute the mean monthly review rate per city, ignoring nulls."""
    mean_rate = F.avg("reviews_per_month").alias("avg_reviews_per_month")
    return filter_by_city(listings).groupBy("city").agg(mean_rate)


def nights_booked(
    listings: DataFrame, stays: StayModel = DEFAULT_STAY_MODEL
) -> DataFrame:
    """Estimate annual nights booked per city, including the null city."""
    return listings.groupBy("city").agg(
        F.sum(stays.nights_per_year()).alias("nights_per_year")
    )


def annual_spend(
    listings: DataFrame, stays: StayModel = DEFAULT_STAY_MODEL
) -> DataFrame:
    """Estimate annual spend per city, including the null city."""
    return listings.groupBy("city").agg(
        F.sum(stays.spend_per_year()).alias("spend_per_year")
    )


def city_totals(
    listings: DataFrame, stays: StayModel = DEFAULT_STAY_MODEL
) -> DataFrame:
    """Compute counts, means and estimates per city in one aggregation, including the null city."""
    return listings.groupBy("city").agg(
        F.count("*").alias("n_listings"),
        F.avg("price").alias("avg_price"),
        F.avg("reviews_per_month").alias("avg_reviews_per_month"),
        F.sum(stays.nights_per_year()).alias("nights_per_year"),
        F.sum(stays.spend_per_year()).alias("spend_per_year"),
    )


def price_quantiles(listings: DataFrame) -> DataFrame:
    """Approximate the price ``QUANTILES`` per city and room type using mergeable sketches."""
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_by_city(listings)
        .groupBy("city", "room_type")
        .agg(F.count("price").alias("n_prices"), estimates.alias("estimates"))
        .filter("n_prices > 0")
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )
