"""Jobs that compute market metrics by city, host and guest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.plans.market import cities as by_city
from lodgelens.plans.market import guests, hosts
from lodgelens.sources.tables import read_table, table_path, write_table
from lodgelens.workspace import output_folder


def listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per city."""
    return by_city.listings_per_city(read_listings(spark, data_dir))


def avg_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean nightly price per city."""
    return by_city.avg_price_by_city(read_listings(spark, data_dir))


def avg_price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean nightly price per city and room type."""
    return by_city.avg_price_by_room_type(read_listings(spark, data_dir))


def avg_reviews_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of monthly reviews per listing in each city."""
    return by_city.avg_reviews_by_city(read_listings(spark, data_dir))


def nights_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual nights booked per city from review rates."""
    return by_city.nights_booked(read_listings(spark, data_dir))


def annual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual spend on stays per city from review rates."""
    return by_city.annual_spend(read_listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the price quartiles and 95th percentile per city and room type."""
    return by_city.price_quantiles(read_listings(spark, data_dir))


def avg_listings_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of listings per host, from both declared and actual counts."""
    return hosts.avg_listings_per_host(read_listings(spark, data_dir))


def multi_listing_host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hosts with multiple listings, from both declared and actual counts."""
    return hosts.multi_listing_host_share(read_listings(spark, data_dir))


def top_hosts_by_income(
    spark: SparkSession, data_dir: str, cities: list[str] | None = None, k: int = 3
) -> DataFrame:
    """Return each city's top hosts by income, counting every unavailable night as paid."""
    calendar = read_table(spark, data_dir, "calendar")
    return hosts.top_hosts_by_income(
        read_listings(spark, data_dir), calendar, cities, k
    )


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of estimated income among each city's hosts."""
    calendar = read_table(spark, data_dir, "calendar")
    return hosts.host_concentration(read_listings(spark, data_dir), calendar)


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's portfolio and flag incorrect declared listing counts."""
    reviews = read_table(spark, data_dir, "reviews")
    return hosts.host_portfolios(read_listings(spark, data_dir), reviews)


def top_guests_by_bookings(
    spark: SparkSession, data_dir: str, cities: list[str] | None = None, k: int = 3
) -> DataFrame:
    """Return each city's top guests by bookings, counting each review as a booking."""
    reviews = read_table(spark, data_dir, "reviews")
    return guests.top_guests_by_bookings(
        read_listings(spark, data_dir), reviews, cities, k
    )


def top_spenders(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top guests by estimated spend across all cities."""
    reviews = read_table(spark, data_dir, "reviews")
    return guests.top_spenders(read_listings(spark, data_dir), reviews, k)


def approx_guest_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct guests per city and year, per city and overall.

    One small sketch per city and year is written to ``guest_sketches``. The rollups use only these
    sketches, so other groupings can be computed later without rescanning the reviews.
    """
    reviews = read_table(spark, data_dir, "reviews")
    sketches = guests.guest_sketches(read_listings(spark, data_dir), reviews)
    path = table_path(output_folder(spark, output_dir), "guest_sketches")
    return guests.guest_reach(write_table(sketches, path))
