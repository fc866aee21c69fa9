"""Guest booking and spend metrics. Each review row counts as one booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.estimates import DEFAULT_STAY_MODEL, StayModel, amount_desc
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.profiling import SKETCH_BITS
from lodgelens.operators.ranking import top_k
from lodgelens.plans.market.cities import filter_by_city

GUEST_KEY = ("reviewer_id", "reviewer_name")
"""Composite key that identifies a guest. Null is treated as a regular key value."""


def bookings_per_listing(reviews: DataFrame) -> DataFrame:
    """Count the ``bookings`` for each reviewed listing ``id``."""
    return reviews.groupBy(F.col("listing_id").alias("id")).agg(
        F.count("*").alias("bookings")
    )


def with_listing_columns(
    df: DataFrame,
    listings: DataFrame,
    *columns: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Add listing columns to ``df`` with a skew-tolerant join on ``listing_id``.

    If ``df`` is an aggregate, pass its ``source`` to detect hot keys without computing it twice.
    """
    lookup = listings.select(F.col("id").alias("listing_id"), *columns)
    key_counts = None if source is None else source.groupBy("listing_id").count()
    return lookup_join(df, lookup, ["listing_id"], how, key_counts=key_counts)


def bookings_per_listing_and_guest(
    reviews: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """Count ``bookings`` per known listing and guest, and add the given listing columns."""
    counts = reviews.groupBy("listing_id", *GUEST_KEY).agg(
        F.count("*").alias("bookings")
    )
    return with_listing_columns(counts, listings, *columns, source=reviews)


def guest_listing_pairs(
    reviews: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct pairs of known listing and guest id, with the given listing columns."""
    with_guest_id = reviews.filter(F.col("reviewer_id").isNotNull())
    pairs = with_guest_id.select("listing_id", "reviewer_id").distinct()
    return with_listing_columns(pairs, listings, *columns, source=reviews)


def top_guests_by_bookings(
    listings: DataFrame, reviews: DataFrame, cities: list[str] | None = None, k: int = 3
) -> DataFrame:
    """Return the top ``k`` guests by booking count in each city."""
    return busiest_guests(
        bookings_per_listing_and_guest(
            reviews, filter_by_city(listings, cities), "city"
        ),
        k,
    )


def busiest_guests(city_visits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` guests per city from pre-aggregated booking counts.

    ``city_visits`` is the output of ``bookings_per_listing_and_guest`` with the ``city`` column.
    """
    totals = city_visits.groupBy("city", *GUEST_KEY).agg(
        F.sum("bookings").alias("bookings")
    )
    top_guests = top_k(
        totals, ["city"], [F.desc("bookings"), *map(F.asc_nulls_last, GUEST_KEY)], k
    )
    return top_guests.select("city", "rank", *GUEST_KEY, "bookings")


def top_spenders(
    listings: DataFrame,
    reviews: DataFrame,
    k: int = 1,
    stays: StayModel = DEFAULT_STAY_MODEL,
) -> DataFrame:
    """Return the top ``k`` guests by estimated spend across all cities."""
    return biggest_spenders(
        bookings_per_listing_and_guest(reviews, listings, "price"), k, stays
    )


def biggest_spenders(
    priced: DataFrame, k: int, stays: StayModel = DEFAULT_STAY_MODEL
) -> DataFrame:
    """Return the top ``k`` guests by estimated spend from pre-aggregated booking counts.

    ``priced`` is the output of ``bookings_per_listing_and_guest`` with the ``price`` column.
    """
    return (
        priced.groupBy(*GUEST_KEY)
        .agg(F.expr("sum(bookings * price) AS prices"))
        .orderBy(amount_desc("prices"), *map(F.asc_nulls_last, GUEST_KEY))
        .limit(k)
        .select(*GUEST_KEY, stays.spend(F.col("prices")).alias("money_spent"))
    )


def guest_sketches(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of guest ids per city and ``review_year``."""
    yearly_guests = (
        reviews.filter("date IS NOT NULL AND reviewer_id IS NOT NULL")
        .select("listing_id", "reviewer_id", F.year("date").alias("review_year"))
        .distinct()
    )
    return (
        with_listing_columns(
            yearly_guests, filter_by_city(listings), "city", source=reviews
        )
        .groupBy("city", "review_year")
        .agg(F.hll_sketch_agg("reviewer_id", SKETCH_BITS).alias("sketch"))
    )


def guest_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per city and year, per city and overall; null marks a rollup."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_guests")
    return sketches.rollup("city", "review_year").agg(estimate)
