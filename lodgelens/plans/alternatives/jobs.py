"""Jobs that recommend alternative and related listings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans.alternatives import diagnosis, related, search
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.sources.tables import create_single_row, read_table
from lodgelens.sources.tsv import export_ranked


def alternative_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listing_id: int | None = None,
    date: datetime.date | None = None,
    price_pct: float | None = None,
    radius_km: float | None = None,
    n: int | None = None,
    exclude_self: bool = False,
) -> DataFrame:
    """Rank available, nearby, affordable listings of the same room type by shared amenities.

    Processes all ``stay_requests``, or the single request given by ``listing_id``, ``date``,
    ``price_pct``, ``radius_km`` and ``n``. The results are also exported as ``alternatives``.
    """
    request = (listing_id, date, price_pct, radius_km, n)
    if all(field is None for field in request):
        requests = read_table(spark, data_dir, "stay_requests")
    elif None in request:
        raise ValueError(
            "A request needs listing_id, date, price_pct, radius_km and n."
        )
    else:
        requests = create_single_row(spark, "stay_requests", (0, *request))
    calendar = read_table(spark, data_dir, "calendar")
    listings = read_listings(spark, data_dir)
    results = search.alternative_listings(listings, calendar, requests, exclude_self)
    return export_ranked(results, output_dir, "alternatives", "request_id")


def multi_night_alternatives(
    spark: SparkSession, data_dir: str, nights: int = 3
) -> DataFrame:
    """Find alternatives available for an entire stay starting on each request's date."""
    return search.multi_night_alternatives(
        read_listings(spark, data_dir),
        read_table(spark, data_dir, "calendar"),
        read_table(spark, data_dir, "stay_requests"),
        nights,
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have no alternatives, with the reason for each."""
    return diagnosis.unanswered_requests(
        read_listings(spark, data_dir),
        read_table(spark, data_dir, "calendar"),
        read_table(spark, data_dir, "stay_requests"),
    )


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to all listings of the same room type within its radius and price cap."""
    requests = read_table(spark, data_dir, "stay_requests")
    return search.find_affordable_nearby(read_listings(spark, data_dir), requests)


def substitute_markets(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5, max_pct: int = 30
) -> DataFrame:
    """Cluster listings into markets of direct or transitive substitutes."""
    return related.substitute_markets(
        read_listings(spark, data_dir), radius_km, max_pct
    )


def similar_descriptions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each listing's closest matches in its city by description TF-IDF cosine similarity."""
    return related.similar_descriptions(read_listings(spark, data_dir), k)


def also_booked(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the other listings most often booked by each listing's guests."""
    reviews = read_table(spark, data_dir, "reviews")
    return related.also_booked(read_listings(spark, data_dir), reviews, k)


def listing_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each listing's PageRank centrality in the guest-listing graph."""
    reviews = read_table(spark, data_dir, "reviews")
    return related.listing_centrality(
        read_listings(spark, data_dir), reviews, iterations
    )
