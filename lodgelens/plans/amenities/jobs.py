"""Amenity analysis jobs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans.amenities import offers
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.plans.neighbourhoods.assignment import read_assignments
from lodgelens.sources.tsv import export


def amenity_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's amenities with their display and normalized names."""
    return offers.amenity_tokens(read_listings(spark, data_dir))


def neighbourhood_amenities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the distinct amenities per neighbourhood and city, also exported as ``amenities``."""
    assigned_listings = read_assignments(spark, data_dir, keep=("city", "amenities"))
    amenities = offers.neighbourhood_amenities(assigned_listings)
    return export(
        amenities, output_dir, "amenities", order_by=["neighbourhood", "city"]
    )


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean price of listings with and without each amenity, per room type."""
    return offers.price_premium(read_listings(spark, data_dir))


def amenity_bundles(spark: SparkSession, data_dir: str, min_pct: int = 20) -> DataFrame:
    """Find the amenity itemsets that occur in at least ``min_pct`` percent of listings."""
    return offers.frequent_bundles(
        read_listings(spark, data_dir), Fraction(min_pct, 100)
    )
