"""The typed listings table used by all analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.functions.parsing import strip_currency
from lodgelens.operators.columns import cast_columns, keep_columns
from lodgelens.schemas import CLEAN_LISTINGS
from lodgelens.sources.tables import read_table

# Columns profiled with a distinct count.
PROFILED_COLUMNS = (
    "amenities",
    "city",
    "country",
    "host_id",
    "host_listings_count",
    "host_name",
    "id",
    "latitude",
    "longitude",
    "number_of_reviews",
    "price",
    "reviews_per_month",
    "room_type",
    "state",
    "street",
    "zipcode",
)
# Columns summarized by range and mean.
SUMMARIZED_COLUMNS = ("number_of_reviews", "accommodates", "minimum_nights", "price")


def cast_listings(raw_df: DataFrame) -> DataFrame:
    """Cast listing columns to their schema types. Invalid values become null; all rows are kept."""
    return cast_columns(raw_df, CLEAN_LISTINGS, prepare={"price": strip_currency})


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Select and cast the columns that the analyses use."""
    return cast_listings(keep_columns(raw_df, CLEAN_LISTINGS))


def fill_review_rates(listings: DataFrame) -> DataFrame:
    """Fill null review rates with 0, treating them as "never reviewed" rather than "unknown"."""
    return listings.fillna({"reviews_per_month": 0.0})


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings from a data directory and cast them to their schema types."""
    return cast_listings(read_table(spark, data_dir, "listings"))
