"""Jobs that clean, profile and validate the listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators import profiling
from lodgelens.operators.sampling import sample_with_replacement
from lodgelens.plans.listings import cleaning, spellings
from lodgelens.plans.listings.cleaning import (
    PROFILED_COLUMNS,
    SUMMARIZED_COLUMNS,
    read_listings,
)
from lodgelens.plans.listings.integrity import calendar_integrity, integrity
from lodgelens.sources.tables import read_table

VIEW_NAME = "cleaned_listings"
STATES_OVERVIEW_SQL = f"""
    SELECT country, state, count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
           min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
    FROM {VIEW_NAME}
    GROUP BY country, state
"""


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's price and zip code as numbers, using null for invalid values."""
    return cleaning.clean_listings(read_table(spark, data_dir, "listings"))


def sql_view(
    spark: SparkSession, data_dir: str, statement: str = STATES_OVERVIEW_SQL
) -> DataFrame:
    """Register the ``cleaned_listings`` temp view and run a query, by default a state summary."""
    read_listings(spark, data_dir).createOrReplaceTempView(VIEW_NAME)
    return spark.sql(statement)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for the sixteen profiled listing columns."""
    return profiling.distinct_counts(read_listings(spark, data_dir), PROFILED_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost approximate distinct counts for the sixteen profiled listing columns."""
    return profiling.approx_distinct_counts(
        read_listings(spark, data_dir), PROFILED_COLUMNS
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean of the main numeric listing columns."""
    return profiling.numeric_summary(read_listings(spark, data_dir), SUMMARIZED_COLUMNS)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean review rate before and after filling nulls with zero."""
    listings = read_listings(spark, data_dir).filter(F.col("city").isNotNull())
    filled = cleaning.fill_review_rates(
        listings.withColumn("given", F.col("reviews_per_month"))
    )
    return filled.groupBy("city").agg(
        F.count("*").alias("n_listings"),
        F.count_if(F.col("given").isNull()).alias("n_filled"),
        F.avg("given").alias("avg_before"),
        F.avg("reviews_per_month").alias("avg_after"),
    )


def sample_listings(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Draw a deterministic sample of the raw listings, with replacement, for quick experiments."""
    listings = read_table(spark, data_dir, "listings").select(
        "id", "city", "room_type", "price"
    )
    return sample_with_replacement(listings, "id", fraction, seed)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw city names to canonical spellings, since other jobs treat variants as distinct."""
    return spellings.city_spellings(read_table(spark, data_dir, "listings"))


def table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, duplicates and key conflicts in the calendar, reviews and labels."""
    listings = read_table(spark, data_dir, "listings")
    calendar = read_table(spark, data_dir, "calendar")
    labels = read_table(spark, data_dir, "neighbourhood_labels")
    # Compare comments by hash to avoid shuffling the full text.
    reviews = read_table(spark, data_dir, "reviews")
    reviews = reviews.withColumn("comments", F.unhex(F.sha2("comments", 256)))
    checks = {
        "calendar": calendar_integrity(calendar, listings),
        "reviews": integrity(reviews, listings, "listing_id", "id"),
        "neighbourhood_labels": integrity(labels, listings, "id", "id"),
    }
    results = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in checks.items()
    )
    return reduce(DataFrame.unionByName, results)
