"""Jobs that train and apply a model.

The supervised jobs predict for every listing but exclude those marked ``held_out`` from training,
so their output can be used to evaluate the model on unseen listings.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.plans.learning import (
    places,
    prices,
    recommendations,
    room_types,
    segments,
    topics,
)
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.plans.neighbourhoods.assignment import read_assignments
from lodgelens.sources.tables import read_table

HOLD_OUT_EVERY = 5
DEFAULT_CUTOFF = datetime.date(2016, 7, 1)


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's price from its location, room type, capacity and amenities."""
    return prices.suggest_prices(_read_listings_with_holdout(spark, data_dir))


def room_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict room types from descriptions, to impute missing values and detect suspect ones."""
    return room_types.predict_room_types(_read_listings_with_holdout(spark, data_dir))


def neighbourhood_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict neighbourhoods from hand-labelled coordinates, without requiring boundaries."""
    labels = read_table(spark, data_dir, "neighbourhood_labels")
    return places.predict_neighbourhoods(
        _read_listings_with_holdout(spark, data_dir), labels
    )


def guest_recommendations(
    spark: SparkSession,
    data_dir: str,
    before: datetime.date = DEFAULT_CUTOFF,
    k: int = 10,
) -> DataFrame:
    """Recommend the top ``k`` listings per guest, based on bookings before the cutoff date."""
    bookings = read_table(spark, data_dir, "reviews").filter(F.col("date") < before)
    return recommendations.recommend(read_listings(spark, data_dir), bookings, k)


def amenity_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster the listings into segments with similar amenities."""
    return segments.amenity_segments(read_listings(spark, data_dir), n_segments, seed)


def description_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 8, seed: int = 7
) -> DataFrame:
    """Fit a topic model to the descriptions and return each neighbourhood's topic distribution."""
    listings = read_listings(spark, data_dir)
    assignments = read_assignments(spark, data_dir)
    return topics.neighbourhood_topics(listings, assignments, n_topics, seed)


def _read_listings_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, data_dir).withColumn(
        "held_out", F.col("id") % HOLD_OUT_EVERY == 0
    )
