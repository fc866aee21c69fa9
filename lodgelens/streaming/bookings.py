"""Streaming jobs that consume reviews, treating each review as a booking.

Like all streaming jobs, they store their checkpoint and table under the output folder. Rerunning
with the same folder resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.filesystem import child
from lodgelens.functions.estimates import DEFAULT_STAY_MODEL
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.plans.market.cities import filter_by_city
from lodgelens.plans.market.guests import GUEST_KEY, with_listing_columns
from lodgelens.schemas import Columns
from lodgelens.sources.stored import AppendTable, KeyedTable
from lodgelens.sources.tables import stream_table
from lodgelens.streaming.runner import run_stream
from lodgelens.workspace import materialize, output_folder

BOOKINGS: Columns = {
    "id": "bigint",
    "listing_id": "bigint",
    "date": "date",
    "reviewer_id": "bigint",
    "city": "string",
    "price": "double",
}
MONTHLY_BOOKINGS: Columns = {
    "city": "string",
    "month_start": "date",
    "bookings": "bigint",
    "money_spent": "double",
}
GUEST_SPEND: Columns = {
    "reviewer_id": "bigint",
    "reviewer_name": "string",
    "bookings": "bigint",
    "money_spent": "double",
    "last_date": "date",
}


def stream_review_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append deduplicated reviews to a bookings table, enriched with listing city and price."""
    folder = child(output_folder(spark, output_dir), "bookings")
    table = AppendTable(spark, child(folder, "table"), BOOKINGS)

    def process_batch(batch_id: int, reviews: DataFrame) -> None:
        listings = _reviewed_listings(reviews, data_dir)
        table.commit(
            batch_id,
            with_listing_columns(reviews, listings, "city", "price", how="left"),
        )

    run_stream(
        _stream_deduplicated_reviews(spark, data_dir),
        folder,
        process_batch,
        poll_seconds,
    )
    return table.read()


def stream_monthly_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain bookings and spend per city and month. Late reviews update their original month."""
    folder = child(output_folder(spark, output_dir), "monthly_bookings")
    table = KeyedTable(
        spark, child(folder, "table"), MONTHLY_BOOKINGS, ["city", "month_start"]
    )

    def process_batch(batch_id: int, reviews: DataFrame) -> None:
        month = F.trunc("date", "month").alias("month_start")
        counts = (
            reviews.filter("date IS NOT NULL")
            .groupBy("listing_id", month)
            .agg(_count_bookings())
        )
        listings = filter_by_city(_reviewed_listings(reviews, data_dir))
        priced_bookings = with_listing_columns(
            counts, listings, "city", "price", source=reviews
        )
        _add_spending(table, batch_id, priced_bookings)

    run_stream(
        _stream_deduplicated_reviews(spark, data_dir),
        folder,
        process_batch,
        poll_seconds,
    )
    return table.read()


def stream_guest_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain bookings, spend and latest review date per guest. Reviews are not deduplicated."""
    folder = child(output_folder(spark, output_dir), "guest_spend")
    table = KeyedTable(spark, child(folder, "table"), GUEST_SPEND, GUEST_KEY)

    def process_batch(batch_id: int, reviews: DataFrame) -> None:
        counts = reviews.groupBy("listing_id", *GUEST_KEY).agg(
            _count_bookings(), F.max("date").alias("last_date")
        )
        listings = _reviewed_listings(reviews, data_dir)
        priced_bookings = with_listing_columns(
            counts, listings, "price", source=reviews
        )
        _add_spending(
            table, batch_id, priced_bookings, F.max("last_date").alias("last_date")
        )

    stream = stream_table(spark, data_dir, "reviews").select(
        "listing_id", *GUEST_KEY, "date"
    )
    run_stream(stream, folder, process_batch, poll_seconds)
    return table.read()


def _stream_deduplicated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews deduplicated by ID. There is no watermark, since it would drop late reviews."""
    reviews = stream_table(spark, data_dir, "reviews")
    return reviews.select("id", "listing_id", "date", "reviewer_id").dropDuplicates(
        ["id"]
    )


def _reviewed_listings(reviews: DataFrame, data_dir: str) -> DataFrame:
    """Return the listings referenced by a batch, so a small batch doesn't shuffle the full table."""
    listings = read_listings(reviews.sparkSession, data_dir).select(
        "id", "city", "price"
    )
    listing_ids = reviews.selectExpr("listing_id AS id").distinct()
    return materialize(listings.join(listing_ids, "id", "semi"))


def _count_bookings() -> Column:
    return F.count("*").alias("bookings")


def _add_spending(
    table: KeyedTable, batch_id: int, priced_bookings: DataFrame, *extra_aggs: Column
) -> None:
    """Estimate spend from ``bookings`` and ``price``, and update the table's running totals."""
    agg_exprs = [
        F.sum(name).alias(name) for name in ("bookings", "money_spent")
    ] + list(extra_aggs)
    spend_df = priced_bookings.withColumn(
        "money_spent", DEFAULT_STAY_MODEL.spend(F.expr("bookings * price"))
    )
    table.accumulate(
        batch_id, materialize(spend_df.groupBy(*table.keys).agg(*agg_exprs)), *agg_exprs
    )
