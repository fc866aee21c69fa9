"""Streaming jobs for listing supply, availability and stay requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.filesystem import child
from lodgelens.plans.alternatives.search import best_offers, bookable_offers
from lodgelens.plans.availability.days import FREE
from lodgelens.plans.listings.cleaning import read_listings, cast_listings
from lodgelens.plans.updates.stores import (
    AssignmentStore,
    CalendarStore,
    active_listings,
)
from lodgelens.schemas import Columns
from lodgelens.sources.stored import AppendTable, KeyedTable
from lodgelens.sources.tables import read_table, stream_table
from lodgelens.streaming.runner import run_stream
from lodgelens.workspace import materialize, output_folder

ALTERNATIVES: Columns = {
    "request_id": "bigint",
    "rank": "int",
    "listing_id": "bigint",
    "listing_name": "string",
    "number_of_common_amenities": "int",
    "distance": "double",
    "price": "double",
}
SUPPLY: Columns = {
    "neighbourhood": "string",
    "city": "string",
    "n_listings": "bigint",
    "avg_price": "double",
}
_AREA_KEY = ("neighbourhood", "city")
_PRICE_COUNTS: Columns = {
    **dict.fromkeys(_AREA_KEY, "string"),
    "price": "double",
    "count": "bigint",
}


def stream_alternatives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Find alternative listings for incoming requests, processing each request exactly once.

    Listings are joined with their available days once at startup, and all batches reuse the result.
    """
    folder = child(output_folder(spark, output_dir), "answered_requests")
    table = AppendTable(spark, child(folder, "table"), ALTERNATIVES)
    listings = read_listings(spark, data_dir)
    offers = materialize(
        bookable_offers(listings, read_table(spark, data_dir, "calendar"))
    )

    def process_batch(batch_id: int, requests: DataFrame) -> None:
        table.commit(batch_id, best_offers(listings, lambda: offers, requests))

    run_stream(
        stream_table(spark, data_dir, "stay_requests"),
        folder,
        process_batch,
        poll_seconds,
    )
    return table.read()


def stream_availability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the latest daily availability from out-of-order updates and summarize per listing."""
    folder = child(output_folder(spark, output_dir), "availability")
    store = CalendarStore(spark, folder)
    run_stream(
        stream_table(spark, data_dir, "calendar_updates"),
        folder,
        store.apply,
        poll_seconds,
    )
    is_available = F.col("available") == FREE
    return (
        store.table.read()
        .groupBy("listing_id")
        .agg(
            F.count_if(is_available).alias("days_available"),
            F.count_if(~is_available).alias("days_unavailable"),
            F.min(F.when(is_available, F.col("date"))).alias("first_available"),
        )
    )


def stream_neighbourhood_supply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain listing count and mean price per neighbourhood across inserts, updates and deletes.

    An intermediate table counts listings per neighbourhood and price. Each batch applies deltas to
    those counts and re-aggregates only the affected neighbourhoods. Unlike a running sum of
    doubles, this leaves no floating-point error behind when a price is removed.
    """
    folder = child(output_folder(spark, output_dir), "neighbourhood_supply")
    store = AssignmentStore(read_table(spark, data_dir, "boundaries"), folder)
    prices = KeyedTable(
        spark, child(folder, "prices"), _PRICE_COUNTS, (*_AREA_KEY, "price"), _AREA_KEY
    )
    supply = KeyedTable(spark, child(folder, "table"), SUPPLY, _AREA_KEY)
    store.initialize(read_listings(spark, data_dir))
    prices.initialize(store.table.read(before=0).groupBy(*prices.keys).count())
    supply.initialize(_aggregate_supply(prices.read(before=0)))

    def process_batch(batch_id: int, updates: DataFrame) -> None:
        store.apply(batch_id, updates)
        old_df, new_df = store.table.changes(batch_id)
        changes = old_df.withColumn("count", F.lit(-1)).unionByName(
            new_df.withColumn("count", F.lit(1))
        )
        total_count = F.sum("count").alias("count")
        deltas = materialize(
            active_listings(changes)
            .groupBy(*prices.keys)
            .agg(total_count)
            .filter("count <> 0")
        )
        prices.accumulate(batch_id, deltas, total_count)
        supply.commit(
            batch_id, _aggregate_supply(prices.rows_for(deltas, before=batch_id + 1))
        )

    updates = cast_listings(stream_table(spark, data_dir, "listing_updates"))
    run_stream(
        updates.drop("name", "description", "amenities"),
        folder,
        process_batch,
        poll_seconds,
    )
    return supply.read().filter("n_listings > 0")


def _aggregate_supply(price_counts: DataFrame) -> DataFrame:
    avg_price = F.expr(
        "try_divide(sum(price * count), sum(count) FILTER (WHERE price IS NOT NULL))"
    )
    return price_counts.groupBy(*_AREA_KEY).agg(
        F.sum("count").alias("n_listings"), avg_price.alias("avg_price")
    )
