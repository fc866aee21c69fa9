"""Jobs that incrementally merge later scrapes into stored tables.

The first run initializes the table in the output folder. Later runs reuse it and apply only newer
versions, so updates may be duplicated, arrive late, or be batched in any way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.filesystem import child
from lodgelens.plans.keywords.extraction import descriptions
from lodgelens.plans.listings.cleaning import read_listings, cast_listings
from lodgelens.plans.updates import history, stores
from lodgelens.plans.updates.stores import arrival_batches, active_listings
from lodgelens.schemas import CALENDAR, CLEAN_LISTINGS
from lodgelens.sources.tables import read_table
from lodgelens.workspace import output_folder


def merge_listing_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply all upserts and deletes to the stored listings and return the active ones."""
    table = stores.listing_store(
        spark, _store_path(spark, output_dir, "listings"), CLEAN_LISTINGS
    )
    table.initialize(stores.with_initial_version(read_listings(spark, data_dir)))
    for batch in arrival_batches(_read_listing_updates(spark, data_dir), batches):
        table.merge(batch)
    return active_listings(table.read()).selectExpr(
        *CLEAN_LISTINGS, "update_id AS last_update_id"
    )


def merge_calendar_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge all updates into the stored calendar and return one row per listing and date."""
    store = stores.CalendarStore(spark, _store_path(spark, output_dir, "calendar"))
    store.initialize(read_table(spark, data_dir, "calendar"))
    for batch in arrival_batches(
        read_table(spark, data_dir, "calendar_updates"), batches
    ):
        store.apply(store.table.next_batch(), batch)
    return store.table.read().selectExpr(*CALENDAR, "update_id AS last_update_id")


def refresh_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Update and return the stored assignments, with a ``status`` of new, moved or kept."""
    boundaries = read_table(spark, data_dir, "boundaries")
    store = stores.AssignmentStore(
        boundaries, _store_path(spark, output_dir, "assignments")
    )
    store.initialize(read_listings(spark, data_dir))
    for batch in arrival_batches(_read_listing_updates(spark, data_dir), batches):
        store.apply(store.table.next_batch(), batch)
    status = """CASE WHEN origin IS NULL THEN 'new'
                     WHEN origin <=> struct(latitude, longitude) THEN 'kept'
                     ELSE 'moved' END AS status"""
    return active_listings(store.table.read()).selectExpr(
        "id", "neighbourhood", "city", status
    )


def refresh_document_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Update and return the stored vocabulary, recounting terms only for changed listings."""
    store = stores.VocabularyStore(spark, _store_path(spark, output_dir, "vocabulary"))
    store.initialize(descriptions(read_listings(spark, data_dir)))
    for batch in arrival_batches(_read_listing_updates(spark, data_dir), batches):
        store.apply(batch)
    n_listings = active_listings(store.descriptions.read()).count()
    return (
        store.frequencies.read()
        .filter("df > 0")
        .withColumn("idf", n_listings / F.col("df"))
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's constant-price periods, derived from its successive scrapes."""
    return history.price_history(
        read_listings(spark, data_dir), _read_listing_updates(spark, data_dir)
    )


def _store_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return child(output_folder(spark, output_dir), f"current_{name}")


def _read_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_listings(read_table(spark, data_dir, "listing_updates"))
