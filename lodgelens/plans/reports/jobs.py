"""End-to-end report jobs. Rerunning with the same output folder overwrites the previous output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lodgelens.concurrency import run_concurrently
from lodgelens.plans.deliveries import jobs as deliveries
from lodgelens.plans.maps.prices import DEFAULT_MAP_CITY
from lodgelens.plans.reports.delivery import write_delivery_report
from lodgelens.plans.reports.market import write_market_report
from lodgelens.sources.tables import read_table
from lodgelens.workspace import output_folder


def market_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    map_city: str = DEFAULT_MAP_CITY,
) -> DataFrame:
    """Run the full batch report and return its per-city summary.

    The report covers column profiles, city, host and guest statistics, neighbourhood assignments
    and their validation against the labels, amenity sets and a map extract for one city.
    """
    table_names = (
        "listings",
        "calendar",
        "reviews",
        "boundaries",
        "neighbourhood_labels",
    )
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return write_market_report(tables, output_folder(spark, output_dir), map_city)


def report_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    boundaries_dir: str | None = None,
) -> DataFrame:
    """Load a delivery of TSV files, assign listings to neighbourhoods and report on each city.

    The ``boundaries`` table is read from the data folder ``boundaries_dir``, which defaults to
    ``input_dir``.
    """
    output_dir = output_folder(spark, output_dir)
    loaders = {
        "listings": deliveries.load_listing_files,
        "calendar": deliveries.load_calendar_files,
        "reviews": deliveries.load_review_files,
        "neighbourhood_labels": deliveries.load_label_files,
    }
    load_tasks = (
        partial(loader, spark, input_dir, output_dir) for loader in loaders.values()
    )
    tables = dict(zip(loaders, run_concurrently(spark, *load_tasks)))
    tables["boundaries"] = read_table(spark, boundaries_dir or input_dir, "boundaries")
    return write_delivery_report(tables, output_dir)
