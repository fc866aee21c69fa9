"""Report on a file delivery, where a listing may have any number of duplicate rows.

Duplicates count towards the results, so each step pre-aggregates by listing before joining.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.estimates import DEFAULT_STAY_MODEL
from lodgelens.functions.sphere import POSITION
from lodgelens.plans.market import guests, hosts
from lodgelens.plans.market.cities import filter_by_city
from lodgelens.plans.neighbourhoods.assignment import assign_neighbourhoods
from lodgelens.plans.reports.market import with_top_host_and_guest, write_summary
from lodgelens.sources.tsv import write_tsv
from lodgelens.workspace import materialize


def write_delivery_report(
    tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write the ``assignments`` of the loaded tables, then write and return their ``summary``."""
    listings = tables["listings"]
    assignments = _assign_neighbourhoods(listings, tables["boundaries"])
    write_tsv(assignments, output_dir, "assignments")

    totals = (
        filter_by_city(listings)
        .groupBy("city")
        .agg(
            F.count("*").alias("n_listings"),
            F.avg("price").alias("avg_price"),
            F.sum(DEFAULT_STAY_MODEL.spend_per_year()).alias("spend_per_year"),
        )
    )
    by_host = listings.groupBy("id", "city", "host_id", "host_name")
    prices = by_host.agg(F.sum("price").alias("price"))
    top_hosts = hosts.top_hosts_by_income(prices, tables["calendar"], k=1)
    row_counts = assignments.groupBy("id", "city").agg(F.count("*").alias("copies"))
    bookings = guests.bookings_per_listing_and_guest(
        tables["reviews"], row_counts, "city", "copies"
    )
    bookings = bookings.withColumn("bookings", F.expr("bookings * copies"))
    top_guests = guests.busiest_guests(bookings, k=1)
    label_stats = _check_against_labels(assignments, tables["neighbourhood_labels"])
    summary = with_top_host_and_guest(totals, top_hosts, top_guests).join(
        label_stats, "city"
    )
    return write_summary(summary, ["n_assigned", "n_different"], output_dir)


def _assign_neighbourhoods(listings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assign neighbourhoods using a surrogate key per row, as assignment requires unique ids."""
    keyed_listings = listings.select(
        F.monotonically_increasing_id().alias("id"),
        F.col("id").alias("listing"),
        "city",
        *POSITION,
    )
    assignments = assign_neighbourhoods(
        materialize(keyed_listings), boundaries, ["listing", "city"]
    )
    return materialize(assignments.selectExpr("listing AS id", "neighbourhood", "city"))


def _check_against_labels(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the rows with a neighbourhood and the mismatched (row, label) pairs per city."""
    label_counts = labels.groupBy("id").agg(F.count("*").alias("given"))
    match_counts = labels.groupBy("id", "neighbourhood").agg(
        F.count("*").alias("agreeing")
    )
    return (
        assignments.groupBy("id", "city", "neighbourhood")
        .agg(F.count("*").alias("copies"))
        .join(label_counts, "id", "left")
        .join(match_counts, ["id", "neighbourhood"], "left")
        .fillna(0, ["given", "agreeing"])
        .groupBy("city")
        .agg(
            F.expr("sum(if(neighbourhood <> '', copies, 0)) AS n_assigned"),
            F.expr("sum(copies * (given - agreeing)) AS n_different"),
        )
    )
