"""Batch market report built from the source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.filesystem import child
from lodgelens.operators import profiling
from lodgelens.operators.joins import null_safe_join
from lodgelens.plans.amenities.offers import neighbourhood_amenities
from lodgelens.plans.listings.cleaning import (
    PROFILED_COLUMNS,
    SUMMARIZED_COLUMNS,
    clean_listings,
)
from lodgelens.plans.maps.prices import price_map_points
from lodgelens.plans.market import cities, guests, hosts
from lodgelens.plans.neighbourhoods.assignment import assign_neighbourhoods
from lodgelens.plans.neighbourhoods.labels import label_agreement, missing_labels
from lodgelens.sources.tables import table_path, write_table
from lodgelens.sources.tsv import export, read_tsv, write_tsv
from lodgelens.workspace import materialize

Sections = Mapping[str, Callable[[], DataFrame]]

EXPORTED_SECTIONS = {"amenities": ["neighbourhood", "city"], "price_map": []}
"""Sections that are also exported as TSV files, mapped to their sort columns."""


def write_market_report(
    tables: Mapping[str, DataFrame], output_dir: str, map_city: str
) -> DataFrame:
    """Write every section of the report to the output folder, and return its ``summary``.

    ``tables`` contains the raw listings, calendar, reviews, boundaries and neighbourhood labels.
    """
    listings = materialize(
        clean_listings(tables["listings"]).drop("name", "description")
    )
    spark = listings.sparkSession
    labels = tables["neighbourhood_labels"]
    independent_sections = _independent_sections(listings, tables["calendar"], map_city)
    assigned_listings, totals, bookings, outputs = run_concurrently(
        spark,
        partial(
            _write_and_join_assignments, listings, tables["boundaries"], output_dir
        ),
        lambda: materialize(cities.city_totals(listings)),
        lambda: materialize(
            guests.bookings_per_listing_and_guest(
                tables["reviews"], listings, "city", "price"
            )
        ),
        partial(_write_sections, spark, independent_sections, output_dir),
    )
    derived_sections = {
        "amenities": partial(neighbourhood_amenities, assigned_listings),
        "label_agreement": partial(label_agreement, assigned_listings, labels),
        "missing_labels": partial(missing_labels, assigned_listings, labels),
        "top_guests_by_bookings": partial(
            guests.busiest_guests, cities.filter_by_city(bookings), k=3
        ),
        "top_spenders": partial(guests.biggest_spenders, bookings, k=1),
        **_city_sections(totals),
    }
    outputs |= _write_sections(spark, derived_sections, output_dir)

    assigned_counts = assigned_listings.groupBy("city").agg(
        F.expr("count_if(neighbourhood <> '') AS n_assigned")
    )
    totals = null_safe_join(totals, assigned_counts, ["city"], "inner")
    summary = with_top_host_and_guest(
        totals, outputs["top_hosts_by_income"], outputs["top_guests_by_bookings"]
    ).join(outputs["label_agreement"].select("city", "agreement"), "city", "left")
    return write_summary(summary, ["n_assigned", "agreement"], output_dir)


def with_top_host_and_guest(
    city_stats: DataFrame, top_hosts: DataFrame, top_guests: DataFrame
) -> DataFrame:
    """Add each city's top host by income and top guest by bookings, or nulls if it has none."""
    top_host = top_hosts.filter("rank = 1").selectExpr(
        "city", "host_id AS top_host_id", "income AS top_host_income"
    )
    top_guest = top_guests.filter("rank = 1").selectExpr(
        "city", "reviewer_id AS top_guest_id", "bookings AS top_guest_bookings"
    )
    return city_stats.join(top_host, "city", "left").join(top_guest, "city", "left")


def write_summary(
    summary: DataFrame, trailing_columns: list[str], output_dir: str
) -> DataFrame:
    """Write a report's summary table, with ``trailing_columns`` moved to the end."""
    reordered = summary.select(
        *summary.drop(*trailing_columns).columns, *trailing_columns
    )
    return write_table(reordered, table_path(output_dir, "summary"))


def _independent_sections(
    listings: DataFrame, calendar: DataFrame, map_city: str
) -> Sections:
    """Return the sections that share no intermediate results, ordered slowest first."""
    return {
        "top_hosts_by_income": partial(hosts.top_hosts_by_income, listings, calendar),
        "price_map": partial(price_map_points, listings, map_city),
        "distinct_counts": partial(
            profiling.distinct_counts, listings, PROFILED_COLUMNS
        ),
        "numeric_summary": partial(
            profiling.numeric_summary, listings, SUMMARIZED_COLUMNS
        ),
        "avg_price_by_room_type": partial(cities.avg_price_by_room_type, listings),
        "avg_listings_per_host": partial(hosts.avg_listings_per_host, listings),
        "multi_listing_host_share": partial(hosts.multi_listing_host_share, listings),
    }


def _city_sections(totals: DataFrame) -> Sections:
    """Return the sections that are projections of ``city_totals``."""
    known_cities = cities.filter_by_city(totals)
    listing_count_expr = "if(city IS NULL, 0, n_listings) AS n_listings"
    return {
        "listings_per_city": partial(totals.selectExpr, "city", listing_count_expr),
        "avg_price_by_city": partial(known_cities.select, "city", "avg_price"),
        "avg_reviews_by_city": partial(
            known_cities.select, "city", "avg_reviews_per_month"
        ),
        "nights_booked": partial(totals.select, "city", "nights_per_year"),
        "annual_spend": partial(totals.select, "city", "spend_per_year"),
    }


def _write_and_join_assignments(
    listings: DataFrame, boundaries: DataFrame, output_dir: str
) -> DataFrame:
    """Write the neighbourhood assignments, then read them back and join them to the listings.

    Reading them back keeps downstream sections consistent with the published files.
    """
    assignments = materialize(assign_neighbourhoods(listings, boundaries))
    rejected = write_tsv(assignments, output_dir, "assignments")
    columns = {"id": "bigint", "neighbourhood": "string"}
    exported = read_tsv(
        listings.sparkSession, child(output_dir, "assignments"), columns
    )
    attributes = listings.select(
        "id", "city", "price", "reviews_per_month", "amenities"
    )
    return materialize(
        attributes.join(exported.unionByName(rejected.select(*columns)), "id")
    )


def _write_sections(
    spark: SparkSession, sections: Sections, output_dir: str
) -> dict[str, DataFrame]:
    """Compute and write the sections concurrently, and return the written tables by name."""

    def write_section(name: str) -> DataFrame:
        df = sections[name]()
        if name in EXPORTED_SECTIONS:
            return export(df, output_dir, name, EXPORTED_SECTIONS[name])
        return write_table(df, table_path(output_dir, name))

    return dict(
        zip(
            sections,
            run_concurrently(
                spark, *(partial(write_section, name) for name in sections)
            ),
        )
    )
