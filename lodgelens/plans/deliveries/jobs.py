"""Jobs that load, audit and export files.

The loaders read a directory of delivered files instead of a data directory. They write a Parquet
table to the output directory, and rejected records, with the reason, to ``rejected`` inside it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.filesystem import child
from lodgelens.functions.rings import bounds
from lodgelens.plans.listings.cleaning import cast_listings
from lodgelens.plans.neighbourhoods.assignment import assign_neighbourhoods
from lodgelens.sources import deliveries
from lodgelens.sources.deliveries import (
    LAYOUTS,
    FileLayout,
    RowValidator,
    classify_folder,
    classify_lines,
)
from lodgelens.sources.geojson import read_boundaries
from lodgelens.sources.tables import read_table, table_path, write_table
from lodgelens.sources.tsv import read_tsv, write_tsv
from lodgelens.workspace import output_folder

EXPORTED_COLUMNS = (
    "update_id",
    "id",
    "name",
    "description",
    "amenities",
    "price",
    "latitude",
    "longitude",
)


def load_listing_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ``listings_*`` files into ``clean_listings``, using each file's own header."""
    output_dir = output_folder(spark, output_dir)
    raw_df = deliveries.read_delivery(
        spark, input_dir, deliveries.LISTING_FILES, output_dir
    )
    return write_table(cast_listings(raw_df), table_path(output_dir, "clean_listings"))


def load_calendar_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ``calendar_*`` files into ``calendar``, partitioned to allow pruning by date."""
    return _load(spark, input_dir, deliveries.CALENDAR_FILES, output_dir)


def load_review_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ``reviews_*`` files into ``reviews``."""
    return _load(spark, input_dir, deliveries.REVIEW_FILES, output_dir)


def load_label_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ``labels_*`` files into ``neighbourhood_labels``."""
    return _load(spark, input_dir, deliveries.LABEL_FILES, output_dir)


def load_boundary_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Load GeoJSON into ``boundaries`` and return each feature's names, size and bounding box."""
    output_dir = output_folder(spark, output_dir)
    features = read_boundaries(spark, input_dir, output_dir, pattern)
    polygons = F.col("coordinates")
    rings = F.flatten(F.array_compact(polygons))
    vertices = F.flatten(F.array_compact(rings))
    arrays = {"n_polygons": polygons, "n_rings": rings, "n_vertices": vertices}
    bbox = zip(("min_lon", "min_lat", "max_lon", "max_lat"), bounds(vertices))
    return write_table(features, table_path(output_dir, "boundaries")).select(
        "file_name",
        "feature_no",
        "feature_idx",
        "neighbourhood",
        "neighbourhood_group",
        *(
            F.coalesce(F.array_size(col), F.lit(0)).alias(name)
            for name, col in arrays.items()
        ),
        *(bound.alias(name) for name, bound in bbox),
    )


def import_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a full delivery into a data directory for downstream jobs and summarize each listing.

    Files that match none of the four TSV layouts are read as GeoJSON. Listings are deduplicated by
    id, keeping the first row by file name and line. Reviews that share an id are kept only if they
    are identical to the first. The other rows are quarantined. Returns each listing with its
    neighbourhood and its counts of quarantined duplicates, calendar rows, reviews and labels.
    """
    output_dir = output_folder(spark, output_dir)
    load = partial(_load, spark, input_dir, output_dir=output_dir)
    prefixes = tuple(layout.prefix for layout in LAYOUTS)
    listings, calendar, reviews, labels, features = run_concurrently(
        spark,
        partial(load, deliveries.LISTING_FILES, screen=deliveries.reject_duplicate_ids),
        partial(load, deliveries.CALENDAR_FILES),
        partial(
            load, deliveries.REVIEW_FILES, screen=deliveries.reject_conflicting_rows
        ),
        partial(load, deliveries.LABEL_FILES),
        partial(read_boundaries, spark, input_dir, output_dir, other_prefixes=prefixes),
    )
    boundaries = write_table(features, table_path(output_dir, "boundaries"))
    child_tables = {
        "n_calendar": calendar.selectExpr("listing_id AS id"),
        "n_reviews": reviews.selectExpr("listing_id AS id"),
        "n_labels": labels,
    }
    summary = cast_listings(listings)
    for name, df in child_tables.items():
        summary = summary.join(
            df.groupBy("id").agg(F.count("*").alias(name)), "id", "left"
        )
    return (
        summary.join(assign_neighbourhoods(listings, boundaries, keep=()), "id")
        .fillna(0, list(child_tables))
        .select(*listings.columns, *child_tables, "neighbourhood")
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, malformed and loadable lines of each file in ``export_lines``."""
    lines = read_table(spark, data_dir, "export_lines").withColumnRenamed(
        "line_no", "position"
    )
    return _count_line_statuses(classify_lines(lines, layout) for layout in LAYOUTS)


def delivery_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the lines of each delivered file by status, without loading them into tables."""
    return _count_line_statuses(
        classify_folder(spark, input_dir, layout) for layout in LAYOUTS
    )


def tsv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listing updates as TSV files and read them back."""
    output_dir = output_folder(spark, output_dir)
    updates = read_table(spark, data_dir, "listing_updates").select(*EXPORTED_COLUMNS)
    write_tsv(updates, output_dir, "listing_updates")
    return read_tsv(spark, child(output_dir, "listing_updates"), dict(updates.dtypes))


def _load(
    spark: SparkSession,
    input_dir: str,
    layout: FileLayout,
    output_dir: str | None,
    screen: RowValidator | None = None,
) -> DataFrame:
    output_dir = output_folder(spark, output_dir)
    df = deliveries.read_delivery(spark, input_dir, layout, output_dir, screen)
    return write_table(df, table_path(output_dir, layout.table), layout.partition_by)


def _count_line_statuses(classified_dfs: Iterable[DataFrame]) -> DataFrame:
    status_dfs = (df.select("file_name", "status") for df in classified_dfs)
    statuses = reduce(DataFrame.union, status_dfs)
    return statuses.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("status") == name).alias(f"n_{name}")
            for name in deliveries.STATUSES
        ),
    )
