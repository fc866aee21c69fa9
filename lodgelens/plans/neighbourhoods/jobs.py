"""Jobs that assign listings to neighbourhoods and evaluate the assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.sphere import POSITION
from lodgelens.operators import polygons
from lodgelens.operators.joins import repartition_if_small
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.plans.neighbourhoods import assignment, labels, supply
from lodgelens.plans.neighbourhoods.assignment import read_assignments
from lodgelens.sources.geojson import parse_features, polygon_features
from lodgelens.sources.tables import read_table
from lodgelens.sources.tsv import export
from lodgelens.workspace import materialize


def assign_neighbourhoods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rings: polygons.Rings = "first",
) -> DataFrame:
    """Assign each listing to the first boundary that contains it, and export ``assignments``."""
    return export(
        read_assignments(spark, data_dir, rings=rings), output_dir, "assignments"
    )


def point_in_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to all boundaries that contain it, honouring holes and multipolygons."""
    points = read_listings(spark, data_dir).select("id", *POSITION)
    shapes = assignment.named_shapes(read_table(spark, data_dir, "boundaries"))
    return polygons.point_in_polygon_join(points, shapes).drop(*POSITION)


def nearest_neighbourhood(
    spark: SparkSession, data_dir: str, max_km: float = 5.0
) -> DataFrame:
    """Find the nearest neighbourhood for each listing that falls outside every boundary."""
    boundaries = read_table(spark, data_dir, "boundaries")
    return assignment.nearest_neighbourhood(
        read_listings(spark, data_dir), boundaries, max_km
    )


def boundary_revision_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose neighbourhood changes under the revised GeoJSON boundaries."""
    files = repartition_if_small(
        read_table(spark, data_dir, "boundary_files"), "file_name"
    )
    features = polygon_features(parse_features(files))
    # Only feature order matters here, so a sortable struct can replace a numeric index.
    revised = materialize(features).withColumn(
        "feature_idx", F.struct("file_name", "feature_no")
    )
    boundaries = read_table(spark, data_dir, "boundaries")
    return assignment.reassigned_listings(
        read_listings(spark, data_dir), boundaries, revised
    )


def boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings per boundary affected by overlaps, holes and additional polygons."""
    boundaries = read_table(spark, data_dir, "boundaries")
    return assignment.boundary_coverage(read_listings(spark, data_dir), boundaries)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between assigned neighbourhoods and ground-truth labels per city."""
    return labels.label_agreement(*_assignments_and_labels(spark, data_dir))


def missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ground-truth labels that are never assigned in their city."""
    return labels.missing_labels(*_assignments_and_labels(spark, data_dir))


def shared_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's neighbourhoods found in both the assignments and ground-truth labels."""
    return labels.shared_labels(*_assignments_and_labels(spark, data_dir))


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of ground-truth labels against assigned neighbourhoods."""
    return labels.label_confusion(*_assignments_and_labels(spark, data_dir))


def neighbourhood_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply, prices, bookings and estimated income per neighbourhood."""
    return supply.neighbourhood_market(
        read_assignments(spark, data_dir, keep=supply.MARKET_COLUMNS),
        read_table(spark, data_dir, "calendar"),
        read_table(spark, data_dir, "reviews"),
    )


def _assignments_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_assignments(spark, data_dir), read_table(
        spark, data_dir, "neighbourhood_labels"
    )
