"""Geospatial jobs on listing coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.filesystem import child
from lodgelens.functions.sphere import is_located
from lodgelens.operators.nearest import nearest_neighbours
from lodgelens.operators.proximity import density_clusters
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.plans.maps import misplaced, prices
from lodgelens.plans.maps.shading import choropleth_boundaries
from lodgelens.sources.geojson import write_features
from lodgelens.sources.tables import read_table, table_path, write_table
from lodgelens.sources.tsv import export
from lodgelens.workspace import output_folder


def price_map_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = prices.DEFAULT_MAP_CITY,
) -> DataFrame:
    """Return one city's listing coordinates and prices, and export them as ``price_map``."""
    points = prices.price_map_points(read_listings(spark, data_dir), city)
    return export(points, output_dir, "price_map")


def neighbourhood_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each boundary's area, listing density and mean price, and export them as GeoJSON."""
    output_dir = output_folder(spark, output_dir)
    name = "neighbourhood_map"
    listings = read_listings(spark, data_dir)
    boundaries = read_table(spark, data_dir, "boundaries")
    features = write_table(
        choropleth_boundaries(listings, boundaries), table_path(output_dir, name)
    )
    write_features(features, child(output_dir, name))
    return features.drop("coordinates")


def misplaced_listings(
    spark: SparkSession, data_dir: str, max_km: float = 50.0
) -> DataFrame:
    """Find listings far from their city's centre, flagging likely swapped coordinates."""
    return misplaced.misplaced_listings(read_listings(spark, data_dir), max_km)


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices per grid cell at three zoom levels, for maps too large to plot by point."""
    return prices.price_map_grid(read_listings(spark, data_dir))


def local_price_benchmark(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Compare each listing's price with the median of nearby listings of the same room type."""
    return prices.local_price_benchmark(read_listings(spark, data_dir), radius_km)


def nearest_listings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each listing's ``k`` nearest neighbours, with no distance limit."""
    return nearest_neighbours(read_listings(spark, data_dir).filter(is_located()), k)


def listing_hotspots(
    spark: SparkSession, data_dir: str, radius_km: float = 0.25, min_neighbours: int = 4
) -> DataFrame:
    """Find listing hotspots by density-based clustering, ignoring neighbourhood boundaries."""
    located = read_listings(spark, data_dir).filter(is_located())
    clusters = density_clusters(located, radius_km, min_neighbours)
    return clusters.withColumnRenamed("cluster_id", "hotspot_id")
