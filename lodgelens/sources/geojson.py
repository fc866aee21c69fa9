"""Read and write neighbourhood polygons as GeoJSON feature collections."""

from __future__ import annotations

import json
import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.filesystem import change_suffix, decoded, file_sizes, is_hidden
from lodgelens.functions.rings import is_complete
from lodgelens.operators.columns import with_column_once
from lodgelens.operators.ranking import running_total
from lodgelens.schemas import BOUNDARIES
from lodgelens.sources.tables import safe_overwrite_writer, write_table
from lodgelens.sources.tsv import rejected_path
from lodgelens.workspace import materialize

FEATURES_PER_FILE = 1000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
"""Matches the marker and checksum files that Spark and Hadoop write alongside the data."""
_COLLECTIONS_SCHEMA = "documents array<struct<features: array<string>>>, damage string"
# The nesting depth of coordinates depends on the geometry type, so they are first read as a string.
_FEATURE_SCHEMA = """
    geometry struct<type: string, coordinates: string>,
    properties struct<neighbourhood: string, neighbourhood_group: string>"""


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each matching file in a folder as one row of ``file_name`` and ``content``."""
    files = spark.read.text(str(folder), wholetext=True, pathGlobFilter=pattern)
    file_name = decoded(F.col("_metadata.file_name"))
    return files.select(file_name.alias("file_name"), F.col("value").alias("content"))


def parse_features(files: DataFrame) -> DataFrame:
    """Return one row per feature, indexed by ``feature_no`` in its file, and one per malformed file.

    ``problem`` holds the rejection reason. It is null for polygon features, whose ``coordinates``
    are normalized to a 2D MultiPolygon.
    """
    # Spark stops parsing after the first JSON value. Appending a sentinel value forces it to
    # parse the entire content and detect any trailing data.
    wrapped_json = F.concat(F.lit('{"documents": ['), "content", F.lit(", {}]}"))
    parsed = with_column_once(
        files,
        "_file",
        F.from_json(wrapped_json, _COLLECTIONS_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    features = F.expr("""if(_file.damage IS NULL AND array_size(_file.documents) = 2,
                            _file.documents[0].features, NULL)""")
    exploded = parsed.select(
        "file_name",
        features.isNull().alias("_malformed"),
        F.posexplode_outer(features).alias("feature_no", "_text"),
    ).filter("_malformed OR feature_no IS NOT NULL")

    geometry_type = F.col("_feature.geometry.type")
    coordinates = F.col("_feature.geometry.coordinates")
    rejection_reason = (
        F.when(F.col("_malformed"), "malformed_file")
        .when(geometry_type.isin("Polygon", "MultiPolygon"), None)
        .otherwise("not_a_polygon")
    )
    multipolygon_json = F.when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    return with_column_once(
        exploded, "_feature", F.from_json("_text", _FEATURE_SCHEMA)
    ).select(
        "file_name",
        "feature_no",
        "_feature.properties.*",
        _parse_2d_coordinates(multipolygon_json).alias("coordinates"),
        rejection_reason.alias("problem"),
    )


def polygon_features(parsed: DataFrame) -> DataFrame:
    """Filter the output of ``parse_features`` to polygon features."""
    return parsed.filter(F.col("problem").isNull()).drop("problem")


def read_boundaries(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    pattern: str = "*",
    other_prefixes: tuple[str, ...] = (),
) -> DataFrame:
    """Read a folder's polygon features, indexed from 0 in order of file name and position.

    Files whose names start with one of ``other_prefixes`` are ignored as non-GeoJSON. Rejected
    files and skipped features are reported in the output folder, as are the empty and hidden files
    that Spark's reader silently skips. Hidden files can be loaded by renaming them.
    """
    files = read_files(spark, folder, pattern)
    for prefix in other_prefixes:
        files = files.filter(~F.col("file_name").startswith(prefix))
    parsed = materialize(parse_features(files))
    skipped_files = [
        {"file_name": name, "reason": "hidden_file" if size else "empty_file"}
        for path, size in file_sizes(spark, folder, pattern).items()
        if not _MARKER_FILE_PATTERN.fullmatch(name := posixpath.basename(path))
        if (is_hidden(name) or not size) and not name.startswith(other_prefixes)
    ]
    rejected = parsed.filter(F.col("problem").isNotNull())
    rejected = rejected.select(
        "file_name", "feature_no", F.col("problem").alias("reason")
    )
    skipped_array = F.from_json(
        F.lit(json.dumps(skipped_files)), f"array<{rejected.schema.simpleString()}>"
    )
    write_table(
        rejected.union(spark.range(0, 1, 1, 1).select(F.inline(skipped_array))),
        rejected_path(output_dir, "boundaries"),
    )
    numbered = running_total(
        polygon_features(parsed), [], ["file_name", "feature_no"], "_count"
    )
    return numbered.withColumn("feature_idx", F.col("_count") - 1).select(
        *BOUNDARIES, "file_name", "feature_no"
    )


def write_features(features: DataFrame, folder: str) -> None:
    """Write rows as FeatureCollection files of bounded size, overwriting any previous output.

    ``coordinates`` is the MultiPolygon, and all other columns are properties. Rings are closed on
    write. Incomplete rings are dropped, as are polygons with an incomplete exterior ring; a feature
    with no remaining polygons has a null geometry. ``features`` is evaluated twice.
    """

    def close_ring(ring: Column) -> Column:
        is_open = ring[0] != F.element_at(ring, -1)
        return F.when(is_open, F.concat(ring, F.slice(ring, 1, 1))).otherwise(ring)

    valid_polygons = F.filter(
        "coordinates", lambda polygon: is_complete(F.get(polygon, 0))
    )
    polygons = F.transform(
        valid_polygons,
        lambda rings: F.transform(F.filter(rings, is_complete), close_ring),
    )
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), "coordinates")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*features.drop("coordinates").columns).alias("properties"),
        F.when(F.array_size("coordinates") > 0, geometry).alias("geometry"),
    )
    n_files = features.count() // FEATURES_PER_FILE + 1
    bucketed = features.withColumn("coordinates", polygons).select(
        feature.alias("feature")
    )
    bucketed = bucketed.withColumn(
        "file", F.pmod(F.hash("feature.properties"), F.lit(n_files))
    )
    # Add a placeholder row per file, so an empty bucket still produces a valid FeatureCollection.
    placeholders = features.sparkSession.range(n_files).selectExpr("int(id) AS file")
    collection = F.struct(
        F.lit("FeatureCollection").alias("type"),
        F.sort_array(F.collect_list("feature")).alias("features"),
    )
    serialized = (
        bucketed.unionByName(placeholders, allowMissingColumns=True)
        .repartitionById(n_files, "file")
        .groupBy("file")
        .agg(F.to_json(collection, {"ignoreNullFields": "false"}).alias("text"))
    )
    safe_overwrite_writer(serialized.select("text"), folder).option(
        "maxRecordsPerFile", 1
    ).text(folder)
    change_suffix(features.sparkSession, folder, ".txt", ".geojson")


def _parse_2d_coordinates(multipolygon_json: Column) -> Column:
    """Parse MultiPolygon coordinates from JSON, keeping only each vertex's longitude and latitude."""

    def drop_elevation(ring: Column) -> Column:
        return F.transform(ring, lambda vertex: F.slice(vertex, 1, 2))

    polygons = F.from_json(multipolygon_json, "array<array<array<array<string>>>>")
    polygons_2d = F.transform(
        polygons, lambda polygon: F.transform(polygon, drop_elevation)
    )
    return polygons_2d.try_cast(BOUNDARIES["coordinates"])
