"""Ingestion of delivered TSV files, in which any line may be malformed.

Files are read as plain text and split here, because Spark's CSV reader pads or truncates lines
with the wrong number of fields and can't read files with different headers.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens import filesystem
from lodgelens.filesystem import child, decoded, escape_glob, has_match
from lodgelens.functions.parsing import parse
from lodgelens.operators.columns import with_column_once
from lodgelens.operators.joins import lookup_join
from lodgelens.schemas import CALENDAR, LABELS, LISTINGS, REVIEWS, Columns
from lodgelens.sources.tables import write_table
from lodgelens.sources.tsv import rejected_path
from lodgelens.workspace import materialize, materialize_partitioned

RowValidator = Callable[[DataFrame], DataFrame]
"""Adds a rejection ``reason`` column to a delivery's parsed rows. It is null for valid rows."""

_HEADER_READERS = 16
SKIPPED_STATUSES = ("blank", "header")
REJECTED_STATUSES = ("short", "long", "bad_key")
STATUSES = (*SKIPPED_STATUSES, *REJECTED_STATUSES, "good")


@dataclass(frozen=True)
class FileLayout:
    """Naming convention, schema and target table for one type of delivered file."""

    prefix: str
    """File name prefix."""
    table: str
    columns: Columns
    keys: tuple[str, ...]
    """Key columns. A line is rejected if any of them is missing or fails to parse."""
    self_describing: bool = False
    """Whether each file's header row defines its fields. If not, they follow ``columns``."""
    partition_by: tuple[str, ...] = ()


LISTING_FILES = FileLayout(
    "listings_", "listings", LISTINGS, ("id",), self_describing=True
)
CALENDAR_FILES = FileLayout(
    "calendar_", "calendar", CALENDAR, ("listing_id", "date"), partition_by=("date",)
)
REVIEW_FILES = FileLayout("reviews_", "reviews", REVIEWS, ("listing_id", "id"))
LABEL_FILES = FileLayout("labels_", "neighbourhood_labels", LABELS, ("id",))
LAYOUTS = (LISTING_FILES, CALENDAR_FILES, REVIEW_FILES, LABEL_FILES)
MEMBERSHIP_FILES = FileLayout(
    "labels_", "membership", {"id": "bigint", "neighbourhood": "string"}, ("id",)
)
"""Label files without a city column."""


def read_lines(spark: SparkSession, folder: str, layout: FileLayout) -> DataFrame:
    """Read each ``line`` of the files matching the layout, with ``file_name`` and ``position``.

    A large file may be delivered as a folder of the same name, with part files ordered by name.
    Sorting by ``position`` restores the line order within a file.
    """
    pattern = f"{layout.prefix}*"
    if has_match(spark, folder, pattern):
        lines = spark.read.text(child(escape_glob(folder), pattern))
    else:
        # An unmatched path glob raises an error, whereas pathGlobFilter just returns no rows.
        lines = spark.read.text(escape_glob(folder), pathGlobFilter=pattern)
    base_name = F.col("_metadata.file_name")
    parent_name = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    file_name = F.when(base_name.startswith(layout.prefix), base_name).otherwise(
        parent_name
    )
    block_start = F.col("_metadata.file_block_start")
    position = F.struct(
        base_name, block_start, F.monotonically_increasing_id().alias("row")
    )
    return lines.select(
        decoded(file_name).alias("file_name"),
        position.alias("position"),
        F.col("value").alias("line"),
    )


def classify_folder(spark: SparkSession, folder: str, layout: FileLayout) -> DataFrame:
    """Run ``classify_lines`` on the folder's files matching the layout, in a single scan."""
    headers = _read_headers(spark, folder, layout) if layout.self_describing else None
    return classify_lines(read_lines(spark, folder, layout), layout, headers)


def classify_lines(
    lines: DataFrame, layout: FileLayout, headers: DataFrame | None = None
) -> DataFrame:
    """Parse each line into typed columns and tag it with the first matching status in ``STATUSES``.

    ``headers`` maps each ``file_name`` to its first line. If omitted, finding them takes another scan.
    """
    df = _with_headers(
        lines.filter(F.col("file_name").startswith(layout.prefix)), layout, headers
    )
    df = with_column_once(df, "_fields", F.split("line", "\t"))
    parsed_columns = {
        name: parse(F.expr(f"get(_fields, _slots[{index}])"), data_type)
        for index, (name, data_type) in enumerate(layout.columns.items())
    }
    status = (
        F.when(F.col("line") == "", "blank")
        .when(F.col("line") == F.col("_header"), "header")
        .when(F.size("_fields") < F.col("_width"), "short")
        .when(F.size("_fields") > F.col("_width"), "long")
    )
    for key in layout.keys:
        status = status.when(parsed_columns[key].isNull(), "bad_key")
    return df.select(
        "file_name",
        "position",
        "line",
        status.otherwise("good").alias("status"),
        *(column.alias(name) for name, column in parsed_columns.items()),
    )


def read_delivery(
    spark: SparkSession,
    folder: str,
    layout: FileLayout,
    output_dir: str,
    screen: RowValidator | None = None,
) -> DataFrame:
    """Read the files matching the layout and return the valid, typed rows with their ``file_name``.

    Rejected lines are quarantined in the output folder with their file name and reason. Rows that
    fail the ``screen`` validator are also quarantined, serialized as JSON. The files are read once.
    """
    is_rejected = F.col("status").isin(*REJECTED_STATUSES)
    classified = classify_folder(spark, folder, layout)
    staged = materialize_partitioned(
        classified.withColumn("line", F.when(is_rejected, F.col("line"))), "status"
    )
    rejected = staged.filter(is_rejected).select(
        "file_name", F.col("status").alias("reason"), "line"
    )
    valid = staged.filter(F.col("status") == "good").drop("status", "line")
    if screen is not None:
        validated = screen(valid)
        row_json = F.to_json(F.struct(*layout.columns))
        invalid = validated.filter("reason IS NOT NULL").select(
            "file_name", "reason", row_json
        )
        rejected = rejected.union(invalid)
        valid = validated.filter("reason IS NULL").drop("reason")
    write_table(rejected, rejected_path(output_dir, layout.table))
    return valid.drop("position")


def reject_duplicate_ids(rows: DataFrame) -> DataFrame:
    """Flag all but the first row per ``id``, by file and line, and count them in ``n_repeats``."""
    flagged = _reject_if_differs_from_first(
        rows.withColumn("_own", F.struct("file_name", "position")), "repeated_id"
    )
    return flagged.withColumn("n_repeats", F.zeroifnull(F.col("count") - 1)).drop(
        "count"
    )


def reject_conflicting_rows(rows: DataFrame) -> DataFrame:
    """Flag rows that differ from the first row with the same ``id``. Exact duplicates pass."""
    row_hash = F.md5(F.to_json(F.struct(*rows.drop("file_name", "position").columns)))
    return _reject_if_differs_from_first(
        rows.withColumn("_own", row_hash), "conflicting_id"
    ).drop("count")


def _reject_if_differs_from_first(rows: DataFrame, reason: str) -> DataFrame:
    """Set ``reason`` on rows whose ``_own`` value differs from the first row with the same id."""
    first_value = F.min_by("_own", F.struct("file_name", "position")).alias("_first")
    duplicate_ids = (
        rows.groupBy("id")
        .agg(first_value, F.count("*").alias("count"))
        .filter("count > 1")
    )
    duplicate_ids = materialize(duplicate_ids)
    return (
        lookup_join(rows, duplicate_ids, ["id"], "left", key_counts=duplicate_ids)
        .withColumn("reason", F.when(F.col("_first") != F.col("_own"), reason))
        .drop("_own", "_first")
    )


def _read_headers(spark: SparkSession, folder: str, layout: FileLayout) -> DataFrame:
    """Return each file's name and first line. Costs one small read per file, like a Parquet footer."""

    def list_readable_files(pattern: str) -> list[str]:
        sizes = filesystem.file_sizes(spark, folder, layout.prefix + pattern)
        return sorted(
            path for path in sizes if sizes[path] and not filesystem.is_hidden(path)
        )

    header_paths = {path: path for path in list_readable_files("*")}
    for part_path in list_readable_files("*/*"):
        header_paths.setdefault(posixpath.dirname(part_path), part_path)
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        first_lines = pool.map(
            partial(filesystem.read_first_line, spark), header_paths.values()
        )
        headers_json = json.dumps(
            dict(zip(map(posixpath.basename, header_paths), first_lines))
        )
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.from_json(F.lit(headers_json), "map<string, string>"))
    )


def _with_headers(
    lines: DataFrame, layout: FileLayout, headers: DataFrame | None
) -> DataFrame:
    """Add the file's ``_header``, field count ``_width`` and column indexes ``_slots`` (-1 if absent)."""
    if not layout.self_describing:
        n_fields = len(layout.columns)
        return lines.withColumns(
            {
                "_header": F.lit("\t".join(layout.columns)),
                "_width": F.lit(n_fields),
                "_slots": F.lit(list(range(n_fields))),
            }
        )
    field_names = F.split("_header", "\t")
    field_indexes = F.transform(
        F.lit(list(layout.columns)),
        lambda name: F.array_position(field_names, name).cast("int") - 1,
    )
    if headers is None:
        headers = materialize(
            lines.groupBy("file_name").agg(F.expr("min_by(line, position) line"))
        )
    header_lookup = headers.toDF("file_name", "_header")
    header_lookup = header_lookup.withColumns(
        {"_width": F.size(field_names), "_slots": field_indexes}
    )
    return lookup_join(lines, header_lookup, ["file_name"])
