"""Read and write Parquet tables. Table ``name`` is the file or folder ``name.parquet``."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lodgelens.filesystem import child, escape_glob, exists, is_file, make_folder
from lodgelens.schemas import TABLES, to_ddl

BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def create_single_row(
    spark: SparkSession, name: str, values: Sequence[object]
) -> DataFrame:
    """Create one row, such as a request, with a table's schema. Failed casts become null."""
    field_values = zip(TABLES[name].items(), values, strict=True)
    return spark.range(0, 1, 1, 1).select(
        *(
            F.lit(value).try_cast(dtype).alias(column)
            for (column, dtype), value in field_values
        )
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of existing and newly arriving files."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file stream source accepts a folder or a glob, but not a single file path.
        path = child(escape_glob(data_dir), f"{{{name}.parquet}}")
    # By default Spark skips files a week older than the newest, which could drop late arrivals.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=BYTES_PER_BATCH
    )
    return reader.schema(to_ddl(TABLES[name])).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and read it back."""
    if partition_by:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    writer = safe_overwrite_writer(df, path).option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` exists and isn't this library's output.

    Ownership is tracked by a marker in a hidden sibling folder, created before the first write.
    """
    spark = df.sparkSession
    folder, name = posixpath.split(str(path).rstrip("/"))
    marker_path = posixpath.join(folder, ".lodgelens", name)
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and isn't the output of an earlier run."
            )
        make_folder(spark, marker_path)
    return df.write.mode("overwrite")
