"""Read and write TSV files without quoting or escaping. Missing values are empty fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.filesystem import child
from lodgelens.functions.parsing import parse
from lodgelens.schemas import Columns, to_ddl
from lodgelens.sources.tables import safe_overwrite_writer, table_path, write_table
from lodgelens.workspace import output_folder

# Spark's CSV format always has quote, escape and comment characters. Setting them to a character
# that is not allowed in any field effectively disables them.
_TSV_OPTIONS = {
    "sep": "\t",
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def rejected_path(output_dir: str, name: str) -> str:
    """Return the path of the table holding the rows or lines rejected from ``name``."""
    return table_path(child(output_dir, "rejected"), name)


def is_tsv_compatible(df: DataFrame) -> bool:
    """Return whether all columns can be written as TSV, i.e. none is nested or binary."""
    return not any("<" in dtype or dtype == "binary" for _, dtype in df.dtypes)


def write_tsv(
    df: DataFrame,
    output_dir: str,
    name: str,
    order_by: Sequence[str] = (),
    across_files: bool = True,
) -> DataFrame:
    """Write TSV files with a header to ``output_dir/name``, overwriting previous output.

    Fields can't contain tabs or line breaks. Rows that do are written to the Parquet table at
    ``rejected_path`` instead, which is returned. Evaluates ``df`` twice.
    """
    string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
    has_delimiter = F.concat_ws("", *string_cols).rlike("[\t\n\r]")
    valid_df = df.filter(~has_delimiter)
    if order_by:
        valid_df = (
            valid_df.orderBy if across_files else valid_df.sortWithinPartitions
        )(*order_by)
    path = child(output_dir, name)
    writer = safe_overwrite_writer(valid_df, path).options(header=True, **_TSV_OPTIONS)
    _, rejected_df = run_concurrently(
        df.sparkSession,
        lambda: writer.csv(path),
        lambda: write_table(df.filter(has_delimiter), rejected_path(output_dir, name)),
    )
    return rejected_df


def read_tsv(
    spark: SparkSession, path: str, columns: Columns, header: bool = True
) -> DataFrame:
    """Read well-formed TSV files, resolving columns by their shared header or else by position.

    An empty field is ``''`` in a string column and null otherwise. For files that may be malformed
    or have different headers, use ``lodgelens.sources.deliveries``.
    """
    reader = spark.read.options(header=header, enforceSchema=False, **_TSV_OPTIONS)
    if not header:
        reader = reader.schema(to_ddl(dict.fromkeys(columns, "string")))
    fields = {name: F.coalesce(name, F.lit("")) for name in columns}
    return reader.csv(path).select(
        *(parse(fields[name], dtype).alias(name) for name, dtype in columns.items())
    )


def export(
    df: DataFrame, output_dir: str | None, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write a result as both Parquet and TSV, and return the Parquet table.

    With ``order_by``, the TSV output is globally sorted, within and across files.
    """
    folder = output_folder(df.sparkSession, output_dir)
    parquet_df = write_table(df, table_path(folder, name))
    write_tsv(parquet_df, folder, name, order_by)
    return parquet_df


def export_ranked(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    group_col: str,
    grouped: bool = False,
) -> DataFrame:
    """Export a ranking, with the rows for each ``group_col`` value in one file, sorted by ``rank``.

    If each group was ranked in a single task, set ``grouped`` to avoid a shuffle. A group may then
    continue in a second file if a task's output was too large to read back as one partition.
    """
    folder = output_folder(df.sparkSession, output_dir)
    parquet_df = write_table(df, table_path(folder, name))
    partitioned_df = parquet_df if grouped else parquet_df.repartition(group_col)
    write_tsv(partitioned_df, folder, name, [group_col, "rank"], across_files=False)
    return parquet_df
