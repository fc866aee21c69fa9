"""Broadcast join decisions based on measured table sizes.

Spark's own estimates come from compressed file sizes and ignore the rows that ``explode`` adds, so
they can be far too low for derived tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lodgelens.filesystem import input_bytes

BROADCAST_LIMIT_BYTES = 48 * 2**20
MEASURE_UP_TO_BYTES = 64 * 2**30
"""Above this input size, a table is assumed too large to broadcast, which avoids an extra scan."""


def fits_broadcast(table: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether the table can be broadcast, measuring it unless ``size_bytes`` is given."""
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if size_bytes is None:
        if input_bytes(table) > MEASURE_UP_TO_BYTES:
            return False
        size_bytes = table.agg(_total_bytes(table)).first()[0]
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join based on measured size. Assumes there are no hot keys."""
    return F.broadcast(table) if fits_broadcast(table) else table.hint("merge")


def bytes_by_part(table: DataFrame, group_key: Column) -> dict[int, int]:
    """Return the size in bytes of each group, for a low-cardinality integer ``group_key``."""
    return dict(table.groupBy(group_key).agg(_total_bytes(table)).collect())


def split_at_broadcast_limit(
    table: DataFrame, sizes: Mapping[int, int]
) -> tuple[list[int], list[int]]:
    """Split the keys of ``sizes`` into the longest prefix that fits one broadcast, and the rest."""
    n_broadcast = sum(
        fits_broadcast(table, total) for total in accumulate(sizes.values())
    )
    return list(sizes)[:n_broadcast], list(sizes)[n_broadcast:]


def _total_bytes(table: DataFrame) -> Column:
    """Build an aggregate expression for the table's size in Spark's in-memory row format."""
    fixed_size, variable_sizes = _row_bytes(table.schema, F.col)
    return F.zeroifnull(F.sum(sum(variable_sizes, F.lit(fixed_size).cast("bigint"))))


def _row_bytes(
    schema: StructType, get_field: Callable[[str], Column]
) -> tuple[int, list[Column]]:
    """Return a row's fixed size and the size expressions for its variable-length fields."""
    variable_sizes = [
        F.zeroifnull(_value_bytes(get_field(field.name), field.dataType))
        for field in schema
        if _is_variable_length(field.dataType)
    ]
    return 8 + 8 * len(schema), variable_sizes


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        fixed_size, variable_sizes = _row_bytes(kind, value.getField)
        return sum(variable_sizes, F.lit(fixed_size))
    if isinstance(kind, ArrayType):
        base_size = F.array_size(value).cast("bigint") * 8 + 16
        if not _is_variable_length(kind.elementType):
            return base_size
        return F.aggregate(
            F.array_compact(value),
            base_size,
            lambda total, item: total + _value_bytes(item, kind.elementType),
        )
    return F.octet_length(value)


def _is_variable_length(kind: DataType) -> bool:
    return isinstance(kind, (StringType, BinaryType, ArrayType, StructType))
