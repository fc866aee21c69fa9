"""Skew-resistant ranks and running totals that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join, null_safe_join
from lodgelens.workspace import materialize

Order = Sequence[Column | str]

SLICE_COLUMN = "_slice"
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
    F.bit_or: lambda left, right: F.coalesce(left.bitwiseOR(right), left, right),
}


def top_k(rows: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Keep the first ``k`` rows of every group, numbered from 1 in a ``rank`` column.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle, but only
    for small ``k``. Above that threshold, groups are ranked in range-partitioned slices.
    """
    if k <= _window_group_limit_threshold(rows):
        window = Window.partitionBy(*by).orderBy(*order)
        return rows.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
    ranked = running_total(rows, by, order, "rank").filter(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def medians(rows: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``count`` and exact ``median``. Keys and values must be non-null."""
    histogram = materialize(
        rows.groupBy(*by, value_col).agg(F.count("*").alias("_weight"))
    )
    group_sizes = materialize(
        histogram.groupBy(*by).agg(F.sum("_weight").alias("count"))
    )
    cumulative = running_total(histogram, by, [value_col], "_passed", weight="_weight")
    return (
        lookup_join(cumulative, group_sizes, by, key_counts=group_sizes)
        .filter("count BETWEEN 2 * (_passed - _weight) AND 2 * _passed")
        .groupBy(*by, "count")
        .agg(F.avg(value_col).alias("median"))
    )


def running_total(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add each group's cumulative sum of ``weight``, including the current row, as ``output_col``.

    Without a weight this numbers the rows from 1. If ``by`` is empty, the table is one group.
    """
    if not by:
        single_group = rows.withColumn("_group", F.lit(0))
        return running_total(single_group, ["_group"], order, output_col, weight).drop(
            "_group"
        )
    increment = F.col(weight) if weight else F.lit(1)
    summed = aggregate_preceding(
        range_slice(rows, by, order), by, order, F.sum, increment, output_col
    )
    return summed.withColumn(output_col, F.zeroifnull(output_col) + increment).drop(
        SLICE_COLUMN
    )


def range_slice(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Range-partition the table into evenly sized slices, numbered in ``SLICE_COLUMN``.

    The boundaries are sampled, so the result is materialized to keep them the same on every read.
    """
    partitioned = rows.repartitionByRange(*by, *order)
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def aggregate_preceding(
    sliced: DataFrame,
    by: Sequence[str],
    order: Order,
    agg_func: Callable[[Column], Column],
    value: Column,
    output_col: str,
    backwards: bool = False,
) -> DataFrame:
    """Add the ``F.sum``, ``min``, ``max`` or ``bit_or`` of the group's preceding values, or null.

    This acts as a window function whose partitions never exceed one slice: each slice is aggregated
    separately, then merged with the group's aggregate over the preceding slices. Set ``backwards``
    if ``order`` is the reverse of the order used to create the slices.
    """
    preceding = (Window.unboundedPreceding, -1)
    across_slices = Window.partitionBy(*by).orderBy(
        F.desc(SLICE_COLUMN) if backwards else SLICE_COLUMN
    )
    within_slice = Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order)
    prefix_aggs = (
        sliced.groupBy(*by, SLICE_COLUMN)
        .agg(agg_func(value).alias("_carried"))
        .withColumn(
            "_carried",
            agg_func(F.col("_carried")).over(across_slices.rowsBetween(*preceding)),
        )
        .filter(F.col("_carried").isNotNull())
    )
    # At most one group continues into each slice, so the broadcast has at most one row per slice.
    return (
        null_safe_join(sliced, F.broadcast(prefix_aggs), [*by, SLICE_COLUMN], "left")
        .withColumn(
            output_col, agg_func(value).over(within_slice.rowsBetween(*preceding))
        )
        .withColumn(
            output_col, _MERGE_FUNCTIONS[agg_func](F.col(output_col), F.col("_carried"))
        )
        .drop("_carried")
    )


def _window_group_limit_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
