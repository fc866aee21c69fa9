"""Column profiling. Each function scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14
"""HyperLogLog sketches with 2**14 registers use up to 16 KB and have an average error under 1%."""
_TASKS_PER_MERGE = 1_000


def merge_group() -> Column:
    """Return a key that groups input partitions, so no single task has to merge every sketch."""
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("_merge_group")


def distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column.

    Multiple ``count_distinct`` aggregates would shuffle each value in a row as wide as all the
    columns. Unpivoting into one value column per data type keeps the shuffled rows narrow.
    """
    dtypes = {name: dtype for name, dtype in rows.dtypes if name in columns}
    value_cols = {
        dtype: f"_slot_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def build_stack_args(name: str) -> str:
        values = (
            f"`{name}`" if dtype == dtypes[name] else "NULL" for dtype in value_cols
        )
        return f"if(`{name}` IS NULL, NULL, {columns.index(name)}), {', '.join(values)}"

    unpivoted = rows.selectExpr(
        f"stack({len(columns)}, {', '.join(map(build_stack_args, columns))})"
    )
    values = unpivoted.toDF("_column", *value_cols.values()).distinct()
    flags = values.selectExpr(
        *(f"_column = {i} AS `{name}`" for i, name in enumerate(columns))
    )
    return _profile(flags, columns, {"n_distinct": F.count_if})


def approx_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate ``distinct_counts``, shuffling one small HyperLogLog sketch per task and column."""

    def build_sketch(name: str) -> Column:
        # Hash the values first, since sketches don't support doubles and skip empty strings.
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(value_hash, SKETCH_BITS).alias(name)

    def estimate_cardinality(sketches: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketches))

    partial_sketches = rows.groupBy(merge_group()).agg(*map(build_sketch, columns))
    return _profile(
        partial_sketches, columns, {"approx_distinct": estimate_cardinality}
    )


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum, maximum and mean of each column's non-null values."""
    numeric = rows.select(*(F.col(name).cast("double") for name in columns))
    return _profile(
        numeric, columns, {"min_value": F.min, "max_value": F.max, "avg_value": F.avg}
    )


def _profile(
    rows: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per column, with its ``column_name`` and the value of each metric."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                agg_func(F.col(name)).alias(metric)
                for metric, agg_func in metrics.items()
            ),
        )
        for name in columns
    ]
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
