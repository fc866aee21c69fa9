"""Helpers for selecting and casting columns in bulk."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse
from lodgelens.schemas import Columns


def keep_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Select the given columns in the DataFrame's column order, ignoring any that are missing."""
    return df.select(*(name for name in df.columns if name in columns))


def cast_columns(
    df: DataFrame,
    types: Columns,
    prepare: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Cast columns to the given types. Invalid values become null.

    String columns are preprocessed with their ``prepare`` function, if any, before parsing. Columns
    that are missing or already have the target type are skipped.
    """
    prepare = prepare or {}
    casts = {}
    for name, current_type in df.dtypes:
        if types.get(name, current_type) == current_type:
            continue
        value = F.col(name)
        if current_type != "string":
            casts[name] = value.try_cast(types[name])
        else:
            casts[name] = parse(
                prepare[name](value) if name in prepare else value, types[name]
            )
    return df.withColumns(casts) if casts else df


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters don't re-evaluate an expensive expression.

    Predicate pushdown inlines a projected expression wherever the filter references it. Spark
    doesn't do this for the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
