"""Materialise intermediate tables, with eager cleanup of shuffle files and scratch data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lodgelens.workspace import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory and delete the resulting shuffle files.

    Spark would otherwise keep every shuffled copy of a corpus until garbage collection. The stored
    table survives executor loss, so the shuffle files are never needed again.
    """
    return _write(rows, scratch_path(rows.sparkSession))


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialise its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = scratch_path(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return _write(operator(rows, *args, **kwargs), path)

    return wrapper


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each action's shuffle files when the action ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write(rows: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
