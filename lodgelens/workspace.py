"""Manage intermediate tables and default output folders on shared cluster storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lodgelens.filesystem import TemporaryFolder, child

_application_scratch: dict[str, TemporaryFolder] = {}
_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgelens-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage for data that need not outlive the application."""
    scratch = _scoped_scratch.get()
    if scratch is None:
        shared_dir = shared_folder(spark)
        if shared_dir not in _application_scratch:
            _application_scratch[shared_dir] = TemporaryFolder(spark, shared_dir)
        scratch = _application_scratch[shared_dir]
    return child(scratch.path, uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the block on exit. Required for long-running jobs."""
    scratch = TemporaryFolder(spark, shared_folder(spark))
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.remove()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path in the shared folder."""
    return output_dir or child(
        shared_folder(spark), f"lodgelens-output-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Evaluate ``df`` once by writing it to Parquet on shared storage, and read it back.

    The result survives executor loss, truncates the lineage, and gives Spark accurate size stats.
    """
    spark = read_with or df.sparkSession
    return _write_and_read(df, spark, scratch_path(spark))


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``df`` partitioned by ``partition_col`` to enable partition pruning."""
    return _write_and_read(
        df, df.sparkSession, scratch_path(df.sparkSession), partition_col
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read(build_df(), spark, path)


def _write_and_read(
    df: DataFrame, spark: SparkSession, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
