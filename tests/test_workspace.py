"""Tests for the storage location and cleanup of intermediate tables."""

from types import SimpleNamespace

import pytest

from lodgelens.streaming.bookings import stream_guest_spend
from lodgelens.workspace import materialize, scratch_scope, shared_folder


def make_stub_session(master, checkpoint_dir):
    """Return a SparkSession stub with only the attributes that ``shared_folder`` reads."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
    assert scratch_files and all(
        shared_folder(spark).removeprefix("file:") in path for path in scratch_files
    )
    assert outer_df.count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(scratch_files[0])


def test_stream_preserves_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    stream_guest_spend(spark, awkward_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
