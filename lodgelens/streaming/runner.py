"""Run streaming queries that write to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lodgelens.filesystem import child
from lodgelens.workspace import materialize, scratch_scope

# Duplicates can arrive arbitrarily late, so state never expires and must be stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[int, DataFrame], None],
    poll_seconds: int | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's ID and data, checkpointing under ``folder``.

    Returns once all available files are processed, unless ``poll_seconds`` is set to poll for
    more. After a failure, Spark replays the last batch with the same ID, which is safe because
    stored table commits are idempotent.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be evaluated exactly once, however ``process_batch`` uses it.
        with scratch_scope(spark):
            process_batch(batch_id, materialize(batch_df, read_with=spark))

    writer = stream.writeStream.foreachBatch(handle_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with _state_defaults(spark):
        query = writer.option("checkpointLocation", child(folder, "checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs, so that a query copies them at startup."""
    missing_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
