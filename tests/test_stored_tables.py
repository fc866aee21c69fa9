"""Tests for stored tables and for restart and failure recovery in the jobs and streams that update them."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from lodgelens.catalog import jobs
from lodgelens.plans.updates import stores
from lodgelens.sources import stored
from lodgelens.streaming.bookings import stream_guest_spend
from tests import awkward
from tests.comparing import DEFINITIONS, assert_matches_sql, assert_rows_equal

STREAM_JOB_SOURCES = {
    "stream_review_ingest": "reviews",
    "stream_monthly_bookings": "reviews",
    "stream_guest_spend": "reviews",
    "stream_alternatives": "stay_requests",
    "stream_availability": "calendar_updates",
    "stream_neighbourhood_supply": "listing_updates",
}
MERGE_JOB_SOURCES = {
    "merge_listing_updates": "listing_updates",
    "merge_calendar_updates": "calendar_updates",
    "refresh_assignments": "listing_updates",
    "refresh_document_frequency": "listing_updates",
}


class IncrementalDataset:
    """An edge-case dataset in which one table's rows are randomly ordered and delivered as two files."""

    def __init__(self, folder, name):
        tables = awkward.generate_tables()
        self.data_dir = folder
        self._name = name
        self._rows = tables.pop(name)
        random.Random(5).shuffle(self._rows)
        for table_name, rows in tables.items():
            awkward.write_table(folder / f"{table_name}.parquet", table_name, rows)

    def deliver(self, file_index):
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        temp_path = self.data_dir / f"{self._name}.parquet" / ".incoming"
        awkward.write_table(temp_path, self._name, self._rows[file_index::2])
        # Copied files may keep their original mtime, so backdate the second file to simulate that.
        os.utime(temp_path, (0, time.time() - file_index * 100 * 24 * 3600))
        temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))


def fail_after_next_commit(monkeypatch):
    """Make the next batch fail immediately after its first table commit."""
    original_commit = stored.AppendTable.commit

    def commit_and_fail(table, batch_id, rows):
        original_commit(table, batch_id, rows)
        raise RuntimeError("failure made up for the test")

    monkeypatch.setattr(stored.AppendTable, "commit", commit_and_fail)


@pytest.mark.parametrize(
    ("name", "table"), {**STREAM_JOB_SOURCES, **MERGE_JOB_SOURCES}.items()
)
def test_resumes_after_a_stop_and_after_a_failure(
    spark, tmp_path, monkeypatch, name, table
):
    dataset = IncrementalDataset(tmp_path / "data", table)

    def run_job():
        return jobs()[name](spark, str(dataset.data_dir), str(tmp_path / "output"))

    dataset.deliver(0)
    run_job()
    dataset.deliver(1)
    with monkeypatch.context() as patch:
        fail_after_next_commit(patch)
        with pytest.raises((RuntimeError, StreamingQueryException), match="made up"):
            run_job()
    assert_matches_sql(run_job(), dataset.data_dir, DEFINITIONS[name])


def test_polling_stream_processes_new_files_across_a_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FAN_IN", 2)
    dataset = IncrementalDataset(tmp_path / "data", "reviews")
    dataset.deliver(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_guest_spend, spark, str(dataset.data_dir), poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            dataset.deliver(1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(
        future.result(), dataset.data_dir, DEFINITIONS["stream_guest_spend"]
    )


@pytest.fixture
def table(spark, tmp_path):
    return stored.KeyedTable(
        spark, str(tmp_path), {"key": "string", "value": "int"}, ["key"]
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key string, value int")


def test_snapshots_limit_files_read_and_preserve_history(table, rows, monkeypatch):
    monkeypatch.setattr(stored, "FAN_IN", 2)
    table.initialize(rows(("a", 0), (None, 0), ("kept", 0)))
    for batch_id, pair in enumerate([("a", 1), (None, 2), ("a", 3)]):
        table.commit(batch_id, rows(pair))
    assert_rows_equal(table.read(), [("a", 3), (None, 2), ("kept", 0)])
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "snapshot=2",
        "batch=2",
    }
    replaced_df, upserted_df = table.changes(1)
    assert (replaced_df.collect(), upserted_df.collect()) == ([(None, 0)], [(None, 2)])


def test_appended_batches_are_compacted_in_tiers(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "FAN_IN", 2)
    table = stored.AppendTable(spark, str(tmp_path), {"key": "string", "value": "int"})
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 6]:
        table.commit(batch_id, rows(("a", batch_id)))
    assert_rows_equal(table.read(), [("a", value) for value in range(7)])
    assert sorted(path.split("/")[-3] for path in table.read().inputFiles())[:3] == [
        "batch=3",
        "batch=5",
        "batch=6",
    ]


def test_small_upserts_do_not_rewrite_a_large_table(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FAN_IN", 2)
    table.initialize(spark.range(10_000).selectExpr("string(id) AS key", "0 AS value"))
    for batch_id, key in enumerate("7877"):
        table.commit(batch_id, rows((key, batch_id)))
    assert [path.name for path in tmp_path.glob("snapshot=*")] == ["snapshot=0"]
    lookup_keys_df = rows(("6", None), ("7", None), ("8", None))
    assert_rows_equal(table.rows_for(lookup_keys_df), [("6", 0), ("7", 3), ("8", 1)])
    assert_rows_equal(
        table.rows_for(lookup_keys_df, before=3), [("6", 0), ("7", 2), ("8", 1)]
    )


def test_uncommitted_batch_is_ignored_and_can_be_retried(table, rows, tmp_path):
    # Simulate a partial file left by a failed write.
    (tmp_path / "batch=0" / "attempt=lost").mkdir(parents=True)
    (tmp_path / "batch=0" / "attempt=lost" / "part-0.parquet").write_bytes(b"PAR1")
    assert table.read().isEmpty()
    table.commit(0, rows(("a", 1)))
    table.commit(0, rows(("a", 2)))
    assert_rows_equal(table.read(), [("a", 1)])


def test_refresh_assigns_only_new_and_moved_listings(spark, small_dir, monkeypatch):
    listing_counts = []
    original_assign = stores.assign_neighbourhoods

    def count_and_assign(listings, *args):
        listing_counts.append(listings.count())
        return original_assign(listings, *args)

    monkeypatch.setattr(stores, "assign_neighbourhoods", count_and_assign)
    refreshed_df = jobs()["refresh_assignments"](spark, small_dir)
    assert listing_counts[1:] == [refreshed_df.filter("status <> 'kept'").count()]
