"""Tests that CalendarStore stores one row per day without shuffling each day as its own row."""

import datetime

import pytest
from pyspark.sql import functions as F

from lodgelens.plans.updates.stores import CalendarStore
from lodgelens.schemas import CALENDAR, UPDATE_VERSION, to_ddl
from lodgelens.sources import stored
from tests.comparing import assert_rows_equal
from tests.metrics import count_output_rows, capture_shuffle_metrics

N_DAYS = 200
SCRAPED_AT = datetime.datetime(2016, 12, 1)


def make_calendar(spark, n_listings):
    return spark.range(n_listings * N_DAYS).selectExpr(
        f"id DIV {N_DAYS} AS listing_id",
        f"date_add(DATE '2016-11-07', int(id % {N_DAYS})) AS date",
        "if(id % 3 = 0, 't', 'f') AS available",
    )


def date_from_epoch_day(epoch_day):
    return datetime.date(1970, 1, 1) + datetime.timedelta(epoch_day)


@pytest.fixture
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr(stored, "FAN_IN", 2)
    monkeypatch.setattr(stored, "SNAPSHOT_AT_SHARE", 0)


@pytest.mark.usefixtures("as_if_large", "frequent_snapshots")
def test_unchanged_days_are_shuffled_as_bitmasks(spark, tmp_path):
    store = CalendarStore(spark, str(tmp_path))
    calendar_df = make_calendar(spark, 100)
    with capture_shuffle_metrics(spark) as exchanges:
        store.initialize(calendar_df)
    assert 0 < count_output_rows(exchanges) < 100 * N_DAYS / 10

    for batch_id in range(3):
        version = {
            "scraped_at": F.lit(SCRAPED_AT).cast("timestamp_ntz"),
            "update_id": F.lit(batch_id),
        }
        updates_df = calendar_df.filter(
            f"date = DATE '2016-12-0{batch_id + 1}'"
        ).withColumns(version)
        store.apply(batch_id, updates_df)
        with capture_shuffle_metrics(spark) as exchanges:
            assert len(store.table.read().collect()) == 100 * N_DAYS
        assert 0 < count_output_rows(exchanges) < 100 * N_DAYS / 10


def test_write_parallelism_scales_with_calendar_size(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"})

    def measure_max_rows_per_file(n_listings):
        store_dir = tmp_path / str(n_listings)
        CalendarStore(spark, str(store_dir)).initialize(
            make_calendar(spark, n_listings)
        )
        counts_df = (
            spark.read.parquet(str(store_dir / "days"))
            .groupBy(F.input_file_name())
            .count()
        )
        return max(n_rows for _, n_rows in counts_df.collect())

    assert measure_max_rows_per_file(600) < 2 * measure_max_rows_per_file(75)


@pytest.mark.usefixtures("as_if_large", "frequent_snapshots")
def test_handles_null_keys_duplicates_and_block_boundaries(spark, tmp_path):
    boundary_rows = [
        (1, date_from_epoch_day(day), "tf"[day % 2])
        for day in (-65, -64, -1, 0, 62, 63, 64)
    ]
    dirty_rows = [
        (None, date_from_epoch_day(0), "t"),
        (None, date_from_epoch_day(1), "f"),
        (2, None, "t"),
        (2, date_from_epoch_day(0), None),
    ]
    dirty_rows += [
        (2, date_from_epoch_day(1), "T"),
        (3, date_from_epoch_day(0), "f"),
        (3, date_from_epoch_day(0), "t"),
        (3, date_from_epoch_day(0), "t"),
    ]
    store = CalendarStore(spark, str(tmp_path))
    store.initialize(
        spark.createDataFrame(boundary_rows + dirty_rows, to_ddl(CALENDAR))
    )
    expected = {
        row[:2]: (*row, None, None)
        for row in [*boundary_rows, *dirty_rows[:2], dirty_rows[-1]]
    }
    assert_rows_equal(store.table.read(), list(expected.values()))

    batches = [
        [
            (1, date_from_epoch_day(63), "t", SCRAPED_AT, 5),
            (None, date_from_epoch_day(0), "f", SCRAPED_AT, 6),
            (2, None, "f", None, None),
        ],
        [
            (1, date_from_epoch_day(-64), "f", None, 7),
            (4, date_from_epoch_day(9), "t", SCRAPED_AT, 8),
            (4, None, "t", SCRAPED_AT, 9),
        ],
        [
            (1, date_from_epoch_day(63), "f", SCRAPED_AT, 10),
            (3, date_from_epoch_day(0), "f", SCRAPED_AT, 11),
        ],
    ]
    ignored_rows = [
        (1, date_from_epoch_day(63), "t", SCRAPED_AT, 4),
        (1, date_from_epoch_day(0), "F", SCRAPED_AT, 12),
    ]
    for batch_id, batch_rows in enumerate(batches):
        updates_df = spark.createDataFrame(
            2 * batch_rows + ignored_rows, to_ddl({**CALENDAR, **UPDATE_VERSION})
        )
        store.apply(batch_id, updates_df)
        expected |= {row[:2]: row for row in batch_rows}
        assert_rows_equal(store.table.read(), list(expected.values()))


def test_empty_calendar(spark, tmp_path):
    store = CalendarStore(spark, str(tmp_path))
    store.initialize(make_calendar(spark, 0))
    assert store.table.is_initialized() and store.table.read().isEmpty()
