"""Tests for the analyses and their options, using inputs small enough to verify by hand."""

import datetime

import pytest

from lodgelens.functions.estimates import StayModel
from lodgelens.plans.alternatives.search import alternative_listings
from lodgelens.plans.availability import days
from lodgelens.plans.keywords.extraction import group_keywords, listing_keywords
from lodgelens.plans.market import cities, guests, hosts
from lodgelens.plans.neighbourhoods.assignment import assign_neighbourhoods
from lodgelens.plans.neighbourhoods.labels import label_agreement, missing_labels
from lodgelens.schemas import CLEAN_LISTINGS, TABLES, to_ddl
from tests.awkward import square
from tests.comparing import assert_rows_equal

DAY = datetime.date(2016, 12, 15)


@pytest.fixture
def table(spark):
    return lambda name, rows: spark.createDataFrame(rows, to_ddl(TABLES[name]))


@pytest.fixture
def listings(spark):
    """Return a factory that builds cleaned listings from defaults and per-row overrides, with IDs from 1."""

    def build_listings(*rows, **defaults):
        records = [
            {"id": listing_id, **defaults, **row}
            for listing_id, row in enumerate(rows, 1)
        ]
        return spark.createDataFrame(records, to_ddl(CLEAN_LISTINGS))

    return build_listings


def test_yearly_estimates(listings):
    listings_df = listings({"city": "A", "reviews_per_month": 0.7, "price": 100.0}, {})
    assert_rows_equal(cities.nights_booked(listings_df), [("A", 36.0), (None, None)])
    assert_rows_equal(cities.annual_spend(listings_df), [("A", 3600.0), (None, None)])
    assert_rows_equal(
        cities.nights_booked(listings_df, StayModel(0.35, 1)),
        [("A", 24.0), (None, None)],
    )


def test_declared_listing_counts_are_summed_per_host(listings):
    multi_listing_host = {"host_id": 1, "host_listings_count": 2.0}
    single_listing_host = {"host_id": 2}
    listings_df = listings(
        multi_listing_host,
        multi_listing_host,
        single_listing_host,
        host_listings_count=1.0,
    )
    assert_rows_equal(
        hosts.avg_listings_per_host(listings_df), [("declared_sum", 2.5), ("rows", 1.5)]
    )
    expected_shares = [("declared_sum", 1, 2, 0.5), ("rows", 1, 2, 0.5)]
    assert_rows_equal(hosts.multi_listing_host_share(listings_df), expected_shares)


def test_top_hosts_and_guests_filter_by_city_and_break_ties_by_id(listings, table):
    listings_df = listings(
        {"host_id": 8, "price": 0.1},
        {"host_id": 8, "price": 0.2},
        {"host_id": 7, "price": 0.3},
        {"host_id": 6, "price": 9.0, "city": "B"},
        city="A",
    )
    calendar_df = table(
        "calendar", [(listing_id, DAY, "f") for listing_id in range(1, 5)]
    )
    assert_rows_equal(
        hosts.top_hosts_by_income(listings_df, calendar_df, ["A"], k=1),
        [("A", 1, 7, None, 0.3)],
    )
    reviews_df = table("reviews", [(n, n, DAY, 10 - n, "Ana", "") for n in range(1, 5)])
    assert_rows_equal(
        guests.top_guests_by_bookings(listings_df, reviews_df, ["A"], k=1),
        [("A", 1, 7, "Ana", 1)],
    )


@pytest.mark.parametrize(
    ("rings", "names"), [("first", ["A", "", "A"]), ("all", ["B", "A", "A"])]
)
def test_holes_and_additional_polygons_apply_only_with_all_rings(
    listings, table, rings, names
):
    polygon_with_hole = [square(0.0, 0.0, 4.0), square(1.0, 1.0, 2.0)]
    features = [
        (2, "B", None, [polygon_with_hole[:1]]),
        (1, "A", None, [polygon_with_hole, [square(10.0, 0.0, 4.0)]]),
    ]
    listings_df = listings(
        {"longitude": 2.0}, {"longitude": 12.0}, {"longitude": 0.5}, latitude=2.0
    )
    assigned_df = assign_neighbourhoods(
        listings_df, table("boundaries", features), keep=(), rings=rings
    )
    assert_rows_equal(assigned_df, enumerate(names, 1))


def test_labels_that_match_no_listing_count_as_agreeing(table):
    assigned_df = table(
        "neighbourhood_labels", [(1, "A", "c"), (2, "B", "c"), (3, "C", "c")]
    )
    labels_df = table(
        "neighbourhood_labels", [(1, "A", "c"), (2, "X", "c"), (4, "D", "c")]
    )
    assert_rows_equal(
        label_agreement(assigned_df, labels_df), [("c", 3, 3, 2, 1, 2 / 3)]
    )
    assert_rows_equal(missing_labels(assigned_df, labels_df), [("c", "X"), ("c", "D")])


@pytest.mark.parametrize("exclude_self", [False, True])
def test_alternative_listings_ranking(listings, table, exclude_self):
    listings_df = listings(
        {"name": "A"},
        {"name": "B"},
        {"name": "B", "price": 150.0},
        {"name": "B", "longitude": 0.001},
        {"name": None, "amenities": "{TV,tv}"},
        {"name": None},
        {"price": 150.01},
        {"longitude": 0.01},
        {"room_type": "flat"},
        **{"room_type": "Flat", "price": 100.0, "amenities": "{TV}"},
        **{"latitude": 0.0, "longitude": 0.0},
    ).cache()
    calendar_df = table(
        "calendar", [(listing_id, DAY, "t") for listing_id in range(1, 10)]
    )
    requests_df = table(
        "stay_requests", [(1, 1, DAY, 50.0, 1.0, 9), (2, 99, DAY, 50.0, 1.0, 9)]
    )
    alternatives = sorted(
        alternative_listings(
            listings_df, calendar_df, requests_df, exclude_self
        ).collect()
    )
    listings_df.unpersist()
    assert [row.listing_id for row in alternatives] == [5, 4, 3, 2] + (
        [6] if exclude_self else [1, 6]
    )


def test_tfidf_uses_raw_idf_ratio_over_the_whole_corpus(spark, listings):
    listings_df = listings(
        {"description": "a a b"}, {"description": "b c"}, {"description": ""}
    )
    expected_first = [(1, "a", 2.0), (2, "b", 0.5)]
    assert_rows_equal(listing_keywords(listings_df, ids=[1]).drop("id"), expected_first)
    members_df = spark.createDataFrame(
        [(0, "g"), (1, "g"), (2, "g")], "id long, name string"
    )
    assert_rows_equal(
        group_keywords(listings_df, members_df, mode="first").drop("name"),
        expected_first,
    )
    expected_combined = [(1, "a", 1.2), (2, "b", 0.6), (3, "c", 0.6)]
    assert_rows_equal(
        group_keywords(listings_df, members_df).drop("name"), expected_combined
    )


@pytest.mark.parametrize("nights", [1, 2, 7, 150])
def test_arrival_dates_for_stays_spanning_bitmask_blocks(table, nights):
    available_days = (
        set(range(0, 200)) | set(range(201, 209)) | {300} | set(range(420, 430))
    )
    calendar_df = table(
        "calendar", [(1, DAY + datetime.timedelta(day), "t") for day in available_days]
    )
    arrivals_df = days.explode_dates(
        days.arrival_masks(calendar_df, nights), "arrivals"
    )
    expected = [
        day
        for day in available_days
        if available_days.issuperset(range(day, day + nights))
    ]
    assert_rows_equal(
        arrivals_df.select("date"),
        [(DAY + datetime.timedelta(day),) for day in expected],
    )
