"""End-to-end job tests on a small synthetic town, with hand-computed expected results.

West is the square from (0, 0) to (0.01, 0.01), with a hole. East lies beside it and overlaps it by
a fifth. Listings 1 to 4 share coordinates in West, 5 is in the hole, 6 in the overlap, 7 just north
of both, and 8 on the opposite side of the globe.
"""

import datetime
import json
import math

import pytest

from lodgelens.catalog import jobs
from tests import awkward
from tests.awkward import square
from tests.comparing import assert_rows_equal

D1, D2, D3, D4 = (datetime.date(2016, 12, day) for day in (1, 2, 3, 4))
SQUARE_KM2 = 1.11195**2 * math.cos(math.radians(0.005))
WEST_KM2 = SQUARE_KM2 - 0.111195**2 * math.cos(math.radians(0.0025))


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def scrape_timestamp(day):
    return datetime.datetime(2016, 11, day, 23)


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory):
    listings = make_records(
        "id city host_id host_listings_count longitude latitude price reviews_per_month amenities",
        (1, "New York", 1, 2.0, 0.002, 0.002, "$100", 0.7, "{TV,Gym}"),
        (2, "New York", 1, 2.0, 0.002, 0.002, "$50", 1.4, "{tv,Gym,Gym}"),
        (3, "New York", 2, 1.0, 0.002, 0.002, "$25", None, "{Pool}"),
        (4, "New York", None, None, 0.002, 0.002, None, 0.7, None),
        (5, "New-York", 2, 2.0, 0.0025, 0.0025, None, None, None),
        (6, "St. Louis", None, None, 0.009, 0.005, None, None, None),
        (7, "St.Louis", None, None, 0.015, 0.02, None, None, None),
        (8, "New York", None, None, -179.998, 0.998, None, None, None),
    )
    new_geometry = {"type": "Polygon", "coordinates": [square(0, 0, 0.005)]}
    revision = {
        "features": [
            {"geometry": new_geometry, "properties": {"neighbourhood": "West"}}
        ]
    }
    tables = {
        "listings": [{**listing, "room_type": "Room"} for listing in listings],
        "calendar": make_records(
            "listing_id date available",
            *[
                (1, D1, "t"),
                (1, D1, "f"),
                (1, D2, "t"),
                (1, D3, "f"),
                (1, D3, "f"),
                (1, D4, "t"),
            ],
            *[(2, D1, "f"), (2, D2, "T"), (3, D1, "f"), (3, D3, "f"), (99, D1, "t")],
        ),
        "calendar_updates": make_records(
            "update_id scraped_at listing_id date available",
            *[
                (9, scrape_timestamp(20), 1, D1, "f"),
                (1, scrape_timestamp(21), 1, D1, "f"),
                (2, scrape_timestamp(22), 1, D1, "t"),
            ],
            *[
                (3, scrape_timestamp(29), 1, D1, "f"),
                (4, scrape_timestamp(25), 1, D2, "f"),
                (5, scrape_timestamp(25), 1, D2, "t"),
            ],
            (6, scrape_timestamp(25), 2, D2, "f"),
        ),
        "reviews": make_records(
            "listing_id id comments",
            *[(1, 1, "Quiet, quiet street")] * 2,
            *[(1, 2, "nice"), (3, 3, "Nice!"), (99, 4, None)],
        ),
        "neighbourhood_labels": make_records(
            "id neighbourhood",
            (1, "West"),
            (1, "West"),
            (1, "west"),
            (2, None),
            (8, "West"),
        ),
        "boundaries": make_records(
            "feature_idx neighbourhood coordinates",
            (1, "West", [[square(0, 0, 0.01), square(0.0021, 0.002, 0.001)]]),
            (2, "East", [[square(0.008, 0, 0.01)]]),
            (3, None, None),
        ),
        "boundary_files": make_records(
            "file_name content", ("new.geojson", json.dumps(revision))
        ),
        "stay_requests": make_records(
            "request_id listing_id date price_pct radius_km n",
            *[(1, 2, D1, 100, 1, 1), (2, 2, D1, 99, 1, 1), (3, 1, D3, 0, 1, 1)],
            *[(4, 4, D1, 0, 1, 1), (5, 99, D1, 0, 1, 1), (6, 1, D1, 0, 1, 0)],
        ),
    }
    return awkward.write_folder(tmp_path_factory.mktemp("town"), tables)


EXPECTED = {
    "table_integrity": [
        ("calendar", 11, 1, 1, 1, 5),
        ("reviews", 5, 1, 1, 0, 6),
        ("neighbourhood_labels", 5, 0, 1, 1, 5),
    ],
    "host_concentration": [("New York", 2, 400.0, 7 / 8, 50 / 64)],
    "host_portfolios": [
        (1, 2, 1, 2.0, 2.0, False, 3, 7200.0),
        (2, 2, 2, 1.0, 2.0, True, 1, None),
    ],
    "availability_runs": [(1, D1, D2, 2), (1, D4, D4, 1), (99, D1, D1, 1)],
    "daily_occupancy": [
        ("New York", D1, 3, 2, 2 / 3, 75.0),
        ("New York", D2, 1, 0, 0.0, 0.0),
        ("New York", D3, 2, 2, 1.0, 125.0),
        ("New York", D4, 1, 0, 0.0, 0.0),
    ],
    "income_estimates_compared": [("New York", 2, 7200.0, 27375.0, 27375 / 7200)],
    "booking_lead_times": [("New York", 2, 6.5, 6.5, 11)],
    "nearest_neighbourhood": [(7, 2, "East", 1.11195), (8, None, None, None)],
    "boundary_revision_moves": [(6, "St. Louis", "West", "")],
    "boundary_coverage": [
        (1, "West", 6, 5, 1, 0, 0),
        (2, "East", 0, 1, 0, 1, 0),
        (3, None, 0, 0, 0, 0, 0),
    ],
    "neighbourhood_map": [
        (1, "West", 5, 175 / 3, WEST_KM2, 5 / WEST_KM2),
        (2, "East", 1, None, SQUARE_KM2, 1 / SQUARE_KM2),
        (3, None, 0, None, 0.0, None),
    ],
    "label_confusion": [
        ("New York", "West", "West", 2, 2 / 3, 2 / 3),
        ("New York", "west", "West", 1, 1.0, 1 / 3),
        ("New York", "West", "", 1, 1 / 3, 1.0),
    ],
    "neighbourhood_market": [
        ("West", "New York", 4, 2, 175 / 3, 7200.0, 4, 6, 400.0),
        ("West", "New-York", 1, 1, None, None, 0, 0, 0.0),
        ("West", "St. Louis", 1, 0, None, None, 0, 0, 0.0),
        ("", "St.Louis", 1, 0, None, None, 0, 0, 0.0),
        ("", "New York", 1, 0, None, None, 0, 0, 0.0),
    ],
    "amenity_bundles": [
        ("gym", 1, 2, 0.25),
        ("tv", 1, 2, 0.25),
        ("gym,tv", 2, 2, 0.25),
    ],
    "amenity_price_premium": [
        ("Room", "tv", 2, 75.0, 25.0, 3.0),
        ("Room", "gym", 2, 75.0, 25.0, 3.0),
        ("Room", "pool", 1, 25.0, 75.0, 1 / 3),
    ],
    "listing_hotspots": [
        (n, "core", 1) if n <= 5 else (n, "noise", None) for n in range(1, 9)
    ],
    "misplaced_listings": [
        (8, "New York", 0.998, -179.998, 6371 * math.radians(179), "far")
    ],
    "review_keywords": [
        (1, 1, "quiet", 1.5),
        (1, 2, "street", 0.75),
        (1, 3, "nice", 0.375),
        (3, 1, "nice", 1.5),
    ],
    "city_spellings": [
        ("New York", 5, "New York"),
        ("New-York", 1, "New York"),
        ("St. Louis", 1, "St. Louis"),
        ("St.Louis", 1, "St. Louis"),
    ],
    "unanswered_requests": [
        (2, 2, "nothing_on_offer"),
        (3, 1, "nothing_on_offer"),
        (4, 4, "no_price"),
        (5, 99, "unknown_listing"),
        (6, 1, "invalid_request"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(spark, town_dir, name):
    assert_rows_equal(jobs()[name](spark, town_dir), EXPECTED[name])


def test_amenity_price_premium_keeps_precision_with_outlier(spark, tmp_path):
    rows = [
        (1, "Room", "1e20", "{TV}"),
        (2, "Room", "$100.10", "{}"),
        (3, "Room", "$50.00", None),
    ]
    data_dir = awkward.write_folder(
        tmp_path, {"listings": make_records("id room_type price amenities", *rows)}
    )
    expected = [("Room", "tv", 1, 1e20, 75.05, 1e20 / 75.05)]
    assert_rows_equal(jobs()["amenity_price_premium"](spark, data_dir), expected)


def test_distinguishes_swapped_from_out_of_range_coordinates_at_antimeridian(
    spark, tmp_path
):
    points = [(-17.0, 179.9), (-17.0, -179.9)] + [(-17.0, 180.0)] * 3
    points += [(179.9, -17.0), (99.0, 0.0)]
    rows = [(listing_id, "Isle", *point) for listing_id, point in enumerate(points)]
    data_dir = awkward.write_folder(
        tmp_path, {"listings": make_records("id city latitude longitude", *rows)}
    )
    actual = jobs()["misplaced_listings"](spark, data_dir).select(
        "id", "distance", "problem"
    )
    assert_rows_equal(actual, [(5, None, "swapped"), (6, None, "out_of_range")])
