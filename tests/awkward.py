"""A small edge-case dataset, skewed towards a single location, host, listing or guest.

All data here, including the malformed text and files, is synthetic.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lodgelens.schemas import LISTINGS, TABLES

N_LISTINGS = 420
HOT_LISTING = 3
FIRST_DAY = datetime.date(2016, 11, 28)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<array<array<array<double>>>>": pa.list_(
        pa.list_(pa.list_(pa.list_(pa.float64())))
    ),
}
_CITIES = ["New York"] * 6 + [
    "Seattle",
    "Seattle",
    "new york",
    "Seattle ",
    "",
    None,
    "Tab\tTown",
]
_ROOMS = (
    ["Entire home/apt"] * 4
    + ["Private room"] * 3
    + ["Shared room", "private room", "", None]
)
_PRICES = ["$100.00"] * 4 + [
    "$130.00",
    "$130.01",
    "$77",
    "$169.00",
    "$1,250.00",
    "95.00$",
    "$0.10",
]
_EDGE_CASE_PRICES = [
    *"$0.00|-5| 1e2 |$$.5$|1d|NaN|1e999|0x1p3|€95|9\n|".split("|"),
    None,
]
_ZIPCODES = [
    "02134",
    "10001-1234",
    "10001.0",
    " 7 ",
    "+8",
    "2147483648",
    "9\t",
    "",
    None,
]
_NAMES = [
    "Loft",
    "loft",
    "",
    None,
    '"Quoted',
    "#1 flat",
    " padded ",
    "Ünit",
    "😀",
    "～",
    "a\\b",
]
_AMENITIES = [
    "TV",
    "tv",
    '"Cable TV"',
    "Cat(s)",
    "cats",
    '"Pots, Pans"',
    "Étagère",
    " TV",
    "",
]
_WORDS = "the a Garden! gardens wi-fi Wi-Fi, A/C école École end.Start ... x y a\tb 😀 ～".split(
    " "
)
_AREAS = ["Centre", "Centre", "North", "centre", "Holed", "Nowhere", "#Hash", "", None]
_EDGE_CASE_POSITIONS = [
    (None, None),
    (10.0, None),
    (90.0, 0.0),
    (90.0, 120.0),
    (-90.0, -180.0),
    (0.0, 0.0),
    (-0.0, -0.0),
    (-10.0, -160.0),
    (-17.0, 180.0),
    (-17.0, -180.0),
    (91.0, 20.0),
    (1e300, -1e300),
    (10.0, 20.0),
    (10.01, 20.01),
    (10.01, 20.005),
    (10.005, 20.0),
    (10.06, 20.0),
]


def write_table(path, name, rows):
    """Write a list of row dicts as a single Parquet file with the schema of table ``name``."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_folder(folder, rows_by_table):
    """Write all tables to a data folder. Tables missing from ``rows_by_table`` are empty."""
    for name in TABLES:
        write_table(Path(folder) / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def generate_tables(seed=11):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    listings = [_random_listing(rng, i) for i in range(N_LISTINGS)]
    listings[-1]["id"] = 2**40
    return {
        "listings": listings,
        "calendar": [_random_calendar_row(rng) for _ in range(24_000)]
        + _long_free_runs(),
        "reviews": _with_duplicates(
            rng, [_random_review(rng, i) for i in range(3_000)]
        ),
        "neighbourhood_labels": _with_duplicates(
            rng, [_label(rng) for _ in range(300)]
        ),
        "boundaries": _boundaries(),
        "stay_requests": [_random_stay_request(rng, i) for i in range(120)],
        "keyword_requests": [_random_keyword_request(rng, i) for i in range(90)],
        "listing_updates": _with_duplicates(
            rng, [_random_listing_update(rng, i) for i in range(400)]
        ),
        "calendar_updates": _with_duplicates(
            rng,
            [
                {**_random_version(rng, i), **_random_calendar_row(rng)}
                for i in range(900)
            ],
        ),
        "boundary_files": [
            {"file_name": n, "content": c} for n, c in boundary_files().items()
        ],
        "export_lines": [
            {"file_name": name, "line_no": line_no, "line": line}
            for name, lines in delivery().items()
            for line_no, line in reversed(list(enumerate(lines, 1)))
        ],
    }


def square(x, y, side):
    """Return the vertices of a square as an unclosed ring."""
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side]]


def boundary_files():
    """Return valid and malformed GeoJSON text, keyed by file name."""

    def make_feature(geometry_type, coordinates, properties):
        geometry = geometry_type and {"coordinates": coordinates, "type": geometry_type}
        return {"type": "Feature", "properties": properties, "geometry": geometry}

    ring_3d = [[*vertex, 9] for vertex in square(20, 10, 0.008)]
    mixed_features = [
        make_feature("Point", [20, 10], {"neighbourhood": "Dot"}),
        make_feature("Polygon", [ring_3d], {"neighbourhood": "Çentre"}),
        make_feature(None, None, {}),
        make_feature("MultiPolygon", [[[]]], None),
    ]
    polygons = [
        [square(20, 10, 0.02), square(20.001, 10.001, 0.001)],
        [square(5, 5, 1)],
    ]
    multipolygon = make_feature(
        "MultiPolygon", polygons, {"neighbourhood_group": "G", "neighbourhood": "North"}
    )
    valid_geojson = json.dumps(
        {"type": "FeatureCollection", "features": [multipolygon]}
    )
    return {
        "B first+.geojson": json.dumps({"features": mixed_features}, indent=2),
        "a%20.geojson": valid_geojson,
        "cut.geojson": valid_geojson[:-9],
        "none.geojson": '{"features": []}',
        "not_a_list.geojson": '{"features": {}}',
        "quotes.geojson": valid_geojson.replace('"', "'"),
        "trailing.geojson": valid_geojson + "}",
        "wrapped.geojson": f"[{valid_geojson}]",
    }


def delivery():
    """Return the lines of raw TSV files, keyed by file name."""
    header = "price|id|city|id|latitude|longitude|host_id|description|accommodates|availability_30"
    files = {
        "listings_a b.csv": [
            header,
            '$1,250.00|1|Seattle|9|10.005|20.005|7|"see availability_30|2.5|3',
            '$1,250.00|1|Seattle|9|10.005|20.005|7|"see availability_30|2.5|3',
            "",
            header,
            "n/a| +2 ||9|40,71|1e999|x17| |16+|",
            "$5|12.0|Seattle|9|1|1|1|bad id|1|1",
            "$5|3|broken",
            "$5|4|Seattle|9|1|1|1|stray|tab|1|1",
        ],
        "listings_b.csv": [
            "zipcode|id|city|reviews_per_month|price",
            "02134|1|Tacoma|0.7|$10",
        ],
        "listings_no_id.csv": ["name|city", "Loft|Seattle"],
        "calendar_0.csv": [
            "1|2016-12-15|f",
            "listing_id|date|available",
            "1|2016-12-15|f",
            " 2|2016-02-29|",
            "1|2016-02-30|t",
            "1|2016-1-5|t",
            "1| 2016-12-15|t",
            "9223372036854775808|2016-12-15|t",
            " ",
        ],
        "reviews_0.csv": [
            '1|10|12/15/2016|x||"open quote \\',
            "1|11|2016-01-01|5|Ana|",
            "1|11|2016-01-01|5|Ana|",
            "1||2016-01-01|5|Ana|no id",
        ],
        "labels_0.csv": [
            "id|neighbourhood|city",
            "1|Centre|",
            "1||Seattle",
            "2||",
            "||",
        ],
        "notes.txt": ["not part of the delivery"],
    }
    return {
        name: [line.replace("|", "\t") for line in lines]
        for name, lines in files.items()
    }


def _random_position(rng, listing_id):
    if listing_id % 3 == 0:
        return 10.004, 20.004
    if listing_id % 3 == 1 and listing_id // 3 < len(_EDGE_CASE_POSITIONS):
        return _EDGE_CASE_POSITIONS[listing_id // 3]
    return rng.choice(
        [
            (rng.uniform(9.995, 10.03), rng.uniform(19.995, 20.03)),
            (rng.uniform(9.995, 10.03), rng.uniform(19.995, 20.03)),
            (rng.uniform(10.0120, 10.0125), rng.uniform(20.0040, 20.0045)),
            (
                rng.uniform(-17.004, -16.996),
                (rng.uniform(-0.006, 0.006) + 360) % 360 - 180,
            ),
            (rng.uniform(89.994, 90), rng.uniform(-180, 180)),
        ]
    )


def _random_listing(rng, listing_id):
    latitude, longitude = _random_position(rng, listing_id)
    words = rng.choices(
        _WORDS + [f"w{rng.randrange(400)}" for _ in range(9)], k=rng.randrange(25)
    )
    description = rng.choice([" ".join(words)] * 8 + ["  ".join(words), None])
    if listing_id % 3 == 0:
        description = "The same Garden flat" + (
            f" unit{listing_id}" if listing_id % 2 else ""
        )
    if listing_id == 1:
        description = " ".join(f"w{i}" for i in range(300))
    amenities = "{" + ",".join(rng.choices(_AMENITIES, k=rng.randrange(7))) + "}"
    return {
        "id": listing_id,
        "name": rng.choice(_NAMES),
        "description": description,
        "host_id": rng.choice(
            [1, rng.randrange(90), rng.randrange(90), rng.randrange(90), None]
        ),
        "host_name": rng.choice(["Ana", "Ana", "ana", "", None]),
        "host_listings_count": rng.choice([1.0, 1.0, 2.0, 0.0, None]),
        "street": rng.choice(_NAMES),
        "city": rng.choice(_CITIES),
        "state": rng.choice(["NY", "ny", "", None]),
        "zipcode": rng.choice(_ZIPCODES),
        "country": rng.choice(["US", None]),
        "latitude": latitude,
        "longitude": longitude,
        "room_type": (
            "Private room" if listing_id == HOT_LISTING else rng.choice(_ROOMS)
        ),
        "accommodates": rng.choice([1, 2, 4, 0, -1, 2**62, None]),
        "amenities": rng.choice([amenities] * 8 + ["", None]),
        "price": (
            "$100"
            if listing_id == HOT_LISTING
            else rng.choice(_PRICES * 4 + _EDGE_CASE_PRICES)
        ),
        "minimum_nights": rng.choice([1, 3, 4, None]),
        "number_of_reviews": rng.choice([0.0, 7.0, None]),
        "reviews_per_month": rng.choice([0.0, 0.7, 2.25, None]),
    }


def _random_listing_id(rng):
    """Return a listing ID: the hot key a third of the time, and occasionally an unknown ID."""
    return HOT_LISTING if rng.random() < 1 / 3 else rng.randrange(N_LISTINGS + 20)


def _random_date(rng):
    return FIRST_DAY + datetime.timedelta(rng.randrange(20))


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[7]] * 50


def _random_calendar_row(rng):
    flag = rng.choice(["t"] * 8 + ["f"] * 5 + ["T", "t ", "", None])
    return {
        "listing_id": _random_listing_id(rng),
        "date": _random_date(rng),
        "available": flag,
    }


def _long_free_runs():
    """Return calendar rows for multi-month runs of available days around the Unix epoch."""
    days = (
        datetime.date(1970, 1, 1) + datetime.timedelta(n)
        for n in range(-150, 200)
        if n != 64
    )
    return [{"listing_id": 1, "date": day, "available": "t"} for day in days]


def _random_review(rng, review_id):
    reviewer_id = rng.choice(
        [1, 1, 2, rng.randrange(400), rng.randrange(400), rng.randrange(9), None]
    )
    rare_word = f"w{review_id % 150}"
    review_date = datetime.date(2015, 1, 1) + datetime.timedelta(rng.randrange(700))
    return {
        "listing_id": _random_listing_id(rng),
        "id": review_id,
        "date": rng.choice([review_date] * 9 + [None]),
        "reviewer_id": reviewer_id,
        "reviewer_name": rng.choice(["Ana"] * 5 + ["", None]),
        "comments": rng.choice(
            [" ".join([*rng.choices(_WORDS, k=3), rare_word]), "", None]
        ),
    }


def _label(rng):
    neighbourhood = rng.choice(_AREAS)
    city = rng.choice(_CITIES + ["Unlisted"])
    return {"id": _random_listing_id(rng), "neighbourhood": neighbourhood, "city": city}


def _boundaries():
    zigzag_vertices = [[20.02 + i / 20_000, 10.0 + i % 2 * 0.02] for i in range(200)]
    geometries = [
        ("Incomplete", [[[[20.0, 10.0], [21.0], [21.0, 11.0], [20.0, 11.0]]]]),
        ("Null vertex", [[[[19.0, 9.0], None, [21.0, None], [20.0, 11.0]]]]),
        ("Centre", [[square(20.0, 10.0, 0.01)]]),
        ("Copy of the centre", [[square(20.0, 10.0, 0.01)]]),
        (None, [[square(20.01, 10.0, 0.005)]]),
        ("Holed", [[square(20.0, 10.01, 0.01), square(20.004, 10.012, 0.0003)], None]),
        ("North", [[square(20.0, 10.015, 0.012)], [square(20.005, 10.0, 0.02)]]),
        ("#Hash", [[zigzag_vertices + [[20.03, 9.99], [20.02, 9.99]]]]),
        ("Second part", [[[]], [square(19.99, 9.99, 0.02)]]),
        ("Line\nbreak", [[square(179.997, -17.003, 0.003)]]),
        ("Cap", [[[[-180.0, 80.0], [0.0, 80.0], [0.0, 89.998], [-180.0, 89.998]]]]),
        ("Beyond", [[square(-1e9, 90.5, 2e9)]]),
        ("Dot", [[[[0.01, 0.01]]]]),
        ("Dot again", [[[[0.01, 0.01], [0.01, 0.01]]]]),
        ("Empty", []),
        ("Null", None),
    ]
    return [
        {"feature_idx": 3 * i - 5, "neighbourhood": name, "coordinates": coordinates}
        for i, (name, coordinates) in reversed(list(enumerate(geometries)))
    ]


def _random_stay_request(rng, request_id):
    return {
        "request_id": request_id,
        "listing_id": rng.choice([_random_listing_id(rng)] * 12 + [None]),
        "date": rng.choice(
            [_random_date(rng)] * 6 + [FIRST_DAY] * 6 + [datetime.date.max, None]
        ),
        "price_pct": rng.choice([30.0] * 6 + [0.0, -20.0, 1e6, None]),
        "radius_km": rng.choice(
            [1.0] * 5 + [0.3, 20.0, 0.0, -0.0, -1.0, 9000.0, 1e300, None]
        ),
        "n": rng.choice([1, 3, 10, 10, 50, 50, 2**31 - 1, 0, -1, None]),
    }


def _random_keyword_request(rng, request_id):
    return {
        "request_id": request_id,
        "flag": rng.choice(["-l"] * 3 + ["-n"] * 3 + ["-L", "", None]),
        "listing_id": rng.choice([_random_listing_id(rng)] * 5 + [1, None]),
        "neighbourhood": rng.choice(_AREAS + ["Unknown", str(HOT_LISTING)]),
    }


def _random_version(rng, update_id):
    scraped_at = datetime.datetime(2016, 11, 6) + datetime.timedelta(
        hours=rng.randrange(150)
    )
    return {"update_id": update_id, "scraped_at": scraped_at}


def _random_listing_update(rng, update_id):
    listing_id = _random_listing_id(rng)
    removed = rng.random() < 0.2
    listing = (
        dict.fromkeys(LISTINGS)
        if removed
        else _random_listing(rng, rng.choice([listing_id, update_id]))
    )
    return {
        **listing,
        **_random_version(rng, update_id),
        "id": listing_id,
        "removed": removed,
    }
