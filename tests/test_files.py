"""Tests for reading and writing TSV and GeoJSON files."""

import datetime
import json
from itertools import groupby
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.plans.alternatives.jobs import alternative_listings
from lodgelens.plans.deliveries import jobs
from lodgelens.plans.keywords import jobs as keywords
from lodgelens.plans.maps.jobs import neighbourhood_map
from lodgelens.plans.neighbourhoods.jobs import assign_neighbourhoods
from lodgelens.sources import geojson
from lodgelens.sources.tables import read_table, write_table
from lodgelens.sources.tsv import read_tsv, rejected_path, write_tsv
from tests import awkward
from tests.comparing import DEFINITIONS, assert_matches_sql, assert_rows_equal

TEXTS_SCHEMA = {"first": "string", "id": "bigint", "last": "string"}


def read_data_lines(output_dir):
    """Return the header and sorted data lines of the part files, which must share one header."""
    files = [
        path.read_bytes().decode().split("\n")[:-1]
        for path in Path(output_dir).glob("part-*")
    ]
    (header,) = {lines[0] for lines in files}
    return header, sorted(line for lines in files for line in lines[1:])


@pytest.fixture(scope="module")
def delivery_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    for name, lines in awkward.delivery().items():
        (input_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    for name, content in awkward.boundary_files().items():
        (input_dir / name).write_text(content, encoding="utf-8")
    return str(input_dir)


@pytest.fixture
def rejected(spark, tmp_path):
    return lambda name: spark.read.parquet(rejected_path(str(tmp_path), name))


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="\t\n\r")), min_size=40
    )
)
def test_text_without_tabs_or_line_breaks_round_trips(spark, tmp_path_factory, texts):
    texts = texts + [
        '"open',
        "#hash",
        "\0",
        " padded ",
        "back\\",
        "null",
        "\\N",
        "﻿",
        "",
    ]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    output_dir = tmp_path_factory.mktemp("texts")
    write_tsv(spark.createDataFrame(rows, list(TEXTS_SCHEMA)), str(output_dir), "out")
    expected_lines = sorted("\t".join(map(str, row)) for row in rows)
    assert read_data_lines(output_dir / "out") == ("first\tid\tlast", expected_lines)
    assert_rows_equal(read_tsv(spark, str(output_dir / "out"), TEXTS_SCHEMA), rows)


def test_unwritable_rows_are_rejected_and_rerun_overwrites_outputs(
    spark, tmp_path, rejected
):
    unwritable_rows = [("a\tb", 1, ""), ("", 2, "a\nb"), (None, 3, "\r")]
    df = spark.createDataFrame(
        unwritable_rows + [(None, None, "x")], list(TEXTS_SCHEMA)
    )
    write_tsv(df, str(tmp_path), "out")
    assert read_data_lines(tmp_path / "out")[1] == ["\t\tx"]
    assert_rows_equal(rejected("out"), unwritable_rows)

    write_tsv(
        spark.createDataFrame([("new", 4, "")], list(TEXTS_SCHEMA)),
        str(tmp_path),
        "out",
    )
    assert read_data_lines(tmp_path / "out")[1] == ["new\t4\t"]
    assert rejected("out").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_sort_order_is_preserved_across_part_files(spark, tmp_path):
    write_tsv(spark.range(200).repartition(3), str(tmp_path), "out", order_by=["id"])
    parts = [
        path.read_text().split()[1:]
        for path in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert len(parts) > 1 and [int(line) for part in parts for line in part] == list(
        range(200)
    )


def test_files_without_a_header_are_read_by_position(spark, tmp_path):
    (tmp_path / "rows.tsv").write_text('"a\tx17\t\nb\t2\tc\n')
    df = read_tsv(spark, str(tmp_path), TEXTS_SCHEMA, header=False)
    assert_rows_equal(df, [('"a', None, ""), ("b", 2, "c")])


def test_externally_written_table_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "theirs.parquet")
    spark.range(3).write.parquet(path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3


def test_listing_files_are_parsed_with_per_file_headers(
    spark, delivery_dir, tmp_path, rejected
):
    listings_df = jobs.load_listing_files(spark, delivery_dir, str(tmp_path))
    columns = ("file_name", "id", "city", "zipcode", "latitude", "price", "description")
    duplicate_rows = [
        ("listings_a b.csv", 1, "Seattle", None, 10.005, 1250.0, '"see availability_30')
    ] * 2
    unique_rows = [
        ("listings_a b.csv", 2, "", None, None, None, " "),
        ("listings_b.csv", 1, "Tacoma", 2134, None, 10.0, None),
    ]
    assert_rows_equal(listings_df.select(*columns), duplicate_rows + unique_rows)
    reasons = [("listings_a b.csv", reason) for reason in ("bad_key", "short", "long")]
    assert_rows_equal(
        rejected("listings").drop("line"), reasons + [("listings_no_id.csv", "bad_key")]
    )


def test_header_is_found_when_file_spans_multiple_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    lines = ["city\tid"] + [f"Town\t{listing_id}" for listing_id in range(1_000)]
    (tmp_path / "listings_0.csv").write_text("\r\n".join(lines))
    listings_df = jobs.load_listing_files(spark, str(tmp_path))
    assert_rows_equal(
        listings_df.select("id", "city"),
        [(listing_id, "Town") for listing_id in range(1_000)],
    )


def test_directory_of_part_files_is_read_as_one_file(spark, tmp_path):
    (tmp_path / "listings_big").mkdir()
    for name, text in {
        "part-0": "city\tid\nA\t1",
        "part-1": "Bigger part\t2\nC\t3",
    }.items():
        (tmp_path / "listings_big" / name).write_text(text)
    listings_df = jobs.load_listing_files(spark, str(tmp_path)).select(
        "file_name", "id"
    )
    assert_rows_equal(
        listings_df, [("listings_big", listing_id) for listing_id in (1, 2, 3)]
    )
    assert jobs.load_review_files(spark, str(tmp_path)).isEmpty()


def test_calendar_is_partitioned_by_date(spark, delivery_dir, tmp_path, rejected):
    for _ in range(2):
        calendar_df = jobs.load_calendar_files(spark, delivery_dir, str(tmp_path))
    expected = [(1, datetime.date(2016, 12, 15), "f")] * 2 + [
        (2, datetime.date(2016, 2, 29), "")
    ]
    assert_rows_equal(calendar_df.drop("file_name"), expected)
    assert (tmp_path / "calendar.parquet" / "date=2016-12-15").is_dir()
    assert_rows_equal(
        rejected("calendar").groupBy("reason").count(), [("bad_key", 4), ("short", 1)]
    )


def test_load_review_files_preserves_raw_text(spark, delivery_dir):
    duplicate_rows = [(1, 11, datetime.date(2016, 1, 1), 5, "Ana", "")] * 2
    expected = [(1, 10, None, None, "", '"open quote \\')] + duplicate_rows
    assert_rows_equal(
        jobs.load_review_files(spark, delivery_dir).drop("file_name"), expected
    )


def test_load_label_files_preserves_all_labels(spark, delivery_dir):
    expected = [(1, "Centre", ""), (1, "", "Seattle"), (2, "", "")]
    assert_rows_equal(
        jobs.load_label_files(spark, delivery_dir).drop("file_name"), expected
    )


def test_delivery_audit_matches_export_file_audit(spark, delivery_dir, awkward_dir):
    audit_df = jobs.delivery_audit(spark, delivery_dir)
    assert_matches_sql(audit_df, awkward_dir, DEFINITIONS["export_file_audit"])


@pytest.mark.usefixtures("as_if_large")
def test_boundary_files(spark, delivery_dir, tmp_path, rejected):
    boundaries_df = jobs.load_boundary_files(
        spark, delivery_dir, str(tmp_path), "*.geojson"
    )
    expected = [
        ("B first+.geojson", 1, 0, "Çentre", None, 1, 1, 4, 20.0, 10.0, 20.008, 10.008),
        ("B first+.geojson", 3, 1, None, None, 1, 1, 0, None, None, None, None),
        ("a%20.geojson", 0, 2, "North", "G", 2, 3, 12, 5.0, 5.0, 20.02, 10.02),
    ]
    assert_rows_equal(boundaries_df, expected)
    stored_row = (
        read_table(spark, str(tmp_path), "boundaries").filter("feature_idx = 0").first()
    )
    assert stored_row.coordinates == [[awkward.square(20, 10, 0.008)]]
    malformed = ("cut", "not_a_list", "quotes", "trailing", "wrapped")
    expected_rejects = [
        (f"{name}.geojson", None, "malformed_file") for name in malformed
    ]
    expected_rejects += [
        ("B first+.geojson", index, "not_a_polygon") for index in (0, 2)
    ]
    assert_rows_equal(rejected("boundaries"), expected_rejects)


def test_boundary_files_skipped_by_spark_are_reported(spark, tmp_path, rejected):
    input_dir = tmp_path / "in"
    valid_geojson = awkward.boundary_files()["a%20.geojson"]
    input_dir.mkdir()
    contents = {
        "a.geojson": valid_geojson,
        "_under.geojson": valid_geojson,
        "zero.geojson": "",
        "_SUCCESS": "",
    }
    for name, content in contents.items():
        (input_dir / name).write_text(content)
    assert jobs.load_boundary_files(spark, str(input_dir), str(tmp_path)).count() == 1
    expected = [
        ("_under.geojson", None, "hidden_file"),
        ("zero.geojson", None, "empty_file"),
    ]
    assert_rows_equal(rejected("boundaries"), expected)


@pytest.fixture
def small_delivery(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("small")
    files = {
        "listings_1.csv": [
            "id|latitude|longitude|room_type|price|amenities|description",
            "1|10.01|20.01|Room|$80|{TV,Gym}|sea view sea",
            "2|10.01|20.01|Room|$70|{TV}|sea garden",
            "1|0|0|Room|$1|{}|later",
        ],
        "listings_2.csv": ["description|id", "last|1"],
        "calendar_1.csv": ["2|2016-12-15|t", "2|2016-12-15|t", "9|2016-12-15|t"],
        "reviews_1.csv": ["1|5||||fine", "2|5||||fine", "1|5||||fine", "1|5||||other"],
        "labels_1.csv": ["1|Shore|", "2|Shore"],
        "labels_2.csv": [
            "id|neighbourhood",
            "1|Shore",
            "1|Shore",
            "1|",
            "9|Shore",
            "x|Shore",
        ],
        "areas.json": [awkward.boundary_files()["a%20.geojson"]],
    }
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines).replace("|", "\t"))
    return str(input_dir)


def test_downstream_jobs_run_on_imported_delivery(
    spark, small_delivery, tmp_path, rejected
):
    data_dir = str(tmp_path)
    imported_df = jobs.import_delivery(spark, small_delivery, data_dir)
    expected = [(1, 80.0, 2, 0, 2, 1, "North"), (2, 70.0, 0, 2, 0, 0, "North")]
    assert_rows_equal(
        imported_df.select("id", "price", *imported_df.columns[-5:]), expected
    )
    expected_rejects = [(f"listings_{number}.csv", "repeated_id") for number in (1, 2)]
    assert_rows_equal(rejected("listings").drop("line"), expected_rejects)
    assert_rows_equal(
        rejected("reviews").drop("line"), [("reviews_1.csv", "conflicting_id")] * 2
    )

    assert_rows_equal(
        assign_neighbourhoods(spark, data_dir), [(1, "North", None), (2, "North", None)]
    )
    request = (1, datetime.date(2016, 12, 15), 0, 1, 5)
    assert_rows_equal(
        alternative_listings(spark, data_dir, None, *request),
        [(0, 1, 2, None, 1, 0.0, 70.0)],
    )
    expected_terms = [(0, 1, "garden", 1.0), (0, 2, "sea", 0.5)]
    assert_rows_equal(
        keywords.requested_keywords(spark, data_dir, flag="-l", target="2"),
        expected_terms,
    )


def test_keywords_are_computed_directly_from_membership_files(
    spark, small_delivery, tmp_path, rejected
):
    shore_rows = [
        ("Shore", 1, "sea", 0.6),
        ("Shore", 2, "garden", 0.4),
        ("Shore", 3, "view", 0.4),
    ]
    unnamed_rows = [("", 1, "sea", 2 / 3), ("", 2, "view", 2 / 3)]
    assert_rows_equal(
        keywords.keywords_from_files(spark, small_delivery, str(tmp_path)),
        shore_rows + unnamed_rows,
    )
    assert_rows_equal(
        rejected("membership").select("reason"), [("bad_key",), ("long",)]
    )
    assert_rows_equal(
        keywords.keywords_from_files(spark, small_delivery, None, "-n", ""),
        unnamed_rows,
    )
    top_keyword_df = keywords.keywords_from_files(
        spark, small_delivery, None, "-l", "2", k=1
    )
    assert_rows_equal(top_keyword_df, [(2, 1, "garden", 1.0)])


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (alternative_listings, "alternatives"),
        (keywords.tfidf_document, "listing_keywords"),
        (keywords.tfidf_group, "neighbourhood_keywords"),
        (keywords.requested_keywords, "keywords"),
    ],
)
def test_exported_rankings_read_back_in_rank_order(
    spark, small_dir, tmp_path, job, name
):
    result_df = job(spark, small_dir, str(tmp_path))
    assert_rows_equal(
        read_tsv(spark, str(tmp_path / name), dict(result_df.dtypes)),
        result_df.fillna("").collect(),
    )
    for path in (tmp_path / name).glob("part-*"):
        rows = [
            line.split("\t") for line in path.read_bytes().decode().split("\n")[1:-1]
        ]
        for _, target_rows in groupby(rows, lambda fields: fields[0]):
            ranks = [int(fields[1]) for fields in target_rows]
            assert ranks == list(range(1, len(ranks) + 1))


def test_map_files_contain_each_feature_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(geojson, "FEATURES_PER_FILE", 2)
    for _ in range(2):
        rows = sorted(neighbourhood_map(spark, awkward_dir, str(tmp_path)).collect())
    files = [
        json.loads(path.read_text())
        for path in tmp_path.glob("neighbourhood_map/*.geojson")
    ]
    assert len(files) > 1 and {file["type"] for file in files} == {"FeatureCollection"}
    features = [feature for file in files for feature in file["features"]]
    features.sort(key=lambda feature: feature["properties"]["feature_idx"])
    assert [feature["properties"] for feature in features] == [
        row.asDict() for row in rows
    ]
    geometries = [feature["geometry"] for feature in features]
    rings = [
        ring
        for geometry in geometries
        if geometry
        for polygon in geometry["coordinates"]
        for ring in polygon
    ]
    assert None in geometries and rings and all(ring[0] == ring[-1] for ring in rings)
