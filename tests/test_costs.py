"""Tests that execution cost scales with input size and expensive steps are not recomputed."""

import datetime
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelens.functions.sphere import POSITION
from lodgelens.operators.cooccurrence import top_cooccurring_items
from lodgelens.operators.nearest import nearest_points
from lodgelens.operators.radius import radius_join
from lodgelens.plans.alternatives import jobs as alternatives
from lodgelens.plans.alternatives.related import similar_descriptions
from lodgelens.plans.deliveries.jobs import import_delivery
from lodgelens.plans.neighbourhoods.assignment import read_assignments
from lodgelens.plans.reports.jobs import market_report
from lodgelens.streaming import supply
from tests import awkward, brute_force
from tests.comparing import DEFINITIONS, assert_matches_sql
from tests.metrics import capture_operator_metrics, count_output_rows

DAY = datetime.date(2016, 12, 15)


def write_similar_listings(data_dir, n_listings, step_degrees=0.0):
    """Write near-identical available listings, each with a request for five alternatives."""
    base_listing = {
        "latitude": 10.0,
        "room_type": "Room",
        "price": "$50",
        "amenities": "{TV,Gym}",
    }
    base_request = {"date": DAY, "price_pct": 0.0, "radius_km": 1.0, "n": 5}
    ids = range(n_listings)
    tables = {
        "listings": [
            {**base_listing, "id": n, "name": f"U{n}", "longitude": n * step_degrees}
            for n in ids
        ],
        "calendar": [{"listing_id": n, "date": DAY, "available": "t"} for n in ids],
        "stay_requests": [
            {**base_request, "request_id": n, "listing_id": n, "price_pct": n}
            for n in ids
        ],
    }
    return awkward.write_folder(data_dir, tables)


@pytest.mark.parametrize(("step_degrees", "rows_per_unit"), [(0.0, 5), (1e-6, 200)])
def test_similar_listings_avoid_all_pairs_scoring(
    spark, tmp_path, step_degrees, rows_per_unit
):
    data_dir = write_similar_listings(tmp_path, 1000, step_degrees)
    with capture_operator_metrics(spark, "Join") as joins:
        result_df = alternatives.alternative_listings(spark, data_dir)
    assert 0 < count_output_rows(joins, "ASIN") <= 1000 * rows_per_unit
    assert_matches_sql(result_df, data_dir, DEFINITIONS["alternative_listings"])


def test_unanswered_requests_joins_one_candidate_per_location(spark, tmp_path):
    with capture_operator_metrics(spark, "Join") as joins:
        assert (
            alternatives.unanswered_requests(
                spark, write_similar_listings(tmp_path, 1000)
            ).collect()
            == []
        )
    assert count_output_rows(joins, "ASIN") == 1000


@pytest.mark.usefixtures("as_if_large")
def test_radius_join_spreads_skewed_cell_across_partitions(spark):
    circles_df = spark.range(2000).selectExpr(
        "id", "10D centre_lat", "20D centre_lon", "1D radius_km"
    )
    point_df = spark.range(1).selectExpr("id + 10D AS latitude", "20D AS longitude")
    partition_sizes = (
        radius_join(circles_df, point_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_sizes) == 2000
        and max(n for _, n in partition_sizes) < 800
    )


def test_nearest_points_prunes_candidates_in_distant_cluster(spark):
    rng = np.random.default_rng(1)
    origin_coords = rng.uniform(0, 0.01, (2000, 2))
    cluster_coords = rng.uniform(0, 0.01, (2000, 2)) + [0.1, 0]
    origins_df, points_df = (
        spark.createDataFrame(
            [(n, *point) for n, point in enumerate(coords.tolist())],
            [id_col, *POSITION],
        )
        for id_col, coords in (("id", origin_coords), ("other_id", cluster_coords))
    )
    with capture_operator_metrics(spark, "Join") as joins:
        actual = sorted(
            nearest_points(origins_df, points_df, 7, ["other_id"])
            .select("id", "distance")
            .collect()
        )
    expected = np.sort(brute_force.distances_km(origin_coords, cluster_coords))[:, :7]
    assert [distance for _, distance in actual] == pytest.approx(
        expected.ravel(), abs=2e-6
    )
    assert count_output_rows(joins) < 2000 * 400


def test_item_pairs_of_large_baskets_are_not_materialized(spark):
    rng = random.Random(1)
    basket_items = [
        (item, basket) for basket in range(40) for item in rng.sample(range(600), 150)
    ]
    with capture_operator_metrics(spark, "InsertInto") as writes:
        assert (
            top_cooccurring_items(
                spark.createDataFrame(basket_items, ["item", "basket"]), 5
            ).count()
            == 3000
        )
    assert count_output_rows(writes) < 4 * len(basket_items)


def test_market_report_runs_spatial_join_once(spark, small_dir):
    with capture_operator_metrics(spark, "Join") as baseline_joins:
        read_assignments(spark, small_dir).collect()
    with capture_operator_metrics(spark, "Join") as joins:
        market_report(spark, small_dir)
    assert (
        count_output_rows(joins, "_level")
        == count_output_rows(baseline_joins, "_level")
        > 0
    )


def test_text_similarity_row_count_scales_linearly_with_uniform_terms(spark):
    def count_intermediate_rows(n_docs):
        rng = random.Random(n_docs)
        docs = [rng.sample(range(800), 40) for _ in range(n_docs)]
        rows = [(n, "Town", " ".join(map(str, doc))) for n, doc in enumerate(docs)]
        listings_df = spark.createDataFrame(
            rows, "id bigint, city string, description string"
        )
        with capture_operator_metrics(spark, "Join|Aggregate|Generate") as operators:
            actual = sorted(similar_descriptions(listings_df).collect())

        doc_freq = Counter(term for doc in docs for term in doc)
        similarities = brute_force.cosine_similarity_matrix(
            [{term: 1 / doc_freq[term] for term in doc} for doc in docs]
        )
        np.fill_diagonal(similarities, 0)
        expected = pytest.approx(np.sort(similarities)[:, :-6:-1].ravel(), rel=1e-9)
        assert [row.similarity for row in actual] == expected
        assert [similarities[row.id, row.other_id] for row in actual] == expected
        return count_output_rows(operators)

    assert count_intermediate_rows(2000) < 2.1 * count_intermediate_rows(1000)


def test_import_delivery_scans_each_line_once(spark, tmp_path):
    for name, lines in awkward.delivery().items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with capture_operator_metrics(spark, "Scan text") as scans:
        import_delivery(spark, str(tmp_path)).collect()
    assert count_output_rows(scans) == sum(map(len, awkward.delivery().values()))


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (supply.stream_availability, "calendar_updates"),
        (supply.stream_neighbourhood_supply, "listing_updates"),
    ],
)
def test_small_batch_avoids_full_store_scan(spark, tmp_path, stream, table):
    def make_update(listing_id, version):
        listing = {
            "id": listing_id,
            "city": f"Town {listing_id // 10}",
            "price": str(listing_id + version),
        }
        calendar_entry = {
            "listing_id": listing_id,
            "date": DAY,
            "available": "tf"[version],
        }
        version_fields = {
            "update_id": version,
            "scraped_at": datetime.datetime(2016, 12, 1),
        }
        return {**listing, **calendar_entry, **version_fields, "removed": False}

    for name in ("listings", "boundaries"):
        awkward.write_table(tmp_path / f"{name}.parquet", name, [])
    for version, batch_size in enumerate([100_000, 5]):
        rows = [make_update(listing_id, version) for listing_id in range(batch_size)]
        awkward.write_table(
            tmp_path / f"{table}.parquet" / f"{version}.parquet", table, rows
        )
        with capture_operator_metrics(spark, "Scan parquet") as scans:
            stream(spark, str(tmp_path), str(tmp_path / "state"))
    assert count_output_rows(scans) < 30_000
