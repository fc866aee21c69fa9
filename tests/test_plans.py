"""Check physical plans for performance problems that would not show up on small datasets."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from lodgelens.catalog import jobs
from lodgelens.operators.joins import repartition_if_small
from lodgelens.plans.alternatives import search
from lodgelens.plans.availability.occupancy import available_listings
from lodgelens.plans.keywords.extraction import listing_keywords
from lodgelens.plans.listings.cleaning import read_listings
from lodgelens.plans.neighbourhoods.assignment import read_assignments
from lodgelens.sources.tables import (
    create_single_row,
    read_table,
    table_path,
    write_table,
)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_scanned_columns(plan_text):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_scans_prune_columns_and_push_down_filters(spark, small_dir, plan):
    assert parse_scanned_columns(
        plan(jobs()["avg_price_by_city"](spark, small_dir))
    ) == {"city", "price"}
    assert "comments" not in parse_scanned_columns(
        plan(jobs()["top_spenders"](spark, small_dir))
    )
    assert "EqualTo(available,f)" in plan(
        jobs()["top_hosts_by_income"](spark, small_dir)
    )


def test_date_filter_prunes_calendar_partitions(spark, small_dir, tmp_path, plan):
    days = read_table(spark, small_dir, "calendar").filter("date < '2016-11-12'")
    write_table(days, table_path(str(tmp_path), "calendar"), ["date"])
    calendar = read_table(spark, str(tmp_path), "calendar")
    available = available_listings(
        read_listings(spark, small_dir), calendar, datetime.date(2016, 11, 9)
    )
    assert re.search(r"PartitionFilters: .*= 2016-11-09", plan(available))


@pytest.mark.parametrize("n_files", [1, 9])
def test_keywords_tokenize_once_without_shuffling_terms(
    spark, small_dir, tmp_path, plan, n_files
):
    listings = read_listings(spark, small_dir).repartition(n_files)
    plan_text = plan(
        listing_keywords(write_table(listings, table_path(str(tmp_path), "listings")))
    )
    assert plan_text.count("translate(") == 1
    (shuffle_input,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert re.findall(r"(\w+)#", shuffle_input) == ["id", "description"]


def test_assignment_with_few_boundaries_does_not_shuffle_listings(
    spark, small_dir, plan
):
    plan_text = plan(read_assignments(spark, small_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert shuffle_inputs and not any("city#" in columns for columns in shuffle_inputs)
    assert "coordinates" not in parse_scanned_columns(plan_text)


def test_repartitions_only_scans_with_too_few_splits(spark, small_dir, configure):
    listings = read_listings(spark, small_dir)
    assert repartition_if_small(listings) is not listings
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    assert repartition_if_small(listings) is listings


@pytest.mark.usefixtures("as_if_large")
def test_alternatives_apply_per_request_limits_before_shuffle(spark, small_dir, plan):
    calendar, requests = (
        read_table(spark, small_dir, name) for name in ("calendar", "stay_requests")
    )
    requests = requests.withColumn("n", F.expr("if(listing_id % 7 = 0, 1000, 5)"))
    plan_text = plan(
        search.alternative_listings(read_listings(spark, small_dir), calendar, requests)
    )
    assert set(re.findall(r"row_number\(\), (\d+), Partial", plan_text)) == {
        "5",
        "1000",
    }


def test_single_request_pushes_down_latitude_range(spark, small_dir, plan):
    listings = read_listings(spark, small_dir)
    calendar = read_table(spark, small_dir, "calendar")
    listing_id = listings.filter("latitude BETWEEN 40.5 AND 40.9").first().id
    request = create_single_row(
        spark, "stay_requests", (1, listing_id, datetime.date(2016, 12, 15), 30, 2, 5)
    )
    plan_text = plan(search.alternative_listings(listings, calendar, request))
    assert (
        "GreaterThanOrEqual(latitude,40." in plan_text
        and "LessThanOrEqual(latitude,40." in plan_text
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["radius_join", "point_in_polygon_join", "label_agreement"]
)
def test_spatial_joins_are_equi_joins_without_python_udfs(spark, small_dir, plan, name):
    plan_text = plan(jobs()[name](spark, small_dir))
    assert "SortMergeJoin" in plan_text and not re.search(
        "NestedLoop|Cartesian|Python", plan_text
    )
