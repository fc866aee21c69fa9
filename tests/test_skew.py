"""Joins and rankings return complete results and distribute hot keys across partitions."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import broadcasts, joins
from lodgelens.operators.ranking import SLICE_COLUMN, range_slice, running_total, top_k
from lodgelens.plans.alternatives import search
from lodgelens.plans.alternatives.jobs import alternative_listings
from lodgelens.plans.keywords.jobs import tfidf_document
from tests.comparing import (
    DEFINITIONS,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)

N_ROWS = 3_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has two thirds of the rows and some keys are null."""
    return spark.range(N_ROWS).selectExpr(
        "id", "if(id % 3 > 0, 0, nullif(id % 50, 1)) AS key"
    )


def max_partition_fraction(df, partition_col):
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0] / N_ROWS


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(60).selectExpr("int(id % 30) AS key", "id AS detail")
    salted = joins.salted_join(skewed, lookup, ["key"], how)
    assert_rows_equal(
        salted,
        collect_sorted_rows(skewed.join(lookup, "key", how).select(*salted.columns)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_splits_hot_key(spark, skewed):
    lookup = spark.range(50).toDF("key")
    partition_id = F.spark_partition_id()
    assert (
        max_partition_fraction(
            skewed.join(lookup, "key").withColumn("task", partition_id), "task"
        )
        > 0.66
    )
    salted = joins.salted_join(skewed, lookup, ["key"]).withColumn("task", partition_id)
    assert max_partition_fraction(salted, "task") < 0.4


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_beyond_salting_limit_are_still_joined(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    lookup = spark.range(50).toDF("key")
    salted = joins.salted_join(skewed, lookup, ["key"], rows_per_shard=3)
    assert_rows_equal(salted, collect_sorted_rows(skewed.dropna()))


def test_fits_broadcast_checks_measured_size(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "BROADCAST_LIMIT_BYTES", 10_000)
    assert broadcasts.fits_broadcast(spark.range(100))
    assert not broadcasts.fits_broadcast(spark.range(1_000))
    nested = spark.range(1).selectExpr(
        "array(NULL, struct(repeat('x', 10000) AS text)) AS deep"
    )
    assert not broadcasts.fits_broadcast(nested)


def test_lower_bound_pruning_preserves_results(spark, small_dir, monkeypatch):
    monkeypatch.setattr(search, "FLOORS_PAY_ABOVE", 0)
    actual = alternative_listings(spark, small_dir)
    assert_matches_sql(actual, small_dir, DEFINITIONS["alternative_listings"])


def test_tfidf_is_exact_when_only_common_terms_are_broadcast(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(broadcasts, "BROADCAST_LIMIT_BYTES", 20_000)
    assert_matches_sql(
        tfidf_document(spark, small_dir), small_dir, DEFINITIONS["tfidf_document"]
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_range_slices(skewed):
    assert (
        max_partition_fraction(range_slice(skewed, ["key"], ["id"]), SLICE_COLUMN) < 0.4
    )
    ids_by_key = {}
    for row_id, key in sorted(skewed.collect(), reverse=True):
        ids_by_key.setdefault(key, []).append(row_id)
    expected = [
        (row_id, key, total)
        for key, row_ids in ids_by_key.items()
        for row_id, total in zip(row_ids, accumulate(row_ids))
    ]
    assert_rows_equal(
        running_total(skewed, ["key"], [F.desc("id")], "total", weight="id"), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_top_k_is_consistent_for_large_and_small_k(skewed):
    ranked = top_k(skewed, ["key"], ["id"], 1_500)
    assert ranked.filter("key = 0").count() == 1_500
    assert_rows_equal(
        ranked.filter("rank <= 5"),
        collect_sorted_rows(top_k(skewed, ["key"], ["id"], 5)),
    )
