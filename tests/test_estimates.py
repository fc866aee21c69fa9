"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgelens.operators.sampling import sample_with_replacement
from lodgelens.plans.keywords.jobs import approx_frequent_terms
from lodgelens.plans.listings.jobs import approx_distinct_counts, sample_listings
from lodgelens.plans.market.jobs import approx_guest_reach, approx_price_quantiles
from tests.comparing import DEFINITIONS, run_query, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data_dir):
    exact = dict(run_query(data_dir, DEFINITIONS["distinct_counts"]))
    estimates = dict(approx_distinct_counts(spark, data_dir).collect())
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_guest_reach(spark, data_dir, tmp_path):
    query = """
        SELECT city, year(date), count(DISTINCT reviewer_id)
        FROM reviews JOIN listings l ON l.id = listing_id
        WHERE city IS NOT NULL AND date IS NOT NULL AND reviewer_id IS NOT NULL
        GROUP BY ROLLUP (city, year(date))"""
    exact = {row[:2]: row[2] for row in run_query(data_dir, query)}
    reach_df = approx_guest_reach(spark, data_dir, str(tmp_path))
    assert {row[:2]: row[2] for row in reach_df.collect()} == pytest.approx(
        exact, rel=0.05, abs=2
    )
    assert all("guest_sketches" in path for path in reach_df.inputFiles())


def test_price_quantiles(spark, data_dir):
    query = f"""
        SELECT city, room_type, list(price ORDER BY price) FROM ({DEFINITIONS["clean_listings"]})
        WHERE city IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""
    prices_by_group = {row[:2]: row[2] for row in run_query(data_dir, query)}
    for city, room_type, n, *estimates in approx_price_quantiles(
        spark, data_dir
    ).collect():
        prices = prices_by_group.pop((city, room_type))
        assert n == len(prices) and estimates == sorted(estimates)
        for q, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            min_rank = math.floor((q - 0.01) * n)
            max_rank = math.ceil((q + 0.01) * n)
            assert estimate in prices[max(min_rank - 1, 0) : max_rank]
    assert not prices_by_group


def test_frequent_terms(spark, data_dir):
    query = f"""
        WITH listings AS (SELECT row_number() OVER () AS id, comments AS description FROM reviews)
        SELECT term, df FROM ({DEFINITIONS["document_frequency"]})"""
    exact = dict(run_query(data_dir, query))
    total = sum(exact.values())
    estimates = dict(approx_frequent_terms(spark, data_dir).collect())
    assert estimates.keys() >= {
        term for term, doc_freq in exact.items() if doc_freq >= 0.001 * total
    }
    for term, estimate in estimates.items():
        assert exact[term] >= 0.0005 * total >= abs(estimate - exact[term])


def test_sample_returns_about_one_percent_of_rows_unchanged(spark, medium_dir):
    listings = set(
        run_query(medium_dir, "SELECT id, city, room_type, price FROM listings")
    )
    sample = collect_sorted_rows(sample_listings(spark, medium_dir))
    mean = len(listings) / 100
    assert set(sample) <= listings and abs(len(sample) - mean) <= 4 * math.sqrt(mean)


def test_sample_counts_are_poisson_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sample = collect_sorted_rows(sample_with_replacement(df, "id", 1.5, seed=1))
    shuffled_df = df.repartition(7).sortWithinPartitions(F.desc("id"))
    assert sample == collect_sorted_rows(
        sample_with_replacement(shuffled_df, "id", 1.5, seed=1)
    )
    assert sample != collect_sorted_rows(sample_with_replacement(df, "id", 1.5, seed=2))
    frequencies = Counter(Counter(sample).values())
    for n_draws in range(1, 6):
        mean = 20_000 * math.exp(-1.5) * 1.5**n_draws / math.factorial(n_draws)
        assert abs(frequencies[n_draws] - mean) <= 4 * math.sqrt(mean)
    assert sample_with_replacement(df, "id", 0, seed=1).isEmpty()
