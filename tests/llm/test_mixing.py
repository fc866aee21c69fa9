"""Tests for domain posteriors and the sampling rates fitted to a target domain mixture."""

import random

import numpy as np
import pytest

from lodgelens.llm import jobs, recipe
from lodgelens.llm.domains import fit_domains
from lodgelens.llm.mixing import apply_mixture, fit_rates, plan_mixture
from lodgelens.llm.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, domain string"


def fit_rates_and_shares(spark, token_counts, posteriors, weights):
    """Return the sampling rates and each domain's expected share of the original token count."""
    rows = [
        (n, size, list(map(float, p)))
        for n, (size, p) in enumerate(zip(token_counts, posteriors))
    ]
    posteriors_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posteriors array<double>"
    )
    rates = np.array(
        [
            row.rate
            for row in sorted(
                fit_rates(posteriors_df, list(weights), weights).collect()
            )
        ]
    )
    return rates, (rates * token_counts) @ np.array(posteriors) / sum(token_counts)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [generate_words(rng, 60, "ab"[n % 2], 20) for n in range(20)]
    )
    labels = [(n, "ab"[n % 2]) for n in range(20)] + [(0, None), (None, "c"), (99, "c")]
    return fit_domains(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_job_classifies_languages_and_meets_target_weights(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    rows = jobs.mixture_plan(spark, small_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert (
        np.mean([max(r.posteriors, key=r.posteriors.get) == r.lang for r in rows]) > 0.9
    )
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, weight in recipe.DOMAIN_WEIGHTS.items():
        shares = np.array(
            [row.n_tokens * row.posteriors[domain] / total_tokens for row in rows]
        )
        assert shares @ [row.rate for row in rows] == pytest.approx(weight, abs=2e-5)
        assert shares @ [row.n_copies for row in rows] == pytest.approx(
            weight, abs=0.05
        )
    assert all(abs(row.n_copies - row.rate) < 1 for row in rows)


def test_rates_stay_nonnegative_when_unconstrained_fit_is_negative(spark):
    rng = np.random.default_rng(2)
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    token_counts = rng.integers(1, 500, 300).tolist()
    posteriors = rng.dirichlet([0.7] * 3, 300)
    rates, shares = fit_rates_and_shares(spark, token_counts, posteriors, weights)
    assert shares == pytest.approx(list(weights.values()), abs=2e-5)
    domain_tokens = posteriors.T * token_counts
    residual = np.array(list(weights.values())) * sum(token_counts) - domain_tokens.sum(
        axis=1
    )
    unconstrained_rates = 1 + posteriors @ np.linalg.solve(
        domain_tokens @ posteriors, residual
    )
    assert unconstrained_rates.min() < -0.1 and rates.min() >= 0


def test_infeasible_targets_give_least_squares_fit(spark):
    rates, _ = fit_rates_and_shares(
        spark, [10, 10], [[0.8, 0.2], [0.2, 0.8]], {"a": 1, "b": 0}
    )
    assert rates == pytest.approx([20 * 8 / (8**2 + 2**2), 0], abs=1e-3)


def test_handles_mixed_domain_and_edge_case_documents(spark, model):
    rows = [(1, "a1 a2 a3 a4")] * 2 + [
        (2, "b1 " * 100_000),
        (3, "a1 b1 a2 b2"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, "a1")], DOCUMENTS_SCHEMA),
        "copy",
        "rate",
        "doc",
    )
    plan = plan_mixture(docs, model, {"b": 1, "absent": 5}, total_tokens=300_000)
    plan_by_id = {row.doc_id: row for row in plan.collect()}
    assert [plan_by_id[n].n_tokens for n in sorted(plan_by_id)] == [4, 100_000, 4, 0, 0]
    assert (
        plan_by_id[1].posteriors["a"] > 0.99
        and 0.3 < plan_by_id[3].posteriors["a"] < 0.7
    )
    assert plan_by_id[4].posteriors == {"a": 0.5, "b": 0.5}
    sampled_df = (
        apply_mixture(docs.union(docs), plan).filter("doc_id <= 2").drop("text")
    )
    assert_rows_equal(
        sampled_df, [(2, copy, "mine", "mine", "mine") for copy in (1, 2, 3)]
    )


def test_empty_documents_or_labels(spark, model):
    assert plan_mixture(documents(spark, []), model, {"a": 1}).collect() == []
    docs = documents(spark, ["some words"])
    empty_model = fit_domains(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert_rows_equal(plan_mixture(docs, empty_model, {"a": 1}), [(0, 2, {}, 1.0, 1)])
