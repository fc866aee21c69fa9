"""Resampling of a corpus to target domain weights, using soft domain membership.

A document with n tokens, membership p in a domain and sampling rate r contributes an expected
r * n * p tokens to that domain. The rates are fitted by non-negative least squares so that these
totals meet the targets. Each step of the projected gradient descent runs one aggregation over all
documents and collects only one total per domain to the driver.

Errors are weighted by the inverse of a domain's token count, and rate changes by a document's token
count. With this scaling the gradient has a Lipschitz constant of 1, so the step size needs no tuning.
Momentum follows Beck and Teboulle, "A fast iterative shrinkage-thresholding algorithm", 2009.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.domains import DomainModel, domain_posteriors
from lodgelens.llm.storage import store, stored_result

TOLERANCE = 1e-5
"""Allowed error in a domain's expected token count, as a fraction of the total token budget."""

MAX_STEPS = 200
_STEPS_PER_TABLE = 8
_SAMPLING_BUCKETS = 2**40


def plan_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document to meet the target domain ``weights``.

    Returns one row per ``doc_id`` with ``n_tokens``, ``posteriors`` by domain, the fitted ``rate``,
    and ``n_copies``: the rate stochastically rounded using a hash of the id and seed. Duplicate
    rows count once, and rows with a null ``doc_id`` are dropped. See ``fit_rates`` for the targets.
    """
    rates = fit_rates(
        domain_posteriors(docs, model), model.domains, weights, total_tokens
    )
    uniform_draw = (
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS
    )
    domains = F.lit(model.domains).cast("array<string>")
    return rates.select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).cast("int").alias("n_copies"),
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document ``n_copies`` times, with all columns and a 1-based ``copy`` index.

    Any existing ``copy`` column is overwritten. Input rows are deduplicated by ``doc_id``.
    """
    doc_structs = docs.select("doc_id", F.struct("*").alias("doc"))
    return (
        doc_structs.join(
            plan.filter("n_copies > 0").select("doc_id", "n_copies"), "doc_id"
        )
        .dropDuplicates(["doc_id"])
        .select("doc", F.explode(F.sequence(F.lit(1), "n_copies")).alias("copy"))
        .select(F.col("doc").withField("copy", F.col("copy")).alias("doc"))
        .select("doc.*")
    )


@stored_result
def fit_rates(
    members: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
) -> DataFrame:
    """Fit a sampling ``rate`` per row of ``doc_id``, ``n_tokens`` and domain ``posteriors``.

    ``total_tokens`` (by default the corpus total) is split across ``domains`` in proportion to
    their weights. A domain with no weight gets a target of zero, and the weight of a domain with no
    tokens is redistributed. If no weighted domain has tokens, every rate is 1. Infeasible targets
    are approximated as closely as possible. Documents with equal posteriors get equal rates.
    """
    if any(not weight >= 0 for weight in weights.values()):
        raise ValueError("Weights can't be negative.")
    columns = ["doc_id", "n_tokens", "posteriors"]
    rates = store(members.selectExpr(*columns, "1D AS rate", "1D AS ahead"))
    available_tokens = _expected_tokens(rates, len(domains))
    effective_weights = [
        weights.get(domain, 0) * (tokens >= 1)
        for domain, tokens in zip(domains, available_tokens)
    ]
    if not any(effective_weights):
        return rates.drop("ahead")
    budget = sum(available_tokens) if total_tokens is None else total_tokens
    targets = [budget * weight / sum(effective_weights) for weight in effective_weights]

    # ``ahead`` holds the momentum lookahead rates, at which the next gradient is evaluated.
    totals = lookahead_totals = available_tokens
    for step in range(MAX_STEPS):
        residuals = [
            (a - t) / max(s, 1)
            for a, t, s in zip(lookahead_totals, targets, available_tokens)
        ]
        momentum = step / (step + 3)
        next_rate = F.greatest(
            F.col("ahead") - _dot("posteriors", residuals), F.lit(0.0)
        )
        rates = rates.select(
            *columns, F.col("rate").alias("before"), next_rate.alias("rate")
        )
        rates = rates.selectExpr(
            *columns, "rate", f"rate + {momentum}D * (rate - before) AS ahead"
        )
        if (step + 1) % _STEPS_PER_TABLE == 0:
            rates = store(rates)
        prev_totals, totals = totals, _expected_tokens(rates, len(domains))
        converged = (
            max(
                _max_abs_diff(totals, prev_totals),
                _max_abs_diff(totals, lookahead_totals),
            )
            <= TOLERANCE**1.5 * budget
        )
        if converged or _max_abs_diff(totals, targets) <= TOLERANCE * budget:
            break
        lookahead_totals = [
            cur + momentum * (cur - prev) for cur, prev in zip(totals, prev_totals)
        ]
    else:
        max_error = _max_abs_diff(totals, targets)
        warnings.warn(
            f"After {MAX_STEPS} steps a target is missed by {max_error:.0f} tokens."
        )
    return rates.drop("ahead")


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    sampled_tokens = F.col("rate") * F.col("n_tokens")
    totals = (
        F.zeroifnull(F.sum(sampled_tokens * F.col("posteriors")[i]))
        for i in range(n_domains)
    )
    return list(rates.agg(*totals).first()) if n_domains else []


def _dot(vector_col: str, factors: Sequence[float]) -> Column:
    return sum(F.col(vector_col)[i] * factor for i, factor in enumerate(factors))


def _max_abs_diff(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
