"""TF-IDF keyword extraction for listings, neighbourhoods and reviews."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.functions.text import terms
from lodgelens.operators.broadcasts import broadcast_if_small
from lodgelens.operators.joins import (
    cluster_by,
    lookup_join,
    join_results,
    repartition_if_small,
)
from lodgelens.operators.profiling import merge_group
from lodgelens.operators.tfidf import (
    Vocabulary,
    keywords,
    pooled_term_counts,
    term_counts,
)
from lodgelens.workspace import materialize

LISTING_FLAG, NEIGHBOURHOOD_FLAG = "-l", "-n"
"""Flags that identify a request's target type."""

GroupText = Literal["concat", "first"]
"""Whether to concatenate a group's descriptions or use only the one with the lowest listing id."""


def descriptions(listings: DataFrame) -> DataFrame:
    """Select ``id`` and ``description``, repartitioning small inputs to use all cores."""
    return repartition_if_small(listings.select("id", "description"), "id")


def listing_keywords(
    listings: DataFrame, ids: Sequence[int] | None = None, k: int = 100
) -> DataFrame:
    """Return the top ``k`` terms per listing. IDF uses the full corpus even if ``ids`` is set."""
    targets = listings if ids is None else listings.filter(F.col("id").isin(*ids))
    # Ranking needs a shuffle by id. Do it first, as documents are far smaller than exploded terms.
    documents = cluster_by(targets.select("id", "description"), "id")
    counts = term_counts(documents, ["id"], "description")
    vocabulary = Vocabulary.of(
        listings, "description", None if ids is None else targets
    )
    return keywords(counts, ["id"], vocabulary, k)


def group_keywords(
    listings: DataFrame,
    members: DataFrame,
    k: int = 100,
    mode: GroupText = "concat",
    few: bool = False,
) -> DataFrame:
    """Return the top ``k`` terms per listing group. ``N`` and ``df`` count listings, not groups.

    ``members`` contains distinct rows of a listing ``id`` and the grouping keys. Set ``few`` when
    it is small, to compute document frequencies only for the terms that its listings contain.
    """
    keys = members.drop("id").columns
    if mode == "first":
        matched_members = members.join(listings, "id", "semi")
        members = matched_members.groupBy(*keys).agg(F.min("id").alias("id"))
    elif mode != "concat":
        raise ValueError(f"mode must be 'concat' or 'first', not {mode!r}.")
    targets = listings.join(members, "id", "semi") if few else None
    materialized_members, vocabulary = run_concurrently(
        listings.sparkSession,
        lambda: broadcast_if_small(materialize(members)),
        lambda: Vocabulary.of(listings, "description", targets),
    )
    documents = descriptions(listings).join(materialized_members, "id")
    return keywords(
        pooled_term_counts(documents, keys, "description"), keys, vocabulary, k
    )


def invalid_flag_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a null or unrecognized flag."""
    flag = F.col("flag")
    return requests.filter(flag.isNull() | ~flag.isin(LISTING_FLAG, NEIGHBOURHOOD_FLAG))


def requested_keywords(
    listings: DataFrame,
    labels: DataFrame,
    requests: DataFrame,
    k: int = 100,
    few: bool = False,
) -> DataFrame:
    """Return the top ``k`` terms per request, scoring each distinct target only once.

    A neighbourhood includes every listing with that name in ``labels``, regardless of city.
    """
    flag = F.col("flag")
    target = F.when(flag == LISTING_FLAG, F.col("listing_id").cast("string")).when(
        flag == NEIGHBOURHOOD_FLAG, F.col("neighbourhood")
    )
    valid_df = requests.select(
        "request_id", "flag", target.alias("target"), "listing_id"
    )
    valid_df = valid_df.filter(F.col("target").isNotNull())
    ids = valid_df.filter(flag == LISTING_FLAG).selectExpr(
        "flag", "target", "listing_id AS id"
    )
    names = (
        valid_df.filter(flag == NEIGHBOURHOOD_FLAG).select("flag", "target").distinct()
    )
    labelled = labels.selectExpr("neighbourhood AS target", "id").distinct()
    members = ids.distinct().unionByName(lookup_join(labelled, names, ["target"]))
    top_terms = group_keywords(listings, members, k, few=few)
    return join_results(valid_df, top_terms, ["flag", "target"]).select(
        "request_id", "rank", "term", "tf_idf"
    )


def review_keywords(reviews: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` terms per listing, treating its review comments as one document."""
    comments = reviews.select("id", "listing_id", "comments")
    counts = pooled_term_counts(comments, ["listing_id"], "comments", distinct=True)
    vocabulary = Vocabulary(
        materialize(counts.groupBy("term").agg(F.count("*").alias("df"))),
        reviews.select("listing_id").distinct().count(),
    )
    return keywords(counts, ["listing_id"], vocabulary, k)


def listings_with_terms(listings: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Count the whole-word occurrences of each search term in each description."""
    counts = term_counts(
        descriptions(listings), ["id"], "description", only=search_terms
    )
    return counts.select("term", "id", "occurrences")


def frequent_terms(reviews: DataFrame, min_share: float) -> DataFrame:
    """Find the terms that account for at least ``min_share`` of the total document frequency.

    Each task keeps a fixed-size frequent-items sketch, which avoids counting or shuffling the full
    vocabulary. A sketch of m items has an error of at most 3.5 / m of the total, and is sized to
    keep this below ``min_share / 4``. As a result there are no false negatives, and no term below
    ``min_share / 2`` is returned.
    """
    capacity = 2 ** math.ceil(math.log2(14 / min_share))
    max_terms = math.ceil(2 / min_share)
    comments = repartition_if_small(reviews.select("comments"))
    terms_df = comments.select(
        F.explode(F.array_distinct(terms(F.col("comments")))).alias("term")
    )
    return (
        terms_df.groupBy(merge_group())
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {capacity}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Spark fails when merging zero sketches. A constant key yields no group on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.expr("sum(n) total"),
        )
        .selectExpr(f"approx_top_k_estimate(sketch, {max_terms}) AS top", "total")
        .select(F.inline("top").alias("term", "approx_df"), "total")
        .filter(F.col("approx_df") >= F.col("total") * (0.75 * min_share))
        .drop("total")
    )
