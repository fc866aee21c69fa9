"""Diagnostics for requests that return no alternatives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.sphere import is_located
from lodgelens.operators.joins import lookup_join
from lodgelens.plans.alternatives.search import requests_with_alternatives


def unanswered_requests(
    listings: DataFrame, calendar: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each request that has no alternatives, with the first applicable ``reason``."""
    answered = requests_with_alternatives(listings, calendar, requests)
    anchors = listings.select(
        F.col("id").alias("listing_id"),
        F.coalesce(is_located(), F.lit(False)).alias("is_located"),
        F.col("price").isNotNull().alias("is_priced"),
        F.col("room_type").isNotNull().alias("is_typed"),
    )
    reason = """CASE
        WHEN (n >= 1 AND radius_km >= 0) IS NOT TRUE OR date IS NULL OR price_pct IS NULL
            THEN 'invalid_request'
        WHEN is_located IS NULL THEN 'unknown_listing'
        WHEN NOT is_located THEN 'no_position'
        WHEN NOT is_priced THEN 'no_price'
        WHEN NOT is_typed THEN 'no_room_type'
        ELSE 'nothing_on_offer' END AS reason"""
    enriched_requests = lookup_join(requests, anchors, ["listing_id"], "left")
    unanswered = enriched_requests.join(answered, "request_id", "anti")
    return unanswered.selectExpr("request_id", "listing_id", reason)
