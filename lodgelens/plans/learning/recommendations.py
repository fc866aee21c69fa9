"""Popularity-based listing recommendations, assuming guests tend to revisit the same cities.

A guest's next booking is modelled as a mixture. They choose a popularity ranking (``chart``),
either the global one or that of a city they have booked in, and then a listing in proportion to its
share of that ranking's guests. Only the top listings of each ranking are therefore candidates,
which avoids scoring each guest against all listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import top_k
from lodgelens.plans.market.guests import guest_listing_pairs
from lodgelens.workspace import materialize

GLOBAL_POPULARITY_WEIGHT = 0.2
"""The weight of the global ranking, where booking a listing with no other guests has weight 1."""
_GLOBAL_CHART = "world"
_PAGE_SIZE = 200


def recommend(listings: DataFrame, bookings: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` listings for each guest, among those booked only by other guests."""
    pairs = guest_listing_pairs(bookings, listings, "city")
    pairs = materialize(
        pairs.withColumn("chart", F.concat_ws(":", F.lit("city"), "city"))
    )
    popularity = materialize(
        pairs.groupBy("listing_id", "chart").agg(F.count("*").alias("guests"))
    )
    interests = materialize(_guest_interests(pairs, popularity))
    max_booked = interests.agg(F.max("booked")).first()[0] or 0
    rankings = materialize(_popularity_charts(popularity, k + max_booked))
    scores = (
        lookup_join(_candidate_ranks(interests, k), rankings, ["chart", "rank"])
        .groupBy("reviewer_id", "listing_id")
        .agg(
            F.max(F.expr("interest * city_share") + F.col("world_chance")).alias(
                "chance"
            )
        )
        .join(pairs, ["reviewer_id", "listing_id"], "anti")
    )
    top_listings = top_k(scores, ["reviewer_id"], [F.desc("chance"), "listing_id"], k)
    return top_listings.select("reviewer_id", "rank", "listing_id")


def _explode_local_and_global() -> Column:
    return F.explode(F.array("chart", F.lit(_GLOBAL_CHART)))


def _guest_interests(pairs: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the ``interest`` weight and ``booked`` listing count per guest and ranking."""
    # Down-weight popular listings, which are a weak signal of a guest's location preference.
    affinity = F.round(F.sum(1 / F.sqrt("guests")), 9)
    interest = F.when(
        F.col("chart") == _GLOBAL_CHART, GLOBAL_POPULARITY_WEIGHT
    ).otherwise(affinity)
    return (
        lookup_join(pairs, popularity.drop("chart"), ["listing_id"])
        .withColumn("chart", _explode_local_and_global())
        .groupBy("reviewer_id", "chart")
        .agg(interest.alias("interest"), F.count("*").alias("booked"))
    )


def _candidate_ranks(interests: DataFrame, k: int) -> DataFrame:
    """Explode each interest into enough ``rank`` rows to cover ``k`` listings new to the guest.

    Guests with many bookings need many ranks, so ranks are repartitioned in pages to avoid skew.
    """
    page_starts = F.expr(f"sequence(1, last, {_PAGE_SIZE})")
    return (
        interests.withColumn("last", F.col("booked").cast("int") + k)
        .withColumn("first", F.explode(page_starts))
        .repartition("reviewer_id", "first")
        .withColumn(
            "rank",
            F.explode(
                F.expr(f"sequence(first, least(first + {_PAGE_SIZE} - 1, last))")
            ),
        )
    )


def _popularity_charts(popularity: DataFrame, max_rank: int) -> DataFrame:
    """Return the top listings of each ranking with their ``rank`` and score components.

    Every row has a ``world_chance``, regardless of the listing's global rank. In the global ranking
    ``city_share`` is 0: for a guest who has booked in the listing's city, the city ranking already
    supplies the listing if it can score high enough to be recommended.
    """
    (n_pairs,) = popularity.agg(F.sum("guests")).first()
    entries = popularity.withColumn("chart", _explode_local_and_global())
    totals = entries.groupBy("chart").agg(F.sum("guests").alias("total"))
    top_listings = top_k(entries, ["chart"], [F.desc("guests"), "listing_id"], max_rank)
    return lookup_join(top_listings, totals, ["chart"]).select(
        *("chart", "rank", "listing_id"),
        F.when(F.col("chart") == _GLOBAL_CHART, 0)
        .otherwise(F.expr("guests / total"))
        .alias("city_share"),
        (GLOBAL_POPULARITY_WEIGHT * (F.col("guests") / n_pairs)).alias("world_chance"),
    )
