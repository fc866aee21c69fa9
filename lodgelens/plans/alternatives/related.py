"""Listings related by location and price, description similarity or shared guests."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from lodgelens.filesystem import input_bytes
from lodgelens.operators.cooccurrence import top_cooccurring_items
from lodgelens.operators.joins import count_tasks
from lodgelens.operators.pagerank import bipartite_pagerank
from lodgelens.operators.proximity import LinkCriteria, linked_clusters
from lodgelens.operators.similarity import top_k_similar
from lodgelens.operators.tfidf import Vocabulary, term_counts
from lodgelens.plans.maps.prices import comparable_listings
from lodgelens.plans.market.cities import filter_by_city
from lodgelens.plans.market.guests import guest_listing_pairs
from lodgelens.workspace import materialize

_FILE_BYTES_PER_TASK = 16 * 2**20
"""Input bytes per task. Each task sorts its exploded terms, which are about 30x the file size."""


def substitute_markets(
    listings: DataFrame, radius_km: float = 0.5, max_pct: int = 30
) -> DataFrame:
    """Assign each comparable listing to a market: a connected component of substitutes.

    Two listings are substitutes if they share a room type, are within the radius of each other, and
    the higher price exceeds the lower by at most ``max_pct`` percent.
    """
    if radius_km <= 0 or max_pct <= 0:
        raise ValueError("The radius and the percentage must be positive.")
    criteria = LinkCriteria(
        radius_km, ["room_type"], "price", 1 + Fraction(max_pct, 100)
    )
    return linked_clusters(comparable_listings(listings), criteria).selectExpr(
        "id", "cluster_id AS market_id", "cluster_size AS market_size"
    )


def similar_descriptions(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return each listing's top ``k`` matches in the same city by description similarity."""
    # Repartition by id before tokenizing: text is much cheaper to shuffle than its exploded terms.
    n_tasks = count_tasks(listings, input_bytes(listings) / _FILE_BYTES_PER_TASK)
    documents = listings.select("id", "city", "description").repartition(n_tasks, "id")
    counts = term_counts(filter_by_city(documents), ["id", "city"], "description")
    counts = Vocabulary.of(listings, "description").attach(counts)
    return top_k_similar(counts.withColumnRenamed("city", "group"), k)


def also_booked(listings: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """For each listing, return the top ``k`` other listings by number of shared guests."""
    basket_items = guest_listing_pairs(reviews, listings).selectExpr(
        "listing_id AS item", "reviewer_id AS basket"
    )
    top_items = top_cooccurring_items(materialize(basket_items), k)
    return top_items.toDF("listing_id", "rank", "other_id", "shared_guests")


def listing_centrality(
    listings: DataFrame, reviews: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each booked listing's PageRank in the bipartite guest-listing graph."""
    edges = materialize(guest_listing_pairs(reviews, listings))
    scores = bipartite_pagerank(edges, "listing_id", "reviewer_id", iterations)
    return scores.withColumnRenamed("degree", "n_guests")
