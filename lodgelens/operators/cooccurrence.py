"""Top-k co-occurring items for each item, ranked by the number of shared baskets.

Pair generation is quadratic in basket size, so pairs are materialized for small baskets only. A
pair that shares only large baskets is evaluated in the smallest of them, and only if it can reach
the top k:

- An item's r-th largest basket is pruned if the item already has k pairs with a count above r.
- Within a basket, items that belong to exactly the same larger baskets form an equivalence class.
  Ties go to the smaller item, so only the first few items of each class are candidates.

Each item carries an array of its large baskets, so these pairs are counted directly on the join
output, and each task keeps only its top k per item. Items in too many large baskets (hubs) are
counted separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join, repartition_if_small
from lodgelens.operators.ranking import top_k
from lodgelens.workspace import materialize

SMALL_BASKET = 128
LONGEST_LIST = 256
"""Items in more large baskets than this are treated as hubs and get no basket array."""
_ITEMS_PER_SHARD = 2_000
"""Item joins can have high fan-out, so large baskets use smaller shards than ordinary join keys."""
_PAIR_KEY = ["item", "other"]


def top_cooccurring_items(links: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` co-occurring items as ``item``, ``rank``, ``other``, ``shared``.

    ``links`` must contain distinct (``item``, ``basket``) pairs.
    """
    sizes = links.groupBy("basket").agg(F.count("*").alias("size"))
    large_sizes = materialize(sizes.filter(F.col("size") > SMALL_BASKET))
    joined = lookup_join(links, large_sizes, ["basket"], "left")
    counts = _small_basket_counts(joined.filter("size IS NULL"))
    if not large_sizes.isEmpty():
        counts = _add_large_basket_counts(
            counts, materialize(joined.filter("size IS NOT NULL")), k
        )
    return _top_k_per_item(counts, k).select("item", "rank", "other", "shared")


def _top_k_per_item(counts: DataFrame, k: int) -> DataFrame:
    return top_k(counts, ["item"], [F.desc("shared"), "other"], k)


def _small_basket_counts(links: DataFrame) -> DataFrame:
    return (
        links.groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .withColumn("item", F.explode("items"))
        .withColumn("other", F.explode("items"))
        .filter("item <> other")
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("shared"))
    )


def _add_large_basket_counts(
    small_counts: DataFrame, large_links: DataFrame, k: int
) -> DataFrame:
    """Return total counts, including large baskets, for all pairs that can reach the top ``k``."""
    hubs = materialize(
        large_links.groupBy("item").count().filter(F.col("count") > LONGEST_LIST)
    )
    hub_links, non_hub_links = (
        lookup_join(large_links, hubs, ["item"], how, key_counts=hubs)
        for how in ("semi", "anti")
    )
    sorted_baskets = F.expr(
        "sort_array(collect_list(struct(size, basket))).basket AS baskets"
    )
    basket_lists = materialize(non_hub_links.groupBy("item").agg(sorted_baskets))

    counts = small_counts.unionByName(_hub_counts(hub_links, non_hub_links))
    counts = materialize(
        counts.groupBy(*_PAIR_KEY).agg(F.sum("shared").alias("shared"))
    )
    for key in _PAIR_KEY:
        counts = lookup_join(
            counts, basket_lists.toDF(key, f"{key}_baskets"), [key], "left"
        )
    overlap = "zeroifnull(array_size(array_intersect(item_baskets, other_baskets)))"
    top_pairs = materialize(
        _top_k_per_item(
            counts.selectExpr(*_PAIR_KEY, f"shared + {overlap} AS shared"), k
        )
    )

    thresholds = top_pairs.filter(F.col("rank") == k).selectExpr(
        "item", "shared AS floor"
    )
    new_pairs = _top_k_per_item(
        _large_basket_counts(non_hub_links, basket_lists, thresholds, k), k
    )
    return (
        top_pairs.unionByName(new_pairs)
        .groupBy(*_PAIR_KEY)
        .agg(F.max("shared").alias("shared"))
    )


def _hub_counts(hub_links: DataFrame, non_hub_links: DataFrame) -> DataFrame:
    """Count the large baskets shared by each pair involving a hub, in both directions."""

    def count_pairs(links: DataFrame) -> DataFrame:
        pairs = lookup_join(
            links, hub_links.selectExpr("basket", "item AS other"), ["basket"]
        )
        return (
            pairs.filter("item <> other")
            .groupBy(*_PAIR_KEY)
            .agg(F.count("*").alias("shared"))
        )

    symmetric = (
        "inline(array(struct(item, other), struct(other AS item, item AS other)))"
    )
    return count_pairs(hub_links).union(
        count_pairs(non_hub_links).selectExpr(symmetric, "shared")
    )


def _large_basket_counts(
    links: DataFrame, basket_lists: DataFrame, thresholds: DataFrame, k: int
) -> DataFrame:
    """Pair each item in a large basket with the first ``k + 1`` items of each equivalence class."""
    window = Window.partitionBy("item").orderBy(F.desc("size"), F.desc("basket"))
    # Identify each set of baskets by a 128-bit fingerprint.
    hashes = {
        f"class_{n}": F.bit_xor(F.xxhash64(F.lit(n), "basket")).over(window)
        for n in (0, 1)
    }
    ranked = links.withColumns({**hashes, "reach": F.row_number().over(window)})
    ranked = materialize(
        ranked.join(basket_lists, "item").join(thresholds, "item", "left")
    )
    top_items = top_k(ranked, ["basket", *hashes], ["item"], k + 1)
    others = materialize(
        top_items.selectExpr("basket", "item AS other", "baskets AS other_baskets")
    )
    probe_items = repartition_if_small(
        ranked.filter("reach >= zeroifnull(floor)"), "item"
    )
    # The count is 0 except in the pair's smallest shared basket.
    shared_expr = """transform(array(array_intersect(baskets, other_baskets)),
                          common -> if(common[0] = basket, bigint(size(common)), 0))"""
    return (
        lookup_join(probe_items, others, ["basket"], rows_per_shard=_ITEMS_PER_SHARD)
        .select(*_PAIR_KEY, "floor", F.explode(F.expr(shared_expr)).alias("shared"))
        .filter("item <> other AND shared >= coalesce(floor, 1)")
        .drop("floor")
    )
