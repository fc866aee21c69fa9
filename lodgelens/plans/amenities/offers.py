"""Amenities by listing, neighbourhood and price."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.amenities import amenity_set, display_names, normalized_names
from lodgelens.operators.joins import repartition_if_small


def amenity_tokens(listings: DataFrame) -> DataFrame:
    """Explode each listing's amenities into rows with their display and normalized names."""
    amenities = F.col("amenities")
    name_pairs = F.arrays_zip(
        display_names(amenities).alias("display_form"),
        normalized_names(amenities).alias("match_form"),
    )
    entries = listings.select("id", F.posexplode(name_pairs).alias("position", "forms"))
    return entries.select("id", "position", "forms.*")


def neighbourhood_amenities(placed: DataFrame) -> DataFrame:
    """Return the sorted, comma-separated ``amenities`` per ``neighbourhood`` and ``city``.

    Entries are deduplicated first, so each group collects only the values in its result.
    """
    entry = F.explode_outer(display_names(F.col("amenities"))).alias("entry")
    return (
        placed.select("neighbourhood", "city", entry)
        .distinct()
        .groupBy("neighbourhood", "city")
        .agg(
            F.array_join(F.sort_array(F.collect_list("entry")), ",").alias("amenities")
        )
    )


def price_premium(listings: DataFrame) -> DataFrame:
    """Compute the mean price of listings with and without each amenity, per room type.

    The total without an amenity is the overall total minus the total with it. Prices are summed and
    subtracted per magnitude ``band``, so outliers don't cause a loss of floating-point precision.
    """
    band = F.expr(
        "struct(signum(price) AS sign, floor(log(256, abs(price))) AS magnitude)"
    )
    priced = listings.filter("room_type IS NOT NULL AND price IS NOT NULL").withColumn(
        "band", band
    )

    def aggregate_by_band(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        sums = F.expr("struct(count(*) AS n, sum(price) AS total) AS sums")
        bands = F.expr("map_from_entries(collect_list(struct(band, sums))) AS bands")
        totals = F.struct(
            F.sum("sums.n").alias("n"), F.sum("sums.total").alias("total"), bands
        )
        return (
            df.groupBy(*keys, "band")
            .agg(sums)
            .groupBy(*keys)
            .agg(totals.alias(output_col))
        )

    listing_amenities = priced.withColumn(
        "amenity", F.explode(amenity_set(F.col("amenities")))
    )
    total_without = F.expr("""aggregate(
        map_values(map_zip_with(all.bands, some.bands,
            (band, whole, part) -> if(whole.n = part.n, 0, whole.total - zeroifnull(part.total)))),
        0D, (so_far, rest) -> so_far + rest)""")
    return (
        aggregate_by_band(listing_amenities, "some", "room_type", "amenity")
        .join(aggregate_by_band(priced, "all", "room_type"), "room_type")
        .select(
            "room_type",
            "amenity",
            F.col("some.n").alias("n_with"),
            F.expr("some.total / some.n AS avg_with"),
            F.try_divide(total_without, F.expr("all.n - some.n")).alias("avg_without"),
        )
        .withColumn("price_ratio", F.try_divide("avg_with", "avg_without"))
    )


def frequent_bundles(listings: DataFrame, min_support: Fraction) -> DataFrame:
    """Find the amenity itemsets whose support across all listings is at least ``min_support``."""
    n_listings = listings.count()
    baskets = repartition_if_small(listings.select("id", "amenities"), "id")
    baskets = baskets.select(amenity_set(F.col("amenities")).alias("items"))
    # FP-growth takes a double threshold, so relax it slightly and then filter exactly on integers.
    itemsets = (
        FPGrowth(minSupport=float(min_support) * (1 - 1e-9)).fit(baskets).freqItemsets
    )
    is_frequent = (
        F.col("freq") * min_support.denominator >= n_listings * min_support.numerator
    )
    return itemsets.filter(is_frequent).select(
        F.array_join(F.sort_array("items"), ",").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("n_listings"),
        (F.col("freq") / n_listings).alias("support"),
    )
