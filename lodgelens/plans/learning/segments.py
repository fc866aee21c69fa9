"""Listing segmentation using k-means clustering over all amenities.

Distinct amenity sets are clustered, weighted by listing count. MLlib computes initial assignments
on hashed amenities. Lloyd's algorithm then refines them using exact distances, with the centroids
stored as a table.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.amenities import amenity_set
from lodgelens.operators.joins import lookup_join, repartition_if_small
from lodgelens.workspace import materialize, materialize_with_cleanup

CONVERGENCE_THRESHOLD = 0.01
"""Iteration stops once at most this fraction of listings is closer to another centroid."""
_NUM_HASH_FEATURES = 2**14


def amenity_segments(listings: DataFrame, k: int, seed: int) -> DataFrame:
    """Return each listing's ``segment`` and its ``squared_distance`` to the segment's centroid.

    Listings are encoded as binary amenity vectors, so identical amenity sets share a segment.
    """
    df = repartition_if_small(listings.select("id", "amenities"), "id")
    df = materialize(df.withColumn("amenities", amenity_set(F.col("amenities"))))
    clustered = materialize_with_cleanup(
        df.sparkSession, partial(_cluster_until_converged, df, k, seed)
    )
    return lookup_join(df, clustered, ["amenities"], key_counts=clustered).select(
        "id", F.size("amenities").alias("n_amenities"), "segment", "squared_distance"
    )


def _cluster_until_converged(held: DataFrame, k: int, seed: int) -> DataFrame:
    sets = held.groupBy("amenities").agg(
        F.min("id").alias("set_id"), F.count("*").alias("count")
    )
    sets = materialize(_initial_segments(materialize(sets), k, seed))
    while True:
        distances = materialize(_with_distances(sets, k))
        reassign_rate = (
            "sum(if(squared_distance > nearest.distance + 1e-9, count, 0)) / sum(count)"
        )
        if (
            distances.selectExpr(f"zeroifnull({reassign_rate})").first()[0]
            <= CONVERGENCE_THRESHOLD
        ):
            return distances.drop("nearest")
        sets = distances.withColumn("segment", F.col("nearest.segment")).select(
            *sets.columns
        )


def _initial_segments(sets: DataFrame, k: int, seed: int) -> DataFrame:
    if sets.filter(F.size("amenities") > 0).isEmpty():
        return sets.withColumn("segment", F.lit(0))
    encoder = HashingTF(
        inputCol="amenities", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    vectors = encoder.transform(repartition_if_small(sets, "set_id"))
    # The block solver, which Spark picks for dense data, fails on fewer than k distinct sets.
    k_means = KMeans(
        k=k,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        tol=0.01,
        solver="row",
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _with_distances(sets: DataFrame, k: int) -> DataFrame:
    """Add each set's ``squared_distance`` to its assigned centroid, and its ``nearest`` one."""
    sizes = dict(sets.groupBy("segment").sum("count").take(k)) or {0: 1}
    exploded = sets.select(
        "set_id", "segment", "count", F.explode("amenities").alias("amenity")
    )
    means = (
        F.expr(f"sum(if(segment = {s}, count, 0)) / {n} AS mean_{s}")
        for s, n in sizes.items()
    )
    centroids = materialize(exploded.groupBy("amenity").agg(*means))
    sq_norms = centroids.selectExpr(
        *(f"zeroifnull(sum(mean_{s} * mean_{s}))" for s in sizes)
    ).first()
    dot_products = (
        lookup_join(exploded, centroids, ["amenity"])
        .groupBy("set_id")
        .agg(*(F.sum(f"mean_{s}").alias(f"dot_{s}") for s in sizes))
    )
    distances = {
        s: F.greatest(
            F.size("amenities") - 2 * F.zeroifnull(f"dot_{s}") + sq_norm, F.lit(0.0)
        )
        for s, sq_norm in zip(sizes, sq_norms)
    }
    assigned_dist = F.coalesce(
        *(F.when(F.col("segment") == s, d) for s, d in distances.items())
    )
    candidates = (
        F.struct(d.alias("distance"), F.lit(s).alias("segment"))
        for s, d in distances.items()
    )
    nearest = F.array_min(F.array(*candidates))
    return sets.join(dot_products, "set_id", "left").select(
        *sets.columns, assigned_dist.alias("squared_distance"), nearest.alias("nearest")
    )
