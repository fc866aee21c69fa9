"""Data quality checks for tables that reference listings, to gauge errors in joins and sums.

Of a table's ``n_rows`` rows, ``n_orphans`` reference an unknown listing and ``n_repeats`` are exact
duplicates. ``n_conflicts`` counts natural keys with conflicting rows, and ``n_uncovered`` counts
listings that no row references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.plans.availability.days import bit_of, block_of

_COUNT_COLUMNS = ("n_rows", "n_orphans", "n_repeats", "n_conflicts", "n_uncovered")


def integrity(
    df: DataFrame, listings: DataFrame, listing_key: str, natural_key: str
) -> DataFrame:
    """Compute the integrity counts for any table with a foreign key to listings."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("n_rows"))
    # Attribute each conflict to only one of the listings that its rows reference.
    per_key = distinct_rows.groupBy(F.col(natural_key).alias("_key")).agg(
        F.min(listing_key).alias("id"),
        F.expr("sum(n_rows - 1) AS n_repeats"),
        F.expr("int(count(*) > 1) AS n_conflicts"),
    )
    violations = per_key.filter("n_repeats + n_conflicts > 0").drop("_key")
    counts = distinct_rows.select(F.col(listing_key).alias("id"), "n_rows")
    return _sum_partial_counts(
        counts.unionByName(violations, allowMissingColumns=True), listings
    )


def calendar_integrity(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute calendar integrity counts from a day bitmask per listing, block and availability."""
    masks = calendar.groupBy(
        "listing_id", block_of("date").alias("block"), "available"
    ).agg(F.count("*").alias("n_rows"), F.bit_or(bit_of("date")).alias("days"))
    preceding_flags_window = (
        Window.partitionBy("listing_id", "block")
        .orderBy("available")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_block = (
        masks.withColumn("claimed", F.bit_or("days").over(preceding_flags_window))
        .groupBy(F.col("listing_id").alias("id"), "block")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(n_rows - bit_count(days)) AS n_repeats"),
            F.expr("bit_count(bit_or(days & claimed)) AS n_conflicts"),
        )
    )
    return _sum_partial_counts(per_block.drop("block"), listings)


def _sum_partial_counts(partial_counts: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum partial row, duplicate and conflict counts, keyed by listing ``id``, into totals."""
    known_ids = listings.select("id", F.lit(True).alias("known"))
    sums = (F.sum(name).alias(name) for name in ("n_rows", "n_repeats", "n_conflicts"))
    return (
        partial_counts.unionByName(known_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("known").alias("known"), *sums)
        .selectExpr(
            "*",
            "if(known, 0, n_rows) AS n_orphans",
            "int(n_rows IS NULL) AS n_uncovered",
        )
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
