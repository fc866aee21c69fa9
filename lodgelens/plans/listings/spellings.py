"""Canonical spellings for city name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import normalize


def city_spellings(listings: DataFrame) -> DataFrame:
    """Return each raw ``city`` value with its ``n_listings`` and canonical ``usual_spelling``.

    Spellings are grouped if they differ only in ASCII case, punctuation and whitespace. The
    canonical spelling is the one with the most listings; ties go to the first by code point.
    """
    counts = listings.filter(F.col("city").isNotNull()).groupBy("city").count()
    variants = counts.withColumn(
        "name", F.regexp_replace(normalize(F.col("city"), keep=""), r"\s", "")
    )
    canonical = variants.groupBy("name").agg(
        F.expr("min(struct(-count, city)).city AS usual_spelling")
    )
    return variants.join(canonical, "name").selectExpr(
        "city", "count AS n_listings", "usual_spelling"
    )
