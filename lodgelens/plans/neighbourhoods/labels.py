"""Evaluation of assigned neighbourhoods against manual ground-truth labels.

Both tables have ``id``, ``neighbourhood`` and ``city``. Ids are unique in the assignments, but may
be duplicated any number of times in the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import salted_join
from lodgelens.plans.market.cities import filter_by_city
from lodgelens.workspace import materialize

_LABEL_COLUMNS = ("id", "city", "neighbourhood")


def label_agreement(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the share of labels that don't conflict with the assignments, per labelled city.

    The share is null unless the city has as many labels as listings. A label that is null or
    matches no listing in its city is not a conflict; ``n_joined`` counts labels that match one.
    """
    predicted = filter_by_city(assignments).selectExpr(
        *_LABEL_COLUMNS, "1 AS known", "0 AS labels"
    )
    ground_truth = filter_by_city(labels).selectExpr(
        *_LABEL_COLUMNS, "0 AS known", "1 AS labels"
    )
    per_listing = (
        predicted.unionByName(ground_truth)
        .groupBy(*_LABEL_COLUMNS)
        .agg(F.max("known").alias("known"), F.sum("labels").alias("labels"))
        .withColumn(
            "others", F.expr("if(known = 0 AND neighbourhood IS NOT NULL, labels, 0)")
        )
        .groupBy("id", "city")
        .agg(*(F.sum(name).alias(name) for name in ("known", "labels", "others")))
    )
    agreement = F.expr(
        "if(n_predicted = n_truth, (n_truth - n_different) / n_truth, NULL)"
    )
    return (
        per_listing.groupBy("city")
        .agg(
            F.sum("known").alias("n_predicted"),
            F.sum("labels").alias("n_truth"),
            F.expr("sum(known * labels) AS n_joined"),
            F.expr("sum(known * others) AS n_different"),
        )
        .filter("n_truth > 0")
        .withColumn("agreement", agreement)
    )


def missing_labels(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the (city, neighbourhood) pairs present in the labels but not in the assignments."""
    return _distinct_neighbourhoods(labels).subtract(
        _distinct_neighbourhoods(assignments)
    )


def shared_labels(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the (city, neighbourhood) pairs present in both tables."""
    return _distinct_neighbourhoods(labels).intersect(
        _distinct_neighbourhoods(assignments)
    )


def label_confusion(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a confusion matrix of labelled against assigned neighbourhoods per listing city.

    Where the two names are equal, ``share_of_labelled`` is recall and ``share_of_assigned`` is
    precision.
    """
    non_null_labels = labels.filter(F.col("neighbourhood").isNotNull())
    label_counts = non_null_labels.groupBy(
        "id", F.col("neighbourhood").alias("labelled")
    ).count()
    cells = materialize(
        salted_join(label_counts, assignments, ["id"])
        .groupBy("city", "labelled", F.col("neighbourhood").alias("assigned"))
        .agg(F.sum("count").alias("n_rows"))
    )
    matrix = cells
    for axis in ("labelled", "assigned"):
        # A struct join key makes the comparison null-safe for city.
        margin_key = F.struct("city", axis).alias("margin")
        totals = cells.groupBy(margin_key).agg(F.sum("n_rows").alias("total"))
        key_counts = cells.groupBy(margin_key).count()
        matrix = (
            salted_join(
                matrix.select("*", margin_key),
                totals,
                ["margin"],
                key_counts=key_counts,
            )
            .withColumn(f"share_of_{axis}", F.col("n_rows") / F.col("total"))
            .drop("margin", "total")
        )
    return matrix


def _distinct_neighbourhoods(df: DataFrame) -> DataFrame:
    return df.select("city", "neighbourhood").dropna().distinct()
