"""Neighbourhood classification using k-nearest neighbours over hand-labelled listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.sphere import POSITION, is_located
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.nearest import nearest_points
from lodgelens.operators.ranking import top_k
from lodgelens.workspace import materialize

K_NEIGHBOURS = 7
_HALF_WEIGHT_DISTANCE_KM = 0.2


def predict_neighbourhoods(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``predicted_neighbourhood`` for each geolocated listing in a city with training data.

    The training set is the labelled listings that aren't ``held_out``. The nearest neighbours vote
    with inverse-distance weights, which limits the effect of occasional mislabelled listings.
    """
    located = listings.filter(is_located()).select("id", "held_out", "city", *POSITION)
    valid_labels = (
        labels.filter("neighbourhood <> ''").select("id", "neighbourhood").distinct()
    )
    train_df = materialize(located.filter("NOT held_out").join(valid_labels, "id"))
    queries = lookup_join(located, train_df.select("city").distinct(), ["city"], "semi")
    points = train_df.select(
        F.col("id").alias("example_id"), "neighbourhood", *POSITION
    )
    votes = (
        nearest_points(
            queries.drop("city"), points, K_NEIGHBOURS, ["example_id", "neighbourhood"]
        )
        .repartition("id")
        .groupBy("id", "held_out", "neighbourhood")
        .agg(F.sum(1 / (F.col("distance") + _HALF_WEIGHT_DISTANCE_KM)).alias("votes"))
    )
    predictions = top_k(votes, ["id"], [F.round("votes", 9).desc(), "neighbourhood"], 1)
    return predictions.selectExpr(
        "id", "held_out", "neighbourhood AS predicted_neighbourhood"
    )
