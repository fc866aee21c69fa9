"""Room type classification using naive Bayes over description terms.

The model is stored as a table with one row per term, so it scales to any vocabulary size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import terms
from lodgelens.operators.joins import lookup_join, repartition_if_small
from lodgelens.workspace import materialize

ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room")
MIN_CHI_SQUARED = 18.4
"""The chi-squared threshold for feature selection, corresponding to a p-value of 0.0001."""
MIN_EXAMPLES_PER_TERM = 5
_POINTS_PER_NAT = 1_000_000
"""Fixed-point scale for log scores. Integer sums give identical descriptions identical scores."""


def predict_room_types(listings: DataFrame) -> DataFrame:
    """Return each listing's ``predicted_room_type``, training on those that aren't ``held_out``."""
    output_cols = ["id", "held_out", "room_type"]
    documents = repartition_if_small(listings.select(*output_cols, "description"), "id")
    is_train = ~F.col("held_out") & F.col("room_type").isin(*ROOM_TYPES)
    count_exprs = [
        F.count_if(F.col("room_type") == room_type) for room_type in ROOM_TYPES
    ]
    class_sizes = list(listings.filter(is_train).agg(*count_exprs).first())

    term = F.explode_outer(F.array_distinct(terms(F.col("description")))).alias("term")
    terms_df = documents.select(*output_cols, term)
    doc_freqs = (
        terms_df.filter(is_train)
        .groupBy("term")
        .agg(F.array(*count_exprs).alias("holders"))
    )
    term_scores = materialize(_term_class_scores(doc_freqs, class_sizes))

    scores = F.array(
        *(
            F.zeroifnull(F.sum(F.col("points")[i]))
            + int(math.log(size + 0.5) * _POINTS_PER_NAT)
            for i, size in enumerate(class_sizes)
        )
    )
    argmax = F.array_position(scores, F.array_max(scores)).cast("int")
    return (
        lookup_join(terms_df, term_scores, ["term"], "left")
        .groupBy(*output_cols)
        .agg(F.element_at(F.lit(list(ROOM_TYPES)), argmax).alias("predicted_room_type"))
    )


def _term_class_scores(doc_freqs: DataFrame, class_sizes: list[int]) -> DataFrame:
    """Select terms by chi-squared test and return their scaled log lift per class as ``points``."""
    counts = [F.col("holders")[i] for i in range(len(class_sizes))]
    total = sum(counts[1:], counts[0])
    rate = total / max(sum(class_sizes), 1)
    chi2_parts = (
        F.pow(count - rate * size, 2) / (rate * size + 0.5)
        for count, size in zip(counts, class_sizes)
    )
    # Lift is the term's rate in the class relative to its overall rate, smoothed towards 1.
    lifts = (
        (count + 1) / (rate * size + 1) for count, size in zip(counts, class_sizes)
    )
    scores = F.array(*(F.floor(F.log(lift) * _POINTS_PER_NAT) for lift in lifts))
    is_selected = (total >= MIN_EXAMPLES_PER_TERM) & (
        sum(chi2_parts, F.lit(0)) >= MIN_CHI_SQUARED
    )
    return doc_freqs.filter(is_selected).select("term", scores.alias("points"))
