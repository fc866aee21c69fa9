"""A hedonic model of nightly prices.

Log price is modelled as a ridge regression on listing features plus location effects. Location
cardinality is too high for a feature vector, so these effects are stored in lookup tables: the mean
residual per city and then per grid cell, each shrunk towards zero when the sample is small.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.amenities import amenity_set
from lodgelens.operators.joins import lookup_join, repartition_if_small
from lodgelens.workspace import materialize

OWN_SLOTS, SHARED_SLOTS = 2000, 2000
"""The most frequent room types and amenities get their own coefficients; the rest are hashed."""
PRIOR_EXAMPLES = 3
"""Regularization strength, expressed as a number of pseudo-observations with zero effect."""
MAX_DEVIATIONS = 3
"""Labels and predictions are clipped to this many standard deviations from the mean log price."""
FALLBACK_PRICE = 100.0
"""The price predicted when there is no training data."""


def suggest_prices(listings: DataFrame) -> DataFrame:
    """Return each listing's ``predicted_price``, training on positive prices not ``held_out``."""
    df = _build_features(listings)
    stats = df.agg(F.count("log_price"), F.avg("log_price"), F.stddev_pop("log_price"))
    n_examples, mean, stddev = stats.first()
    output_cols = ["id", "held_out", "price"]
    if not n_examples:
        return df.select(*output_cols, F.lit(FALLBACK_PRICE).alias("predicted_price"))

    def clip(log_price: Column) -> Column:
        margin = MAX_DEVIATIONS * stddev
        return F.least(
            F.greatest(log_price, F.lit(mean - margin)), F.lit(mean + margin)
        )

    label = F.when(F.col("log_price").isNotNull(), clip(F.col("log_price")))
    df = df.withColumns({"label": label, "fit": F.lit(mean), "traits": _slots(df)})
    # Fit city effects first, so the regression doesn't attribute city differences to amenities.
    train_df = _add_location_effect(df, "city").filter("label IS NOT NULL")
    train_df = train_df.withColumn("label", F.expr("label - fit"))
    # MLlib divides the penalty by the labels' standard deviation.
    penalty = (
        PRIOR_EXAMPLES / n_examples * train_df.agg(F.stddev_pop("label")).first()[0]
    )
    model = Pipeline(
        stages=[
            CountVectorizer(inputCol="traits", outputCol="has_traits"),
            VectorAssembler(
                inputCols=["has_traits", "beds", "log_beds"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=penalty, standardization=False),
        ]
    ).fit(train_df)
    predictions = model.transform(df).withColumn("fit", F.expr("fit + prediction"))
    fitted = materialize(
        predictions.select(*output_cols, "city", "cell", "label", "fit")
    )
    fitted = _add_location_effect(_add_location_effect(fitted, "city"), "cell")
    # Round off floating-point noise from the summation order to keep results reproducible.
    predicted_price = F.exp(F.round(clip(F.col("fit")), 6))
    return fitted.select(*output_cols, predicted_price.alias("predicted_price"))


def _build_features(listings: DataFrame) -> DataFrame:
    # Amenity names never contain an equals sign, so these features can't collide with them.
    room_features = F.expr("""array(
        concat_ws('=', 'room', lower(trim(room_type)), ''),
        if(accommodates IS NULL, 'beds=unknown', 'beds=known'))""")
    beds = F.expr("double(least(greatest(coalesce(accommodates, 2), 1), 16))")
    features = F.concat(room_features, amenity_set(F.col("amenities")))
    return materialize(
        repartition_if_small(listings, "id").select(
            "id",
            "held_out",
            "price",
            F.expr("if(NOT held_out AND price > 0, ln(price), NULL) AS log_price"),
            F.expr("lower(trim(coalesce(city, ''))) AS city"),
            F.expr(
                "struct(floor(latitude * 100) AS y, floor(longitude * 100) AS x) AS cell"
            ),
            F.transform(features, lambda x: F.xxhash64(x)).alias("traits"),
            beds.alias("beds"),
            F.log(beds).alias("log_beds"),
        )
    )


def _slots(df: DataFrame) -> Column:
    """Map categorical features to coefficient slots, capping dimensionality for an exact solver."""
    features = df.filter("log_price IS NOT NULL").select(
        F.explode("traits").alias("trait")
    )
    top_rows = (
        features.groupBy("trait")
        .count()
        .orderBy(F.desc("count"), "trait")
        .take(OWN_SLOTS)
    )
    top_features = [row.trait for row in top_rows]
    return F.transform(
        "traits",
        lambda x: F.when(x.isin(top_features), x).otherwise(
            F.pmod(x, F.lit(SHARED_SLOTS))
        ),
    ).cast("array<string>")


def _add_location_effect(df: DataFrame, location_col: str) -> DataFrame:
    """Add the regularized mean training residual of each row's location to its ``fit``."""
    effect = F.sum(F.expr("label - fit")) / (F.count("label") + PRIOR_EXAMPLES)
    effects = materialize(
        df.groupBy(location_col).agg(F.zeroifnull(effect).alias("effect"))
    )
    adjusted = lookup_join(df, effects, [location_col]).withColumn(
        "fit", F.expr("fit + effect")
    )
    return adjusted.drop("effect")
