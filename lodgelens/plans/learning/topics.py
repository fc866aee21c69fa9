"""Topic modelling of descriptions using latent Dirichlet allocation (LDA).

The model is trained on every term of every description. Feature hashing keeps its size fixed, so
topic labels are derived afterwards by aggregating over the original terms.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import terms
from lodgelens.operators.lda import topic_mixtures
from lodgelens.operators.ranking import top_k
from lodgelens.plans.keywords.extraction import descriptions
from lodgelens.workspace import materialize

NUM_HASH_FEATURES = 2**16
PASSES = 12
"""The number of training passes over the full corpus, regardless of its size."""
STOP_WORD_SHARE = 0.1
"""Terms in more than this fraction of descriptions are down-weighted as their frequency grows."""
_TERMS_PER_LABEL = 8
_RESULT_SCHEMA = """neighbourhood string, city string, topic int, top_terms string,
             n_listings bigint, share double"""


def neighbourhood_topics(
    listings: DataFrame, assignments: DataFrame, n_topics: int, seed: int
) -> DataFrame:
    """Return the ``top_terms`` and mean ``share`` per neighbourhood, city and ``topic``.

    ``n_listings`` counts the descriptions with at least one term. Their topic shares sum to 1.
    """
    texts = descriptions(listings).select(
        "id", terms(F.col("description")).alias("terms")
    )
    texts = materialize(texts).filter(F.size("terms") > 0)
    if texts.isEmpty():
        return listings.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    mixtures = topic_mixtures(
        _weighted_term_vectors(texts), NUM_HASH_FEATURES, n_topics, PASSES, seed
    )
    mixtures = materialize(mixtures.select("id", "terms", "mix"))
    return (
        mixtures.join(assignments, "id")
        .select("neighbourhood", "city", F.posexplode("mix").alias("topic", "share"))
        .withColumn(
            "top_terms", F.get(F.lit(_topic_labels(mixtures, n_topics)), "topic")
        )
        .groupBy("neighbourhood", "city", "topic", "top_terms")
        .agg(F.count("*").alias("n_listings"), F.avg("share").alias("share"))
    )


def _weighted_term_vectors(texts: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=NUM_HASH_FEATURES
    )
    tf_vectors = hasher.transform(texts)
    idf = IDF(inputCol="counts").fit(tf_vectors).idf.toArray()
    weights = np.clip(idf / -np.log(STOP_WORD_SHARE), 0.01, 1) ** 2
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    return scaler.transform(tf_vectors)


def _topic_labels(mixtures: DataFrame, n_topics: int) -> list[str]:
    """Label each topic with its top terms, ranked by weighted log lift over the corpus mean."""
    shares = [F.col("mix")[topic] for topic in range(n_topics)]
    means = mixtures.agg(*map(F.avg, shares)).first()
    score_exprs = (
        F.sum(share) * F.log(F.avg(share) / mean) for share, mean in zip(shares, means)
    )
    scores = (
        mixtures.withColumn("term", F.explode(F.array_distinct("terms")))
        .groupBy("term")
        .agg(F.array(*score_exprs).alias("scores"))
        .select("term", F.posexplode("scores").alias("topic", "score"))
    )
    top_terms = top_k(
        scores, ["topic"], [F.round("score", 6).desc(), "term"], _TERMS_PER_LABEL
    )
    rows = sorted(top_terms.select("rank", "topic", "term").collect())
    return [
        " ".join(row.term for row in rows if row.topic == topic)
        for topic in range(n_topics)
    ]
