"""Block-wise LDA inference matches MLlib's per-document topic distributions."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from lodgelens.operators import lda

N_SLOTS = 400


def generate_topic_bags(spark, n_docs):
    """Generate term vectors for three topics in four partitions. The first contains every term."""
    rng = np.random.default_rng(1)
    docs = [
        rng.integers(0, 80, rng.integers(1, 60)) + n % 3 * 50 for n in range(1, n_docs)
    ]
    rows = [
        (
            doc_id,
            Vectors.sparse(
                N_SLOTS, {int(term): rng.uniform(0.01, 3) for term in terms}
            ),
        )
        for doc_id, terms in enumerate([range(N_SLOTS), *docs])
    ]
    return spark.sparkContext.parallelize(rows, 4).toDF(["id", "features"])


@pytest.mark.parametrize(
    ("n_texts", "n_topics", "seed"), [(300, 4, 7), (1, 2, -(2**40))]
)
def test_topic_mixtures_match_mllib(
    spark, configure, monkeypatch, n_texts, n_topics, seed
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    monkeypatch.setattr(lda, "CELLS_PER_BLOCK", 1000)
    docs = generate_topic_bags(spark, n_texts)
    model = LDA(
        k=n_topics, seed=seed, maxIter=5, subsamplingRate=1.0, learningOffset=1.0
    ).fit(docs)
    rows = model.transform(
        lda.topic_mixtures(docs, N_SLOTS, n_topics, 5, seed)
    ).collect()
    assert sorted(row.id for row in rows) == list(range(n_texts))
    for row in rows:
        assert row.mix == pytest.approx(list(row.topicDistribution), abs=1e-9)


def test_rejects_single_topic(spark):
    with pytest.raises(ValueError, match="at least 2"):
        lda.topic_mixtures(generate_topic_bags(spark, 3), N_SLOTS, 1, 5, 7)
