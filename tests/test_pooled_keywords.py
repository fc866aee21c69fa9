"""TF-IDF over grouped texts gives exact results while keeping task sizes bounded."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lodgelens.operators import tfidf
from lodgelens.plans.keywords.extraction import review_keywords
from tests.comparing import assert_rows_equal


def test_review_keywords_are_exact_with_bounded_partitions_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(tfidf, "TEXT_BYTES_PER_TASK", 10_000, raising=False)
    monkeypatch.setattr(tfidf, "COUNTS_PER_TASK", 500, raising=False)
    # Synthetic reviews, a third of them for one listing, plus duplicates and one null comment.
    rng = random.Random(4)
    reviews = [
        (n, n % 3 and n % 301, " ".join(map(str, rng.choices(range(900), k=12))))
        for n in range(900)
    ]
    rows = [*reviews, *reviews[:50], (-1, -1, None)]
    actual = review_keywords(
        spark.createDataFrame(rows, ["id", "listing_id", "comments"])
    )
    assert (
        max(n for _, n in actual.groupBy(F.spark_partition_id()).count().collect())
        < 1000
    )

    documents = defaultdict(Counter)
    for _, listing, comments in reviews:
        documents[listing].update(comments.split())
    doc_freq = Counter(term for counts in documents.values() for term in counts)
    expected = []
    for listing, counts in documents.items():
        ranked = sorted((-n / doc_freq[term], term) for term, n in counts.items())[:100]
        scale = (len(documents) + 1) / counts.total()
        expected += [
            (listing, rank, term, -x * scale)
            for rank, (x, term) in enumerate(ranked, 1)
        ]
    assert_rows_equal(actual, expected)
