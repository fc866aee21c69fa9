"""Block-based and join-based similarity searches are exact, and each document is a single row."""

import random
from collections import Counter

import numpy as np
import pytest

from lodgelens.operators import products, similarity
from lodgelens.plans.alternatives.related import similar_descriptions
from tests import brute_force
from tests.metrics import capture_operator_metrics, count_output_rows

N_TEXTS = 700


def assert_exact_search(spark):
    # Synthetic documents with a few common terms and many rare ones. The last 20 are duplicates.
    rng = random.Random(2)
    term_weights = [1 / n for n in range(1, 3001)]
    docs = [rng.choices(range(3000), term_weights, k=40) for _ in range(N_TEXTS - 220)]
    docs += [rng.sample(range(30), 15) for _ in range(200)] + [docs[1]] * 20
    cities = np.array(["Town" if n % 10 else "Village" for n in range(N_TEXTS)])
    rows = [(n, str(cities[n]), " ".join(map(str, doc))) for n, doc in enumerate(docs)]
    listings = spark.createDataFrame(rows, "id bigint, city string, description string")
    actual = sorted(similar_descriptions(listings).collect())

    doc_freq = Counter(term for doc in docs for term in set(doc))
    vectors = [
        {term: n / doc_freq[term] for term, n in Counter(doc).items()} for doc in docs
    ]
    similarities = brute_force.cosine_similarity_matrix(vectors) * (
        cities == cities[:, None]
    )
    np.fill_diagonal(similarities, 0)
    expected = pytest.approx(np.sort(similarities)[:, :-6:-1].ravel(), rel=1e-9)
    assert [row.similarity for row in actual] == expected
    assert [similarities[row.id, row.other_id] for row in actual] == expected
    assert len({(row.id, row.other_id) for row in actual}) == len(actual)


def test_documents_are_not_written_as_one_row_per_term(spark):
    with capture_operator_metrics(spark, "InsertInto") as write_metrics:
        assert_exact_search(spark)
    n_vocabulary_rows = count_output_rows(write_metrics, "[term, df]")
    assert 0 < count_output_rows(write_metrics) - n_vocabulary_rows < 7 * N_TEXTS


def test_search_uses_joins_for_large_city_and_blocks_for_small_city(spark, monkeypatch):
    monkeypatch.setattr(similarity, "JOINS_PAY_ABOVE", 5000)
    monkeypatch.setattr(products, "ENTRIES_PER_BLOCK", 1000)
    with capture_operator_metrics(spark, "Join") as join_metrics:
        assert_exact_search(spark)
    assert count_output_rows(join_metrics, "allowance") > 0
