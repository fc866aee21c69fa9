"""Tests for quality scoring: held-out accuracy, weighted k-NN voting and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lodgelens.llm import jobs, quality
from lodgelens.llm.tables import read_table
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text(rng, index):
    """Generate normal text for even indices, and all-caps or repetitive text for odd ones."""
    words = generate_words(rng, rng.randrange(20, 80), vocabulary=300)
    return " ".join(
        [words, [f"{word.upper()}!!" for word in words], words, words[:1] * 40][
            index % 4
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(n, 1 - n % 2) for n in range(120)] + [
        (0, None),
        (1, 7),
        (None, 1),
        (999, 1),
        (2, 1),
    ]
    docs = documents(spark, [generate_text(rng, n) for n in range(120)])
    return quality.fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_predicts_held_out_labels_without_leakage(spark, small_dir, tmp_path):
    labels = read_table(spark, small_dir, "labels")
    scores = jobs.document_quality(spark, small_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )

    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    labels.selectExpr("doc_id", flip_expr).write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        jobs.document_quality(spark, str(tmp_path)), collect_sorted_rows(scores)
    )


def test_scores_match_weighted_knn_vote(spark, model):
    rng = random.Random(2)
    texts = [f"{generate_text(rng, n)} {generate_text(rng, n // 4)}" for n in range(40)]
    expected = []
    for doc_id, vector in enumerate(
        quality._feature_vectors(pa.array(texts)) @ model.axes
    ):
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        weights, votes = zip(
            *sorted(zip(similarities, model.n_good / model.n_labels))[-15:]
        )
        expected.append((doc_id, np.average(votes, weights=weights)))
    actual = sorted(quality.quality_scores(documents(spark, texts), model).collect())
    assert [row.score for row in actual] == pytest.approx(
        [score for _, score in expected], abs=1e-8
    )
    assert any(0 < row.score < 1 for row in actual)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rng = random.Random(3)
    good_text = " ".join(generate_words(rng, 60, vocabulary=300))
    text_with_spam_suffix = f"{good_text} {'SALE!! ' * 300_000}"
    expected = [(1, good_text), (1, good_text), (None, good_text), (2, None), (3, " ")]
    docs = spark.createDataFrame(
        [*expected, (4, text_with_spam_suffix)], DOCUMENTS_SCHEMA
    )
    assert_rows_equal(
        quality.keep_good(with_conflicting_columns(docs, "score", "doc"), model),
        [(*row, *["mine"] * 3) for row in expected],
    )
    assert_rows_equal(
        quality.quality_scores(docs.filter("doc_id IN (2, 3)"), model),
        [(2, 0.5, 1), (3, 0.5, 1)],
    )


def test_caps_training_examples_and_handles_empty_labels(spark):
    docs = documents(spark, [f"text {'x' * n}" for n in range(30)])
    labels = spark.createDataFrame([(n, 1) for n in range(30)], LABELS_SCHEMA)
    assert quality.fit_quality(docs, labels, max_examples=7).n_labels.sum() == 7
    empty_model = quality.fit_quality(docs, labels.limit(0))
    assert {
        row.score for row in quality.quality_scores(docs, empty_model).collect()
    } == {0.5}
    assert quality.quality_scores(documents(spark, []), empty_model).collect() == []
