"""Tests for repeated passage removal, checked against a brute-force n-gram index."""

import random

import pytest

from lodgelens.llm import jobs
from lodgelens.llm.repeats import remove_repeats, repeated_spans
from tests.comparing import DEFINITIONS, assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def brute_force_remove_repeats(texts, window_size):
    first_doc_ids, deduplicated = {}, []
    for doc_id, words in enumerate(texts):
        repeated_positions = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                repeated_positions.update(range(start, start + window_size))
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in repeated_positions]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, window_size):
    rows = sorted(remove_repeats(documents(spark, texts), window_size).collect())
    expected = brute_force_remove_repeats(texts, window_size)
    assert [split_words(row.text) for row in rows] == expected
    assert [row.n_removed for row in rows] == [
        len(a) - len(b) for a, b in zip(texts, expected)
    ]


def test_job_matches_reference_sql(spark, small_dir):
    result = jobs.repeated_passages(spark, small_dir)
    assert_matches_sql(result, small_dir, DEFINITIONS["repeated_passages"])


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_on_duplicates_frequent_passages_periodic_and_long_texts(
    spark,
):
    rng = random.Random(1)
    base = generate_words(rng, 400)
    passage = generate_words(rng, 70)
    long = generate_words(rng, 120_000)
    texts = [base] * 30 + [replace_random_words(rng, base, n % 6) for n in range(40)]
    texts += [
        generate_words(rng, n) + passage[n % 15 :] + generate_words(rng, 60 - n)
        for n in range(60)
    ]
    texts += [
        ["la"] * n + ["di"] + ["la", "lo"] * n for n in (24, 25, 26, 49, 50, 51, 200)
    ]
    texts += [
        long,
        long[-50:],
        long[500:549],
        replace_random_words(rng, long, 40),
        passage[:49],
        passage[:49],
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 50)


@pytest.mark.parametrize("texts_per_batch", [1, 7, 1000])
def test_matches_brute_force_on_highly_branched_graph(
    spark, configure, texts_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": texts_per_batch})
    rng = random.Random(2)
    texts = [generate_words(rng, rng.randrange(40), vocabulary=2) for _ in range(150)]
    assert_matches_brute_force(spark, texts, 11)


def test_cross_batch_spans_are_split_at_junctions(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    docs = documents(spark, ["a b c d e f", "x b c d e y", "c d e f", "a b x d e"])
    expected = [(1, 1, 4, 0, 1), (1, 2, 5, 0, 2), (2, 0, 3, 0, 2), (2, 1, 4, 0, 3)]
    assert_rows_equal(repeated_spans(docs, 3), expected)


def test_span_count_is_bounded_for_frequent_passage_with_many_junctions(spark):
    rng = random.Random(3)
    passage = generate_words(rng, 120)
    texts = [generate_words(rng, 9) + passage for _ in range(1000)] + [
        passage[:n] for n in range(50, 120)
    ]
    spans = repeated_spans(documents(spark, texts)).collect()
    assert len(spans) < 2 * len(texts)
    for doc_id, start, end, source_id, source_start in spans:
        assert source_id < doc_id
        assert (
            texts[doc_id][start:end] == texts[source_id][source_start:][: end - start]
        )


def test_span_count_is_bounded_for_periodic_passage(spark):
    texts = [[f"own{doc_id}", *["tick", "tock"] * 60] for doc_id in range(500)]
    assert repeated_spans(documents(spark, texts)).count() < 2 * len(texts)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, " a b c ", " a b c ", 0),
        (2, "x\n\ny a\tb  c  a b c z\nz", "x\n\ny a\tb  c  z\nz", 3),
        *[(3, "a b c", "", 3)] * 2,
        *[(4, "p q r p q r", "p q r p q r", 0)] * 2,
        (5, "A b c", "A b c", 0),
        (6, None, None, 0),
        (7, "", "", 0),
        (None, "a b c", "a b c", 0),
    ]
    docs = spark.createDataFrame([row[:2] for row in rows], DOCUMENTS_SCHEMA)
    result = remove_repeats(
        with_conflicting_columns(docs, "n_removed", "spans", "doc", "cut"), 3
    )
    assert_rows_equal(
        result, [(doc_id, text, n, *["mine"] * 4) for doc_id, _, text, n in rows]
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
