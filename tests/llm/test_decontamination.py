"""Tests for benchmark decontamination, checked against a brute-force n-gram comparison."""

import random
from itertools import combinations

import pytest

from lodgelens.llm import jobs
from lodgelens.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    detect_contamination,
    decontaminate,
)
from tests.comparing import assert_rows_equal, run_query
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def find_covered_terms(texts, items):
    return {
        (doc_id, item_id, start + offset)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for start in range(len(text) - 12)
        for item_pos in range(len(item) - 12)
        if sum(
            a != b
            for a, b in zip(text[start : start + 13], item[item_pos : item_pos + 13])
        )
        <= 2
        for offset in range(13)
    }


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_job_flags_documents_containing_benchmark_items(spark, small_dir):
    query = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    contaminated_df = jobs.benchmark_contamination(spark, small_dir).filter(
        "contaminated"
    )
    assert_rows_equal(contaminated_df.select("doc_id"), run_query(small_dir, query))


@pytest.mark.usefixtures("as_if_large")
def test_overlaps_allow_any_two_substitutions_but_not_three(spark):
    rng = random.Random(1)
    items = [generate_words(rng, 13), generate_words(rng, 30, vocabulary=2)]
    edit_positions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        generate_words(rng, doc_id % 4)
        + [w + "x" * (i in positions) for i, w in enumerate(items[0])]
        for doc_id, positions in enumerate(edit_positions)
    ]
    texts += [generate_words(rng, 40, vocabulary=2) for _ in range(30)]
    spans = benchmark_overlaps(
        documents(spark, texts), documents(spark, items).toDF("item_id", "text")
    )
    actual = [
        (*row[:2], pos) for row in spans.collect() for pos in range(row.start, row.end)
    ]
    assert sorted(actual) == sorted(find_covered_terms(texts, items))
    assert {doc_id for doc_id, item_id, _ in actual if item_id == 0} == set(range(78))


def test_handles_short_items_edge_case_rows_and_conflicting_columns(spark):
    # Synthetic benchmark questions.
    long = "which of the five rivers of the north runs dry in a cold spring"
    short = "a b c d e f g h"
    items = [
        (1, long),
        (1, long),
        (2, long),
        (3, short),
        (4, "yes"),
        (5, None),
        (6, ""),
    ]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    contaminated = [
        (1, long.upper().replace(" ", ", ")),
        (2, f"{'filler ' * 200_000}{short}"),
    ] * 2
    clean = [(3, "a b c d e f g x yes"), (4, None), (5, ""), (None, "fine")]
    docs = with_conflicting_columns(
        spark.createDataFrame(contaminated + clean, DOCUMENTS_SCHEMA), "seed", "item_id"
    )
    assert_rows_equal(
        decontaminate(docs, benchmark), [(*row, *["mine"] * 3) for row in clean]
    )
    expected = [(1, True, [1], 14), (2, True, [3], 8)] * 2 + [
        (n, False, [], 0) for n, _ in clean
    ]
    assert_rows_equal(detect_contamination(docs, benchmark), expected)


def test_empty_input(spark):
    docs = documents(spark, ["a b c d e f g h"])
    empty_df = documents(spark, [])
    assert decontaminate(docs, empty_df.toDF("item_id", "text")).count() == 1
    assert detect_contamination(empty_df, docs.toDF("item_id", "text")).collect() == []
