"""Tests that results are unchanged when every step must recompute lost shuffle output."""

import random

import pytest

from lodgelens.filesystem import exists
from lodgelens.llm import storage
from lodgelens.llm.near_copies import jaccard_components
from lodgelens.llm.repeats import repeated_spans
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import documents, replace_random_words, generate_words
from tests.test_recovery import simulate_shuffle_output_loss


@pytest.mark.parametrize("operator", [jaccard_components, repeated_spans])
def test_result_is_unchanged_after_shuffle_output_loss(spark, monkeypatch, operator):
    rng = random.Random(1)
    base_texts = [generate_words(rng, 120) for _ in range(10)]
    docs = documents(
        spark, [replace_random_words(rng, base_texts[n % 10], n % 3) for n in range(60)]
    )
    expected = collect_sorted_rows(operator(docs))
    original_write = storage._write

    def write_after_shuffle_loss(df, path):
        df.collect()
        simulate_shuffle_output_loss(spark)
        return original_write(spark.createDataFrame(df.collect(), df.schema), path)

    monkeypatch.setattr(storage, "_write", write_after_shuffle_loss)
    assert_rows_equal(operator(docs), expected)


def test_stored_result_deletes_intermediate_files_and_preserves_conf(spark):
    intermediates = []
    original_conf = spark.conf.getAll

    @storage.stored_result
    def double_ids(df):
        intermediates.append(storage.store(df))
        return intermediates[0].selectExpr("id * 2 AS id")

    assert_rows_equal(double_ids(spark.range(2)), [(0,), (2,)])
    assert not any(exists(spark, path) for path in intermediates[0].inputFiles())
    assert spark.conf.getAll == original_conf
