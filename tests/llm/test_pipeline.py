"""Tests that the pipeline removes the bad data injected into a corpus and nothing else."""

import random

import pytest

import corpus_pipeline
from lodgelens.llm.storage import store
from lodgelens.llm.tables import TABLES, read_table
from lodgelens.schemas import to_ddl
from tests.llm.corpus import (
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)

LANGUAGES = ("en", "en", "en", "de", "es", "fr")
CLEAN, JUNK = range(120), range(120, 180)
COPY, NEAR_COPY, QUOTING, EXCERPT, LEAK, BLANK = range(200, 206)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = {n: generate_words(rng, 200, LANGUAGES[n % 6], 400) for n in CLEAN}
    texts |= {
        n: [f"{word.upper()}!!" for word in generate_words(rng, 3)] * 30 for n in JUNK
    }
    benchmark_item = generate_words(rng, 20, "en", 400)
    unique_prefix = generate_words(rng, 150, "en", 400)
    texts |= {
        COPY: texts[0],
        NEAR_COPY: replace_random_words(rng, texts[1], 3),
        QUOTING: unique_prefix + texts[2][:60],
        EXCERPT: texts[3][:100],
        LEAK: generate_words(rng, 150, "en", 400)
        + replace_random_words(rng, benchmark_item, 1),
        BLANK: [],
    }
    joined = {n: " ".join(words) for n, words in texts.items()}
    tables = {
        "documents": [
            (n, text or None, LANGUAGES[n % 6], None, len(text))
            for n, text in joined.items()
        ],
        "labels": [(n, int(n in CLEAN), 0) for n in (*CLEAN, *JUNK)],
        "benchmark": [(0, " ".join(benchmark_item))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, to_ddl(TABLES[name])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, planted_dir):
    docs = with_conflicting_columns(
        read_table(spark, planted_dir, "documents"), "score", "n_removed", "doc"
    )
    original_rows = {row.doc_id: row for row in docs.collect()}
    docs = docs.union(docs.filter("doc_id = 5"))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK, [COPY, NEAR_COPY], [EXCERPT], [LEAK]]
    ):
        result = store(stage(spark, docs, planted_dir))
        assert result.dtypes == docs.dtypes
        assert {
            row.doc_id for row in docs.join(result, "doc_id", "anti").collect()
        } == set(dropped_ids)
        docs = result

    (changed,) = [row for row in docs.collect() if row != original_rows[row.doc_id]]
    assert changed.text.split() == original_rows[QUOTING].text.split()[:150]
    assert changed.n_chars == len(changed.text) and docs.count() == len(CLEAN) + 2

    lang_counts = (
        corpus_pipeline.mix_domains(spark, docs, planted_dir).groupBy("lang").count()
    )
    assert dict(lang_counts.collect()) == pytest.approx(
        {"en": 48, "de": 24, "es": 24, "fr": 24}, abs=7
    )


def test_empty_input(spark, tmp_path):
    for name, columns in TABLES.items():
        spark.createDataFrame([], to_ddl(columns)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    mixture = corpus_pipeline.run(spark, str(tmp_path))
    assert mixture.columns == [*TABLES["documents"], "copy"] and mixture.collect() == []
