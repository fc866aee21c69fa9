"""Tests for invertible fingerprints, checked against exact set differences."""

import random

import pytest

from lodgelens.llm import fingerprints
from lodgelens.llm.fingerprints import fingerprint, paragraph_digests
from tests.comparing import assert_rows_equal
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(1)
    pairs = []
    for n_changes in [0, 1, 2, 3, 5, 8, 13, 40, 150] * 10 + [20_000]:
        lines = [
            f"Paragraph {rng.random()}." for _ in range(n_changes + rng.randrange(300))
        ]
        n_removed = rng.randint(0, n_changes)
        old = lines[:n_removed] + lines[n_changes:]
        new = lines[n_removed:]
        pairs.append(("\n".join(old), "\n\n".join(new), n_changes))
    texts = spark.createDataFrame(pairs, "old string, new string, n_changes int")
    return texts.withColumns({name: paragraph_digests(name) for name in ("old", "new")})


def diff_old_and_new(row):
    return sorted(set(row.old) - set(row.new)), sorted(set(row.new) - set(row.old))


def test_retries_with_larger_sketches_until_diff_is_decoded(versions):
    rows = versions.withColumn(
        "found", fingerprints.paragraph_changes("old", "new")
    ).collect()
    for row in rows:
        assert (row.found.removed, row.found.added) == diff_old_and_new(row)
        assert row.found.likeness == pytest.approx(
            1 - row.n_changes / max(len({*row.old, *row.new}), 1)
        )
        assert row.n_changes <= row.found.n_cells <= max(400, 25 * row.n_changes)


def test_subtraction_decodes_small_diffs_and_reports_decode_failures(versions):
    diff = fingerprints.subtract_fingerprints(fingerprint("old"), fingerprint("new"))
    for row in versions.withColumn("found", diff).collect():
        assert row.found.decoded == (
            (row.found.removed, row.found.added) == diff_old_and_new(row)
        )
        assert row.found.decoded or row.n_changes > 3


def test_fingerprints_have_fixed_size_and_ignore_layout(spark):
    docs = documents(spark, ["a\nb", " b \r\n\n\na\na", "a b", None, "", " \n "])
    sketches = [
        row[0] for row in docs.select(fingerprint(paragraph_digests("text"))).collect()
    ]
    assert (
        sketches[0] == sketches[1] != sketches[2] and sketches[3:] == [bytes(384)] * 3
    )
    assert {len(sketch) for sketch in sketches} == {384}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    old_df = spark.createDataFrame(
        [(1, "a\nb"), (1, "a\nb"), (2, None), (3, "c"), (None, "x")], DOCUMENTS_SCHEMA
    )
    new_df = spark.createDataFrame(
        [(1, "a\nc\nd"), (2, ""), (4, "e")], DOCUMENTS_SCHEMA
    )
    changes = fingerprints.compare_versions(
        with_conflicting_columns(old_df, "old", "changes"), new_df
    )
    sizes = changes.selectExpr("doc_id", "size(removed)", "size(added)", "likeness")
    assert_rows_equal(
        sizes, [(1, 1, 2, 0.25), (2, 0, 0, 1.0), (3, 1, 0, 0.0), (4, 0, 1, 0.0)]
    )
    assert fingerprints.compare_versions(*[documents(spark, [])] * 2).collect() == []
