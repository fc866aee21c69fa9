"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.llm import jobs, near_copies, tiles
from lodgelens.llm.near_copies import drop_near_copies, jaccard_components
from lodgelens.llm.partenum import (
    ShingleSets,
    band_ranges,
    signatures,
    signatures_per_set,
)
from tests.brute_force import connected_component_ids
from tests.comparing import DEFINITIONS, assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)
from tests.metrics import (
    capture_operator_metrics,
    count_output_rows,
    measure_shuffle_bytes,
)


def brute_force_near_duplicates(texts, width, threshold):
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in texts
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    component_ids = connected_component_ids(set(range(len(shingle_sets))), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (n, len(shingles), component_ids[n], degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.integers(1, 600), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_shared_signatures_exceed_spare_count_at_threshold(
    n_common, percent, split, seed
):
    threshold = Fraction(percent, 100)
    union_size = int(n_common / threshold)
    shingles = np.random.default_rng(seed).integers(
        2**64, size=union_size, dtype=np.uint64
    )
    n_left_only = round(split * (union_size - n_common))
    left = shingles[: n_left_only + n_common]
    right = shingles[n_left_only:]
    sigs = signatures(
        ShingleSets(np.append(left, right), np.array([len(left), len(right)])),
        threshold,
    )
    band = min(sigs.band[sigs.row == row].max() for row in (0, 1))
    in_band = sigs.band == band
    shared = np.intersect1d(
        *(sigs.signature[in_band & (sigs.row == row)] for row in (0, 1))
    )
    assert len(shared) > sigs.spare[in_band].max()


def test_job_matches_reference_sql(spark, small_dir):
    result = jobs.near_copy_groups(spark, small_dir)
    assert_matches_sql(result, small_dir, DEFINITIONS["near_copy_groups"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("width, threshold", [(5, 0.8), (2, 0.5)])
def test_matches_brute_force_on_skewed_clusters_chains_and_short_texts(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 10_000)
    rng = random.Random(width)
    base = generate_words(rng, 150)
    boilerplate = generate_words(rng, 60)
    long = generate_words(rng, 60_000)
    texts = [base] * 40 + [
        replace_random_words(rng, base, 1 + n % 5) for n in range(120)
    ]
    texts += [long[start : start + 100] for start in range(0, 400, 9)]
    texts += [boilerplate + generate_words(rng, n) for n in range(0, 120, 2)]
    texts += [generate_words(rng, n % 12, vocabulary=2) for n in range(120)]
    texts += [long, replace_random_words(rng, long, 900)]
    rng.shuffle(texts)
    result = jaccard_components(documents(spark, texts), width, threshold)
    assert_rows_equal(result, brute_force_near_duplicates(texts, width, threshold))


def test_candidate_rows_are_bounded_for_skewed_cluster_and_exclude_boilerplate(
    spark, monkeypatch
):
    candidate_ids = []

    def verify_packs_spy(candidates, **kwargs):
        candidate_ids.extend(row.doc_id for row in candidates.collect())
        return tiles.verify_packs(candidates, **kwargs)

    monkeypatch.setattr(near_copies, "verify_packs", verify_packs_spy)
    rng = random.Random(4)
    base = generate_words(rng, 200)
    boilerplate = generate_words(rng, 50)
    texts = [replace_random_words(rng, base, 2) for _ in range(1000)]
    texts += [boilerplate + generate_words(rng, 200) for _ in range(1000)]
    components = jaccard_components(documents(spark, texts))
    assert components.select("component_id").distinct().count() == 1001
    assert len(candidate_ids) < 3000 and max(candidate_ids) < 1000


def test_connects_large_cluster_without_comparing_all_block_pairs(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 10_000)
    rng = random.Random(5)
    base = generate_words(rng, 200)
    texts = [replace_random_words(rng, base, 2) for _ in range(600)] + [
        replace_random_words(rng, base, 4) for _ in range(12)
    ]
    with capture_operator_metrics(spark, "Generate") as metrics:
        result = jaccard_components(documents(spark, texts), count_links=False)
    assert_rows_equal(
        result, [row[:3] for row in brute_force_near_duplicates(texts, 5, 0.8)]
    )
    assert 0 < count_output_rows(metrics, "n_met") < 5 * len(texts)


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(17, 20), Fraction(1)])
@pytest.mark.parametrize(
    "sizes", [np.arange(700), np.repeat([0, 1, 342, 343], [9, 9, 5000, 1])]
)
def test_band_load_is_balanced_across_tasks(threshold, sizes):
    shingles = np.random.default_rng(6).integers(
        2**64, size=sizes.sum(), dtype=np.uint64
    )
    sigs = signatures(ShingleSets(shingles, sizes), threshold)
    n_sets = [
        ((low <= sizes) & (sizes <= high)).sum() for low, high in band_ranges(threshold)
    ]
    assert n_sets == [
        len(set(sigs.row[sigs.band == band])) for band in range(len(n_sets))
    ]
    band_loads = n_sets * signatures_per_set(threshold)
    task_loads = np.bincount(
        near_copies._assign_tasks(sigs.signature, sigs.band, band_loads, 20)
    )
    assert len(task_loads) == 20 and task_loads.max() < 1.1 * task_loads.mean()


def test_shuffle_size_is_stable_as_partition_count_grows(spark, configure):
    rng = random.Random(7)
    docs = documents(
        spark, [generate_words(rng, int(60 * 50 ** rng.random())) for _ in range(1500)]
    )

    def get_shuffle_bytes(n_partitions):
        configure({"spark.sql.shuffle.partitions": n_partitions})
        return measure_shuffle_bytes(spark, lambda: jaccard_components(docs))

    assert get_shuffle_bytes(48) < 1.06 * get_shuffle_bytes(4)


def test_components_handle_null_blank_and_duplicate_rows(spark):
    rng = random.Random(8)
    words = generate_words(rng, 200)
    text = " ".join(words)
    near_dup = " ".join(replace_random_words(rng, words, 1))
    rows = [
        (1, text),
        (1, text),
        (2, near_dup),
        (2, near_dup.upper()),
        (3, text),
        (None, near_dup),
    ]
    rows += [(4, None), (4, None), (5, ""), (6, " \n")]
    expected = [(1, 196, 1, 2), (2, 196, 1, 2), (3, 196, 1, 2)]
    expected += [(4, 0, 4, 0), (5, 0, 5, 0), (6, 0, 6, 0)]
    assert_rows_equal(
        jaccard_components(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), expected
    )
    assert_rows_equal(
        jaccard_components(spark.createDataFrame(rows[6:], DOCUMENTS_SCHEMA)),
        expected[3:],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, "Tiny text"), (1, "Tiny text"), (2, " tiny\nTEXT "), (3, "É"), (4, "é")]
    rows += [(5, None), (6, None), (7, " \t"), (None, "Tiny text")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "component_id", "count"
    )
    expected = [rows[0], *rows[3:8]]
    assert_rows_equal(
        drop_near_copies(docs), [(*row, *["mine"] * 3) for row in expected]
    )


def test_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
