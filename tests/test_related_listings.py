"""Compare text similarity, guest co-occurrence and centrality with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from lodgelens.operators import cooccurrence, products
from lodgelens.operators.components import connected_components
from lodgelens.operators.pagerank import bipartite_pagerank
from lodgelens.plans.alternatives import jobs
from tests import brute_force
from tests.comparing import DEFINITIONS, assert_rows_equal, run_query


def test_similar_descriptions_match_brute_force_top_five(spark, either_dir):
    weights_sql = f"""
        SELECT city, id, term, occurrences * idf
        FROM ({DEFINITIONS["term_frequency"]})
        JOIN ({DEFINITIONS["document_frequency"]}) USING (term)
        JOIN listings USING (id)
        WHERE city IS NOT NULL"""
    vectors_by_city = defaultdict(lambda: defaultdict(dict))
    for city, listing, term, weight in run_query(either_dir, weights_sql):
        vectors_by_city[city][listing][term] = weight
    actual = defaultdict(list)
    for row in sorted(jobs.similar_descriptions(spark, either_dir).collect()):
        actual[row.id].append(row)

    for vectors in vectors_by_city.values():
        matrix = brute_force.cosine_similarity_matrix(list(vectors.values()))
        np.fill_diagonal(matrix, 0)
        for listing, similarities in zip(vectors, matrix):
            rows, scores = actual.pop(listing, []), dict(zip(vectors, similarities))
            top_scores = sorted(similarities[similarities > 0], reverse=True)[:5]
            assert [row.rank for row in rows] == list(range(1, len(top_scores) + 1))
            assert len({row.other_id for row in rows}) == len(top_scores)
            assert [row.similarity for row in rows] == pytest.approx(
                top_scores, rel=1e-9
            )
            assert [scores[row.other_id] for row in rows] == pytest.approx(
                top_scores, rel=1e-9
            )
    assert not actual


@pytest.mark.usefixtures("as_if_large")
def test_top_k_dot_products_across_blocks_with_ties_and_unmatched_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(products, "ENTRIES_PER_BLOCK", 40)
    rng = random.Random(5)
    vectors = [
        dict.fromkeys(rng.sample(range(30), n % 5), 1.0 + n % 2) for n in range(120)
    ]
    vectors.append(dict.fromkeys(range(200), 1.0))
    groups = [*("ab"[n % 7 == 0] for n in range(120)), "alone"]
    rows, expected = [], []
    for n, vector in enumerate(vectors):
        rows.append((n, groups[n], n % 3 != 1, list(vector), list(vector.values())))
        ranked = sorted(
            (-sum(weight * other.get(term, 0) for term, weight in vector.items()), m)
            for m, other in enumerate(vectors)
            if m != n and groups[m] == groups[n] and n % 3 != 1
        )
        expected += [(n, m, -product) for product, m in ranked[:3] if product]
    schema = "id bigint, group string, asks boolean, terms array<bigint>, weights array<double>"
    assert_rows_equal(
        products.top_k_dot_products(spark.createDataFrame(rows, schema), 3), expected
    )


def test_centrality_matches_pagerank_after_twenty_iterations(spark, either_dir):
    query = """SELECT DISTINCT listing_id, 'guest ' || reviewer_id FROM reviews
               WHERE reviewer_id IS NOT NULL AND listing_id IN (SELECT id FROM listings)"""
    ranks = brute_force.pagerank(run_query(either_dir, query), 20)
    expected = [(node, *rank) for node, rank in ranks.items() if isinstance(node, int)]
    assert_rows_equal(jobs.listing_centrality(spark, either_dir), expected)


@pytest.mark.parametrize("iterations", [0, 3])
def test_pagerank_respects_iteration_count(spark, iterations):
    edges = [(1, "a"), (1, "b"), (2, "b"), (3, "c")]
    ranks = brute_force.pagerank(edges, iterations)
    scores = bipartite_pagerank(
        spark.createDataFrame(edges, ["x", "y"]), "x", "y", iterations
    )
    assert_rows_equal(scores, [(node, *ranks[node]) for node in (1, 2, 3)])


@pytest.mark.parametrize("longest_list", [4, 256])
def test_top_cooccurring_items_are_exact_with_many_large_baskets(
    spark, monkeypatch, longest_list
):
    monkeypatch.setattr(cooccurrence, "LONGEST_LIST", longest_list)
    monkeypatch.setattr(cooccurrence, "SMALL_BASKET", 4)
    rng = random.Random(3)
    baskets = [
        rng.sample(range(150), size)
        for size in [140, 120, 60, 60, 30, 9, 9, 5] + [3] * 40
    ]
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in range(150):
        ranked = sorted(
            (-n, other) for (first, other), n in pair_counts.items() if first == item
        )[:3]
        expected += [
            (item, rank, other, -n) for rank, (n, other) in enumerate(ranked, 1)
        ]
    rows = [(item, basket) for basket, items in enumerate(baskets) for item in items]
    actual = cooccurrence.top_cooccurring_items(
        spark.createDataFrame(rows, "item long, basket long"), 3
    )
    assert_rows_equal(actual, expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -1)]
    )
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, ["source", "target"])
        ).collect()
    )
    expected = brute_force.connected_component_ids(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == 3
