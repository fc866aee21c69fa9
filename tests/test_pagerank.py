"""PageRank's total broadcast size is bounded across all iterations."""

from lodgelens.operators import broadcasts
from lodgelens.operators.pagerank import bipartite_pagerank
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.metrics import capture_operator_metrics, count_output_rows


def test_broadcast_limit_is_shared_across_iterations(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "BROADCAST_LIMIT_BYTES", 24 * 400)
    edges = [(n % 40, f"guest {n % 301}") for n in range(700)]
    with capture_operator_metrics(spark, "BroadcastExchange") as broadcast_metrics:
        scores = bipartite_pagerank(
            spark.createDataFrame(edges, ["x", "y"]), "x", "y", 6
        )
    assert count_output_rows(broadcast_metrics) <= 400
    ranks = brute_force.pagerank(edges, 6)
    assert_rows_equal(scores, [(node, *ranks[node]) for node in range(40)])
