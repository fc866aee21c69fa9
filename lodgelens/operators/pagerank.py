"""PageRank on an undirected bipartite graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators import joins
from lodgelens.operators.broadcasts import fits_broadcast
from lodgelens.workspace import materialize, materialize_with_cleanup

_STEPS_PER_PLAN = 5
"""Scores are materialized at this interval, and after the last iteration, to truncate lineage."""
_BYTES_PER_SCORE = 24


def bipartite_pagerank(
    links: DataFrame,
    side: str,
    other_side: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return the ``degree`` and ``score`` of each node in column ``side`` of distinct ``links``.

    Scores are initialized uniformly and sum to 1 across both sides. A side's scores depend only
    on the other side's previous scores, so each iteration computes only the side needed for the
    final result.
    """
    iterate = partial(_iterate, links, side, other_side, iterations, damping)
    return materialize_with_cleanup(links.sparkSession, iterate)


def _iterate(
    links: DataFrame, side: str, other_side: str, iterations: int, damping: float
) -> DataFrame:
    sides = [
        _BipartiteSide(links, side, other_side, iterations),
        _BipartiteSide(links, other_side, side, iterations),
    ]
    n_nodes = max(sum(graph_side.n_nodes for graph_side in sides), 1)
    scores = sides[iterations % 2].degrees.withColumn("score", F.lit(1 / n_nodes))
    try:
        for remaining in range(iterations, 0, -1):
            contributions = (
                sides[remaining % 2]
                .send(scores)
                .groupBy(F.col("neighbour").alias("node"))
            )
            scores = contributions.agg(
                F.count("*").alias("degree"),
                (F.sum("share") * damping + (1 - damping) / n_nodes).alias("score"),
            )
            if remaining % _STEPS_PER_PLAN == 1:
                scores = materialize(scores)
    finally:
        for graph_side in sides:
            graph_side.edges.unpersist()
    return scores.withColumnRenamed("node", side)


class _BipartiteSide:
    """One side's outgoing edges, prepared once so that each join only has to transfer the scores.

    Broadcasts pass through the driver, so a side's scores are broadcast only if their total size
    over all iterations is small. Otherwise the edges are partitioned and sorted by node, and
    high-degree nodes are salted, with the node's score replicated to each shard.
    """

    def __init__(
        self, links: DataFrame, node: str, neighbour: str, iterations: int
    ) -> None:
        self.edges = links.select(
            F.col(node).alias("node"), F.col(neighbour).alias("neighbour")
        )
        self.degrees = self.edges.groupBy("node").agg(F.count("*").alias("degree"))
        self.n_nodes, max_degree = self.degrees.agg(
            F.count("*"), F.zeroifnull(F.max("degree"))
        ).first()
        self._is_small = fits_broadcast(
            links, self.n_nodes * _BYTES_PER_SCORE * iterations
        )
        self._shards = F.ceil(F.col("degree") / joins.ROWS_PER_SHARD)
        self._keys = ["node"]
        if self._is_small:
            return
        if max_degree > joins.ROWS_PER_SHARD:
            self._keys.append("shard")
            hubs = self.degrees.filter(self._shards > 1)
            salt = F.pmod(F.xxhash64("neighbour"), F.coalesce(self._shards, F.lit(1)))
            joined = joins.lookup_join(self.edges, hubs, ["node"], "left")
            self.edges = joined.select("node", "neighbour", salt.alias("shard"))
        self.edges = (
            self.edges.repartition(*self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def send(self, scores: DataFrame) -> DataFrame:
        """Return each edge with the ``share`` of its node's score contributed to ``neighbour``."""
        if "shard" in self._keys:
            scores = scores.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), self._shards - 1))
            )
        shares = scores.select(*self._keys, F.expr("score / degree AS share"))
        return self.edges.join(
            shares.hint("broadcast" if self._is_small else "merge"), self._keys
        )
