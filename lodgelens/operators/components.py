"""Connected components using randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators import joins
from lodgelens.workspace import materialize, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``source``, ``target``) with its ``component``.

    A component is identified by one of its nodes. In each pass, every node selects the minimum-hash
    node among itself and its neighbours, then takes that node's selection as its leader. The groups
    are contracted into the nodes of the next pass. The graph shrinks by a constant factor each
    time, so the number of passes is logarithmic, even for long chains. Using a hash as the random
    priority keeps task retries deterministic.
    """
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_all(edges))


def _contract_all(edges: DataFrame) -> DataFrame:
    edges = materialize(edges.select("source", "target"))
    n_edges = edges.count()
    passes = [(_select_leaders(edges, n_edges, seed=0), n_edges)]
    while n_edges := (edges := _contract(edges, *passes[-1])).count():
        passes.append((_select_leaders(edges, n_edges, seed=len(passes)), n_edges))

    # Propagate labels in reverse to keep the joins small: each pass joins only with the next one.
    labels, _ = passes.pop()
    for leaders, n_edges in reversed(passes):
        labels = _relabel_nodes(leaders, "component", labels, n_edges)
    return labels


def _select_leaders(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    min_end = F.expr(
        f"if(xxhash64(source, {seed}) < xxhash64(target, {seed}), source, target)"
    )
    candidates = edges.select(
        F.expr("explode(array(source, target)) AS node"), min_end.alias("end")
    )
    min_hash_node = F.min_by("end", F.xxhash64("end", F.lit(seed)))
    parents = candidates.groupBy("node").agg(min_hash_node.alias("component"))
    return materialize(_relabel_nodes(parents, "component", parents, n_edges))


def _contract(edges: DataFrame, leaders: DataFrame, n_edges: int) -> DataFrame:
    contracted = edges
    for endpoint in ("source", "target"):
        contracted = _relabel_nodes(
            contracted, endpoint, leaders, n_edges, counted=edges
        )
    return materialize(
        contracted.filter("source <> target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    n_edges: int,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one.

    If the graph is large enough to have hot keys, the join is salted using key counts from
    ``counted``, which defaults to ``df``.
    """
    mapping = labels.selectExpr(f"node AS {column}", "component AS _to")
    if n_edges > joins.ROWS_PER_SHARD:
        degrees = (counted or df).groupBy(column).count()
        joined = joins.salted_join(df, mapping, [column], "left", key_counts=degrees)
    else:
        joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_to", column)).select(*df.columns)
