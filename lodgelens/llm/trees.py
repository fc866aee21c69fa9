"""Distributed preorder traversal of trees of any size, without collecting a tree in one task.

An Euler tour enters and exits each node once, and each step's predecessor is derived from the
node's parent, previous sibling and last child. Pointer jumping then ranks the steps in a
logarithmic number of joins, none of which has a hot key. See Tarjan and Vishkin, "An
efficient parallel biconnectivity algorithm", 1985.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import store, stored_result
from lodgelens.operators.joins import salted_join
from lodgelens.operators.ranking import aggregate_preceding, range_slice


@stored_result
def preorder(nodes: DataFrame) -> DataFrame:
    """Compute the 1-based preorder ``position`` and the ``depth`` of each ``node`` per ``tree``.

    Nodes must be numbered consecutively from 1 within each tree. Node 1 is the root, and every
    other node's ``parent`` must have a smaller number. Siblings are visited in ascending order.
    """
    tree_stats = store(
        nodes.groupBy("tree").agg(
            F.count("*").alias("count"),
            F.expr("count_if(parent < node - 1) > 0").alias("branches"),
        )
    )
    with_stats = store(salted_join(nodes, tree_stats, ["tree"], key_counts=tree_stats))
    result = with_stats.filter("NOT branches").selectExpr(
        "tree", "node", "node AS position", "node - 1 AS depth"
    )
    steps = store(_euler_tour_steps(with_stats.filter("branches")))
    stride = 1
    max_steps = steps.agg(F.zeroifnull(F.max("n_steps"))).first()[0]
    while stride < max_steps:
        steps = store(_jump_pointers(steps.filter(F.col("n_steps") > stride)))
        stride = stride * 2
        finished = steps.filter((F.col("n_steps") <= stride) & (F.col("step") > 0))
        result = result.union(
            finished.selectExpr("tree", "step", "entered", "entered - left - 1")
        )
    return result


def _euler_tour_steps(nodes: DataFrame) -> DataFrame:
    """Build each node's entry step (numbered ``node``) and exit step (numbered ``-node``)."""
    parent_key = ["tree", "parent"]
    sliced = range_slice(nodes, parent_key, ["node"])
    last_children = nodes.groupBy(*parent_key).max("node").toDF("tree", "node", "child")
    steps_expr = """inline(array(
        named_struct('step', node, 'back', coalesce(-elder, parent), 'entered', 1L, 'left', 0L),
        named_struct('step', -node, 'back', coalesce(-child, node), 'entered', 0L, 'left', 1L)))"""
    return (
        aggregate_preceding(sliced, parent_key, ["node"], F.max, F.col("node"), "elder")
        .join(last_children, ["tree", "node"], "left")
        .selectExpr("tree", "2 * count AS n_steps", steps_expr)
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Double the distance of each ``back`` pointer, accumulating the entry and exit counts."""
    predecessors = steps.selectExpr(
        "tree",
        "step AS back",
        "named_struct('back', back, 'entered', entered, 'left', left) AS by",
    )
    updated = (
        steps.join(predecessors, ["tree", "back"])
        .withColumns(
            {name: F.col(name) + F.col(f"by.{name}") for name in ("entered", "left")}
        )
        .withColumn("back", F.col("by.back"))
    )
    return steps.filter("back IS NULL").unionByName(updated.drop("by"))
