"""Helpers for capturing execution metrics recorded by Spark listeners."""

import re
from contextlib import contextmanager
from typing import NamedTuple


class OperatorMetrics(NamedTuple):
    """Name, description and row count of an operator in an executed plan."""

    name: str
    detail: str
    n_rows: int


@contextmanager
def capture_operator_metrics(spark, name_pattern, counted="number of output rows"):
    """Capture metrics for operators run in the block whose names match ``name_pattern``.

    The yielded list is only populated once the block exits.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    operators = []

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList()

    first_id = (
        0
        if (previous := list_executions()).isEmpty()
        else previous.last().executionId() + 1
    )
    yield operators
    for execution_id in range(first_id, list_executions().last().executionId() + 1):
        values = store.executionMetrics(execution_id).mkString("\n")
        counts = dict(re.findall(r"(?m)^(\d+) -> ([\d,]+)$", values))
        nodes = store.planGraph(execution_id).allNodes()
        for node in map(nodes.apply, range(nodes.size())):
            if re.search(name_pattern, node.name()):
                metric = re.search(rf"{counted},(\d+)", node.metrics().toString())
                # Operators that Spark skipped because of empty input have no metrics.
                n_rows = counts.get(metric and metric[1], "0").replace(",", "")
                operators.append(OperatorMetrics(node.name(), node.desc(), int(n_rows)))


def count_output_rows(operators, detail=""):
    """Sum the row counts of operators whose description contains ``detail``."""
    return sum(operator.n_rows for operator in operators if detail in operator.detail)


def capture_shuffle_metrics(spark):
    """Like ``capture_operator_metrics``, but count shuffle records written per Exchange."""
    return capture_operator_metrics(spark, "^Exchange", "shuffle records written")


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the shuffle bytes it wrote. Assumes local mode."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
