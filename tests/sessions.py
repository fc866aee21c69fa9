"""Temporary configuration overrides for the shared SparkSession."""

from contextlib import contextmanager

import pytest

from lodgelens.operators import grid, joins, nearest
from lodgelens.plans.alternatives import search


@contextmanager
def override_conf(spark, settings):
    """Override session settings and restore their original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark):
    """Force large-table code paths on small inputs: shuffles, salting and multiple partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_conf(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SHARD", 20)
        patch.setattr(grid, "POINTS_PER_SHARD", 20)
        patch.setattr(grid, "SHAPES_PER_SHARD", 20)
        patch.setattr(nearest, "DESCENT_PAYS_ABOVE", 0)
        patch.setattr(search, "CROWD", 1)
        patch.setattr(search, "FLOORS_PAY_ABOVE", 0)
        yield
