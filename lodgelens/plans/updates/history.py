"""Listing price history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.ranking import aggregate_preceding, range_slice, top_k
from lodgelens.plans.updates.stores import with_initial_version
from lodgelens.workspace import materialize


def price_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per constant-price period, from each listing's initial row and its updates.

    A deletion closes a period without opening one. ``valid_from`` is null for a period that starts
    with the initial row, and the exclusive ``valid_to`` is null for a period that is still open.
    A listing may have any number of updates, so its history is processed in range partitions.
    """
    columns = ("id", "scraped_at", "removed", "price")
    deduplicated = top_k(updates, ["id", "scraped_at"], [F.desc("update_id")], 1)
    observations = (
        with_initial_version(listings)
        .select(*columns)
        .unionByName(deduplicated.select(*columns))
    )

    keys, order_by = ["id"], ["scraped_at"]
    state = F.expr("struct(removed, if(removed, NULL, price) AS price)")
    timestamped_state = F.struct("scraped_at", state.alias("state"))
    with_previous = aggregate_preceding(
        range_slice(observations, keys, order_by),
        keys,
        order_by,
        F.max,
        timestamped_state,
        "last",
    )
    changes = materialize(
        with_previous.filter(~state.eqNullSafe(F.col("last.state"))).drop("last")
    )

    starts_period = F.expr("int(NOT removed)")
    changes = aggregate_preceding(
        changes, keys, order_by, F.sum, starts_period, "earlier_periods"
    )
    changes = aggregate_preceding(
        changes,
        keys,
        [F.desc("scraped_at")],
        F.min,
        F.col("scraped_at"),
        "valid_to",
        backwards=True,
    )
    return changes.filter("NOT removed").selectExpr(
        "id",
        "int(zeroifnull(earlier_periods) + 1) AS period_no",
        "price",
        "scraped_at AS valid_from",
        "valid_to",
    )
