"""Bitmask encoding of the calendar to reduce shuffle size.

The calendar is by far the largest table, and may have multiple rows per listing and date. A day is
available (``free``) if any row is exactly ``t``, unavailable (``taken``) if none is and at least one
is exactly ``f``, and otherwise unknown. Days are packed into bitmasks, one row per listing and
64-day block, so duplicates and conflicts are resolved by map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREE, TAKEN = "t", "f"


def block_of(date_col: str) -> Column:
    """Return the index of the 64-day block containing the date."""
    return F.shiftright(F.unix_date(date_col), 6)


def bit_of(date_col: str) -> Column:
    """Return a bitmask with only the date's bit set within its block."""
    return F.expr(f"shiftleft(1L, unix_date({date_col}) & 63)")


def mask_includes(mask_col: str, date_col: str) -> Column:
    """Check whether the date's bit is set. The mask must belong to the date's block."""
    return F.col(mask_col).bitwiseAND(bit_of(date_col)) != 0


def day_masks(calendar: DataFrame) -> DataFrame:
    """Build the ``free`` and ``taken`` bitmasks per ``listing_id`` and ``block``."""

    def build_mask(flag: str) -> Column:
        return F.bit_or(F.when(F.col("available") == flag, bit_of("date")).otherwise(0))

    free_mask = build_mask(FREE)
    return (
        calendar.filter(F.col("available").isin(FREE, TAKEN))
        .groupBy("listing_id", block_of("date").alias("block"))
        .agg(
            free_mask.alias("free"),
            build_mask(TAKEN).bitwiseAND(F.bitwise_not(free_mask)).alias("taken"),
        )
    )


def explode_dates(masks: DataFrame, mask_col: str) -> DataFrame:
    """Explode each row into one row per ``date`` set in ``mask_col``."""
    days = masks.withColumn(
        "date", F.explode(F.expr("sequence(block * 64, block * 64 + 63)"))
    )
    return days.withColumn("date", F.date_from_unix_date("date")).filter(
        mask_includes(mask_col, "date")
    )


def unavailable_rows(calendar: DataFrame) -> DataFrame:
    """Count the rows marked ``f`` per listing ``id``, including duplicate and conflicting rows."""
    return (
        calendar.filter(F.col("available") == TAKEN)
        .groupBy(F.col("listing_id").alias("id"))
        .agg(F.count("*").alias("unavailable_rows"))
    )


def free_runs(calendar: DataFrame) -> DataFrame:
    """Return each listing's maximal runs of consecutive available days, with inclusive bounds."""
    boundaries = (
        _free_masks(calendar)
        .withColumns(
            {"eve_free": _shift_mask("free", -1), "next_free": _shift_mask("free", 1)}
        )
        .selectExpr("*", "free & ~eve_free AS firsts", "free & ~next_free AS lasts")
        .withColumn("ends", F.expr("firsts | lasts"))
    )
    next_boundary = F.lead("date").over(
        Window.partitionBy("listing_id").orderBy("date")
    )
    return (
        explode_dates(boundaries, "ends")
        .withColumn(
            "last",
            F.when(mask_includes("lasts", "date"), F.col("date")).otherwise(
                next_boundary
            ),
        )
        .filter(mask_includes("firsts", "date"))
        .selectExpr("listing_id", "date AS first_date", "last AS last_date")
        .withColumn("nights", F.datediff("last_date", "first_date") + 1)
    )


def arrival_masks(calendar: DataFrame, nights: int) -> DataFrame:
    """Build ``arrivals`` per listing and block: days starting a run of ``nights`` available days."""
    if nights < 1:
        raise ValueError(f"A stay lasts at least one night, not {nights}.")
    masks = _free_masks(calendar).withColumnRenamed("free", "arrivals")
    covered_nights = 1
    while covered_nights < nights:
        # Combine two adjacent or overlapping stays into a longer one.
        step = min(covered_nights, nights - covered_nights, 63)
        combined_mask = F.col("arrivals").bitwiseAND(_shift_mask("arrivals", step))
        masks = masks.withColumn("arrivals", combined_mask)
        covered_nights += step
    return masks.filter("arrivals <> 0")


def _free_masks(calendar: DataFrame) -> DataFrame:
    return (
        calendar.filter(F.col("available") == FREE)
        .groupBy("listing_id", block_of("date").alias("block"))
        .agg(F.bit_or(bit_of("date")).alias("free"))
    )


def _shift_mask(mask_col: str, days: int) -> Column:
    """Shift the mask so each date holds the bit of ``date + days``, up to 63 days either way."""
    window = Window.partitionBy("listing_id").orderBy("block")
    direction = 1 if days > 0 else -1
    is_adjacent = F.lead("block", direction).over(window) == F.col("block") + direction
    adjacent_mask = F.when(
        is_adjacent, F.lead(mask_col, direction).over(window)
    ).otherwise(0)
    earlier, later = (
        (F.col(mask_col), adjacent_mask)
        if days > 0
        else (adjacent_mask, F.col(mask_col))
    )
    return F.shiftrightunsigned(earlier, days % 64).bitwiseOR(
        F.shiftleft(later, -days % 64)
    )
