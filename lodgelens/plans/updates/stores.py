"""Incrementally maintained tables and the logic to merge a batch of updates into each.

A listing update is either a full replacement row or a delete. Deleted listings are retained as
tombstones, flagged ``removed``, so that a late-arriving older update can't restore them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lodgelens.filesystem import child
from lodgelens.functions.sphere import POSITION
from lodgelens.functions.text import terms
from lodgelens.operators.joins import count_tasks
from lodgelens.operators.tfidf import document_frequency
from lodgelens.plans.availability import days
from lodgelens.plans.neighbourhoods.assignment import assign_neighbourhoods
from lodgelens.schemas import CALENDAR, CLEAN_LISTINGS, UPDATE_VERSION, Columns
from lodgelens.sources.stored import KeyedTable, VersionedTable
from lodgelens.workspace import materialize, scratch_scope

_DAY_BYTES = 33
"""Size in bytes of a stored calendar row: listing id, date, flag, version and key hash."""


def arrival_batches(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the updates into at most ``n_batches`` ranges of ``update_id`` (arrival order)."""
    if n_batches == 1:
        return [updates]
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    range_size = (max_id - min_id) // n_batches + 1
    return [
        updates.filter(
            F.col("update_id").between(start, min(start + range_size - 1, max_id))
        )
        for start in range(min_id, max_id + 1, range_size)
    ]


def with_initial_version(df: DataFrame) -> DataFrame:
    """Mark rows as not removed and add a null version, which sorts before every update."""
    null_version = {
        name: F.lit(None).cast(data_type) for name, data_type in UPDATE_VERSION.items()
    }
    return df.withColumns({**null_version, "removed": F.lit(False)})


def active_listings(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted listings."""
    return df.filter(~F.col("removed"))


def listing_store(spark: SparkSession, path: str, columns: Columns) -> VersionedTable:
    """Return a table keyed by listing ``id``, with ``columns`` plus a version and delete flag."""
    return VersionedTable(
        spark, path, {**columns, **UPDATE_VERSION, "removed": "boolean"}, ["id"]
    )


class _DayTable(VersionedTable):
    """Calendar table that packs never-updated rows into bitmasks before shuffling them on read.

    A listing's block of dates is stored in one file, so it can be aggregated map-side.
    """

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        is_original = F.col("update_id").isNull() & F.col("date").isNotNull()
        original = snapshot.filter(is_original).selectExpr(
            *CALENDAR, "false AS changed"
        )
        is_changed = F.col("changed")
        unchanged_mask = _date_mask_agg(~is_changed).bitwiseAND(
            F.bitwise_not(_date_mask_agg(is_changed))
        )
        free_mask = _date_mask_agg(F.col("available") == days.FREE)
        masks = (
            original.union(changes.selectExpr(*self.keys, "NULL", "true"))
            .groupBy("listing_id", days.block_of("date").alias("block"))
            .agg(unchanged_mask.alias("known"), free_mask.alias("free"))
        )
        updated = super()._overlay(snapshot.filter(~is_original), changes)
        return _explode_known_days(masks).select(*self.columns).union(updated)

    def _writer(self, df: DataFrame, compact: bool) -> DataFrameWriter:
        # The initial load needs no rebalance: its bitmasks were already partitioned by block.
        if compact and self.next_batch() > 0:
            with_block = df.withColumn("block", days.block_of("date"))
            df = with_block.hint("rebalance", "listing_id", "block").drop("block")
        return super()._writer(df, compact=False)


def _date_mask_agg(condition: Column) -> Column:
    """Aggregate the dates of matching rows into a bitmask. All dates must be in the same block."""
    return F.bit_or(F.when(condition, days.bit_of("date")).otherwise(0))


def _explode_known_days(masks: DataFrame) -> DataFrame:
    """Return one unversioned row per ``known`` date, marked unavailable unless set in ``free``."""
    availability = F.when(days.mask_includes("free", "date"), days.FREE).otherwise(
        days.TAKEN
    )
    return with_initial_version(
        days.explode_dates(masks, "known").withColumn("available", availability)
    )


def _repartition_masks(masks: DataFrame) -> DataFrame:
    """Repartition materialized masks so the exploded rows match the advisory partition size."""
    spark = masks.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    partition_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    n_days = masks.agg(F.zeroifnull(F.sum(F.bit_count("known")))).first()[0]
    n_partitions = count_tasks(masks, n_days * _DAY_BYTES / partition_bytes)
    return masks.repartition(n_partitions, "listing_id", "block")


class CalendarStore:
    """Stores availability per listing and date. Flags other than ``t`` or ``f`` are ignored."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = {**CALENDAR, **UPDATE_VERSION}
        self.table = _DayTable(
            spark, child(folder, "days"), columns, ["listing_id", "date"]
        )

    def initialize(self, calendar: DataFrame) -> None:
        """Initialize the table with the raw calendar's dates that have known availability."""
        if not self.table.is_initialized():
            masks = days.day_masks(calendar).withColumn("known", F.expr("free | taken"))
            with scratch_scope(calendar.sparkSession):
                self.table.initialize(
                    _explode_known_days(
                        _repartition_masks(materialize(masks.drop("taken")))
                    )
                )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored row for their listing and date."""
        valid_updates = updates.filter(F.col("available").isin(days.FREE, days.TAKEN))
        self.table.commit(batch_id, self.table.news(valid_updates))


class AssignmentStore:
    """Stores each listing's neighbourhood and position. ``origin`` is its pre-update position."""

    _FACTS = ("city", "price", *POSITION)

    def __init__(self, boundaries: DataFrame, folder: str) -> None:
        columns = {
            **{name: CLEAN_LISTINGS[name] for name in ("id", *self._FACTS)},
            "neighbourhood": "string",
            "origin": "struct<latitude: double, longitude: double>",
        }
        self.boundaries = boundaries
        self.table = listing_store(
            boundaries.sparkSession, child(folder, "placed"), columns
        )

    def initialize(self, listings: DataFrame) -> None:
        """Assign neighbourhoods to the initial listings and store the result."""
        if not self.table.is_initialized():
            assignments = assign_neighbourhoods(listings, self.boundaries, self._FACTS)
            self.table.initialize(
                with_initial_version(assignments).withColumn(
                    "origin", F.struct(*POSITION)
                )
            )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert the newer updates. Only new and moved listings go through the spatial join."""
        passthrough_columns = [*self._FACTS, *UPDATE_VERSION, "removed"]
        newer_updates = self.table.news(updates.select("id", *passthrough_columns))
        existing = self.table.rows_for(updates.select("id").distinct()).select(
            "id",
            "origin",
            "neighbourhood",
            F.when(~F.col("removed"), F.struct(*POSITION)).alias("placed_at"),
        )
        changes = materialize(newer_updates.join(existing, "id", "left"))
        skip_assignment = F.col("removed") | F.struct(*POSITION).eqNullSafe(
            F.col("placed_at")
        )
        assignments = assign_neighbourhoods(
            changes.filter(~skip_assignment),
            self.boundaries,
            [*passthrough_columns, "origin"],
        )
        self.table.commit(
            batch_id,
            changes.filter(skip_assignment).drop("placed_at").unionByName(assignments),
        )


class VocabularyStore:
    """Stores each term's initial and current document frequency, and the source descriptions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        description_schema = {"id": "bigint", "description": "string"}
        frequency_schema = {"term": "string", "df_before": "bigint", "df": "bigint"}
        self.descriptions = listing_store(
            spark, child(folder, "descriptions"), description_schema
        )
        self.frequencies = KeyedTable(
            spark, child(folder, "frequencies"), frequency_schema, ["term"]
        )

    def initialize(self, documents: DataFrame) -> None:
        """Store the initial descriptions and their document frequencies."""
        self.descriptions.initialize(with_initial_version(documents))
        frequencies = document_frequency(documents, "description")
        self.frequencies.initialize(frequencies.withColumn("df_before", F.col("df")))

    def apply(self, updates: DataFrame) -> None:
        """Merge the newer descriptions, then apply the resulting document frequency deltas.

        Deltas are derived from the committed description batches, so if a run stops between the
        two steps, the next run catches up.
        """
        self.descriptions.merge(updates)
        for batch_id in range(
            self.frequencies.next_batch(), self.descriptions.next_batch()
        ):
            old, new = self.descriptions.changes(batch_id)
            signed_changes = old.withColumn("sign", F.lit(-1)).unionByName(
                new.withColumn("sign", F.lit(1))
            )
            deltas = materialize(
                active_listings(signed_changes)
                .withColumn(
                    "term", F.explode(F.array_distinct(terms(F.col("description"))))
                )
                .groupBy("term")
                .agg(F.lit(0).alias("df_before"), F.sum("sign").alias("df"))
                .filter("df <> 0")
            )
            aggregations = (F.sum(name).alias(name) for name in ("df_before", "df"))
            self.frequencies.accumulate(batch_id, deltas, *aggregations)
