"""Parquet tables that are appended to or upserted in numbered batches.

Each write attempt goes to a new folder, which becomes visible once Spark writes its ``_SUCCESS``
marker. Commits are therefore atomic and idempotent, and files are never modified or deleted.
Every ``FAN_IN`` batches are compacted into one run, and every ``FAN_IN`` runs into a longer one, so
a read opens a logarithmic number of folders. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lodgelens.filesystem import child, list_paths, input_bytes
from lodgelens.operators.joins import null_safe_join
from lodgelens.operators.ranking import top_k
from lodgelens.schemas import UPDATE_VERSION, Columns, to_ddl

FAN_IN = 16
SNAPSHOT_AT_SHARE = 0.25
"""Minimum size of a keyed table's changes, relative to its last snapshot, to write a new one."""
ROWS_PER_PAGE = 256
MAX_LOOKUP_KEYS = 512
"""Maximum number of keys for a page index lookup. Larger lookups join against a full table scan."""

_HASH_COLUMN = "_key_hash"
_MIN_PAGE_BYTES = 16 * ROWS_PER_PAGE


@dataclass
class AppendTable:
    """An append-only table: the union of all committed batches."""

    spark: SparkSession
    path: str
    columns: Columns

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless its ID is already committed, and compact any run it completes."""
        self._write("batch", batch_id, df)
        if (run_length := _run_lengths(batch_id)[0]) > 1:
            self._write(
                "batch",
                batch_id,
                self._batches(batch_id + 1 - run_length, batch_id + 1),
                run_length,
            )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._batches(0, self.next_batch()).select(*self.columns)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self._latest("batch"), default=-1) + 1

    def _folder(self, kind: str, batch_id: int, run_length: int = 1) -> str | None:
        """Return the committed folder of a snapshot or of a run ending at ``batch_id``, if any."""
        folder = child(self.path, f"{kind}={batch_id}")
        markers = list_paths(
            self.spark, folder, f"{_attempt_prefix(run_length)}[0-9a-f]*/_SUCCESS"
        )
        return posixpath.dirname(min(markers)) if markers else None

    def _latest(self, kind: str, stop: float = math.inf) -> dict[int, str]:
        """Return ``{id: folder}`` for the last committed batch or snapshot below ``stop``, if any."""
        attempted_ids = (
            int(path.rpartition("=")[2])
            for path in list_paths(self.spark, self.path, f"{kind}=*")
        )
        for batch_id in sorted(attempted_ids, reverse=True):
            if batch_id < stop and (folder := self._folder(kind, batch_id)):
                return {batch_id: folder}
        return {}

    def _runs(self, start: int, stop: int) -> dict[int, str]:
        """Return the fewest folders covering batches ``[start, stop)``, keyed by last batch ID."""
        runs, last = {}, stop - 1
        while last >= start:
            for run_length in _run_lengths(last):
                if last + 1 - run_length >= start and (
                    folder := self._folder("batch", last, run_length)
                ):
                    runs[last] = folder
                    break
            last -= run_length
        return runs

    def _batches(self, start: int, stop: int) -> DataFrame:
        """Read the rows written by batches ``[start, stop)``."""
        return self._read("batch", self._runs(start, stop))

    def _write(
        self, kind: str, batch_id: int, df: DataFrame, run_length: int = 1
    ) -> None:
        if self._folder(kind, batch_id, run_length):
            return
        typed_df = df.selectExpr(
            *(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in self.columns.items())
        )
        writer = self._writer(typed_df, compact=kind == "snapshot" or run_length > 1)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(
            child(
                self.path,
                f"{kind}={batch_id}",
                _attempt_prefix(run_length) + uuid.uuid4().hex,
            )
        )

    def _writer(self, df: DataFrame, compact: bool) -> DataFrameWriter:
        return (df.hint("rebalance") if compact else df).write

    def _read(self, kind: str, folders: dict[int, str]) -> DataFrame:
        """Read ``folders``, with each folder's ID in the partition column named by ``kind``."""
        schema = to_ddl(
            {**self.columns, _HASH_COLUMN: "int", kind: "bigint", "attempt": "string"}
        )
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], schema).limit(0).drop("attempt")
        reader = self.spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*folders.values()).drop("attempt")


@dataclass
class KeyedTable(AppendTable):
    """A table with one row per key, where each batch is an upsert.

    Snapshot n is the table state before batch n. Reads merge the latest snapshot with subsequent
    batches. Folders numbered below the second-latest snapshot are only needed for time travel, and
    the table's owner may expire them.

    Files are sorted by key hash, so Parquet's page index lets a small batch read only the pages
    it touches. If ``sought_by`` is set, only that subset of the keys is hashed and looked up.
    """

    keys: Sequence[str]
    sought_by: Sequence[str] = ()

    def is_initialized(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self._latest("snapshot"))

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialized."""
        if not self.is_initialized():
            self._write("snapshot", 0, df)

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys, and write a snapshot if one is due."""
        super().commit(batch_id, df)
        if (next_batch_id := batch_id + 1) % FAN_IN == 0:
            snapshot, changes = self._layers(next_batch_id)
            if input_bytes(changes) >= SNAPSHOT_AT_SHARE * input_bytes(snapshot):
                self._write("snapshot", next_batch_id, self._overlay(snapshot, changes))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``."""
        return self._overlay(*self._layers(before))

    def rows_for(self, df: DataFrame, before: float = math.inf) -> DataFrame:
        """Look up the stored rows matching the keys in ``df``. Evaluates ``df`` twice."""
        keys = self.sought_by or self.keys
        layers = self._layers(before)
        # Page skipping only helps when there are fewer lookup keys than pages in the table.
        if max_keys := min(
            MAX_LOOKUP_KEYS, sum(map(input_bytes, layers)) // _MIN_PAGE_BYTES
        ):
            hashes = df.select(self._key_hash()).distinct().take(max_keys + 1)
            if len(hashes) <= max_keys:
                # Use OR predicates, since Parquet would filter an IN list only by its min and max.
                predicates = [
                    f"{_HASH_COLUMN} IS NULL",
                    *(f"{_HASH_COLUMN} = {value}" for (value,) in hashes),
                ]
                layers = self._layers(before, " OR ".join(predicates))
        return null_safe_join(self._overlay(*layers), df.select(*keys), keys, "semi")

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows a batch replaced and the rows it wrote."""
        upserts = self._batches(batch_id, batch_id + 1).select(*self.columns)
        return self.rows_for(upserts, before=batch_id), upserts

    def accumulate(
        self, batch_id: int, increments: DataFrame, *agg_exprs: Column
    ) -> None:
        """Apply ``agg_exprs`` to each key's increments and existing row, and commit the result."""
        existing = self.rows_for(increments, before=batch_id)
        if self.sought_by:
            existing = null_safe_join(
                existing, increments.select(*self.keys), self.keys, "semi"
            )
        self.commit(
            batch_id,
            existing.unionByName(increments).groupBy(*self.keys).agg(*agg_exprs),
        )

    def _layers(self, before: float, predicate: str = "true") -> list[DataFrame]:
        """Return the last snapshot and later changes up to ``before``, filtered by ``predicate``."""
        latest_snapshot = self._latest("snapshot", stop=before + 1)
        changes = self._batches(
            max(latest_snapshot, default=0), min(before, self.next_batch()), predicate
        )
        return [self._read("snapshot", latest_snapshot).filter(predicate), changes]

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = null_safe_join(
            snapshot, changes.select(*self.keys), self.keys, "anti"
        )
        return unchanged.select(*self.columns).union(changes.select(*self.columns))

    def _batches(self, start: int, stop: int, predicate: str = "true") -> DataFrame:
        runs = self._runs(start, stop)
        changes = self._read("batch", runs).filter(predicate)
        return (
            top_k(changes, self.keys, [F.desc("batch")], 1)
            if len(runs) > 1
            else changes
        )

    def _writer(self, df: DataFrame, compact: bool) -> DataFrameWriter:
        hashed_df = df.withColumn(_HASH_COLUMN, self._key_hash())
        if compact:
            hashed_df = hashed_df.hint("rebalance", _HASH_COLUMN)
        sorted_df = hashed_df.sortWithinPartitions(_HASH_COLUMN)
        return sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)

    def _key_hash(self) -> Column:
        return F.hash(
            *(F.col(key).cast(self.columns[key]) for key in self.sought_by or self.keys)
        )


class VersionedTable(KeyedTable):
    """A keyed table that stores each row's ``UPDATE_VERSION``, which is null for initial rows.

    Only newer versions are applied, so updates may be late, duplicated, or batched arbitrarily.
    """

    def news(self, updates: DataFrame) -> DataFrame:
        """Return the latest update for each key, if it is newer than the stored row."""
        newest_first = [F.desc(name) for name in UPDATE_VERSION]
        latest = top_k(updates, self.keys, newest_first, 1).drop("rank")
        if self.next_batch() == 0:
            return latest
        version = F.struct(*UPDATE_VERSION)
        versioned_rows = self.rows_for(latest).filter(F.col("update_id").isNotNull())
        stored_versions = versioned_rows.select(*self.keys, version.alias("_stored"))
        is_newer = F.col("_stored").isNull() | (version > F.col("_stored"))
        return (
            latest.join(stored_versions, list(self.keys), "left")
            .filter(is_newer)
            .drop("_stored")
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored rows as the next batch."""
        self.commit(self.next_batch(), self.news(updates.select(*self.columns)))


def _run_lengths(last: int) -> list[int]:
    """Return the lengths of the runs ending at batch ``last``, from the longest down to 1."""
    lengths = [1]
    while (last + 1) % (lengths[0] * FAN_IN) == 0:
        lengths.insert(0, lengths[0] * FAN_IN)
    return lengths


def _attempt_prefix(run_length: int) -> str:
    return "attempt=" if run_length == 1 else f"attempt=run{run_length}-"
