"""Fixed-size fingerprints for finding the paragraphs that differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table. Each paragraph's digest is added to one cell in
each of three tables, along with a count and a checksum. Subtracting two fingerprints cancels their
shared digests. A digest can be recovered from a pure cell (one that holds only that digest), and
removing it from its other cells may make those pure too. If this peeling stalls, the tables were
too small for the difference.

Paragraphs are non-blank lines with surrounding whitespace trimmed. Order and duplicates are
ignored, and a null text has no paragraphs. All public functions except ``compare_versions`` are
row-wise column expressions.

See Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?", SIGCOMM 2011.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.batches import as_lists, combine_hashes, flatten_lists
from lodgelens.llm.expressions import trim_whitespace
from lodgelens.llm.tables import select_texts

TABLES, CELLS = 3, 8
"""Tables per fingerprint and cells per table. Enough to decode about a dozen differences."""

SKETCH_GROWTH_FACTOR = 4
_LANES = 4
"""Each cell holds four sums modulo 2^32: the count, the two digest halves, and the checksum."""

_DIFFERENCE_SCHEMA = "removed array<bigint>, added array<bigint>"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), trim_whitespace)
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def fingerprint(digests: Column | str) -> Column:
    """Build a 384-byte fingerprint from the output of ``paragraph_digests``."""

    @F.arrow_udf("binary")
    def sketch(digest_lists: pa.Array) -> pa.Array:
        return pa.array(
            [tables.tobytes() for tables in _build_sketches(digest_lists, CELLS)],
            pa.binary(),
        )

    return sketch(digests)


def subtract_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Recover the ``removed`` and ``added`` digests using only two fingerprints.

    The result is complete if ``decoded`` is true. A null fingerprint represents an empty text.
    """

    def to_tables(fingerprints: pa.Array) -> np.ndarray:
        buffers = fingerprints.fill_null(bytes(TABLES * CELLS * _LANES * 4)).to_pylist()
        return np.frombuffer(b"".join(buffers), np.uint32).reshape(
            -1, TABLES, CELLS, _LANES
        )

    @F.arrow_udf(f"{_DIFFERENCE_SCHEMA}, decoded boolean")
    def subtract(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        return pa.record_batch(
            _peel_sketches(to_tables(old_batch) - to_tables(new_batch))
        ).to_struct_array()

    return subtract(old, new)


def paragraph_changes(old: Column | str, new: Column | str) -> Column:
    """Diff two ``paragraph_digests`` arrays, retrying with larger sketches until they decode.

    Returns all ``removed`` and ``added`` digests, the sketch size needed (``n_cells``), and the
    Jaccard similarity of the two paragraph sets (``likeness``), which is 1 if both are empty.
    """

    @F.arrow_udf(f"{_DIFFERENCE_SCHEMA}, n_cells bigint, likeness double")
    def diff_digests(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        pending, cells_per_table, results = np.arange(len(old_batch)), CELLS, []
        while len(pending):
            before, after = (
                _build_sketches(batch.take(pending), cells_per_table)
                for batch in (old_batch, new_batch)
            )
            diff = _peel_sketches(before - after)
            decoded = diff.pop("decoded")
            n_before = before[:, 0, :, 0].sum(axis=1, dtype=np.int64)
            n_removed, n_added = (
                lists.value_lengths().to_numpy() for lists in diff.values()
            )
            diff["n_cells"] = np.full(len(pending), TABLES * cells_per_table)
            diff["likeness"] = 1 - (n_removed + n_added) / np.maximum(
                n_before + n_added, 1
            )
            results.append(pa.table({**diff, "row": pending}).filter(decoded))
            pending, cells_per_table = (
                pending[~decoded],
                cells_per_table * SKETCH_GROWTH_FACTOR,
            )
        sorted_results = pa.concat_tables(results).sort_by("row").drop_columns("row")
        return sorted_results.to_struct_array().combine_chunks()

    return diff_digests(old, new)


def compare_versions(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Compute ``paragraph_changes`` for every ``doc_id`` in either DataFrame.

    A document missing from one side is treated as empty on that side. Duplicate rows count once,
    and rows with a null ``doc_id`` are dropped. Only the digests are shuffled.
    """
    old, new = (
        select_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(paragraph_digests("text")).alias(name))
        for docs, name in ((old_docs, "old"), (new_docs, "new"))
    )
    diffs = old.join(new, "doc_id", "full").withColumn(
        "changes", paragraph_changes("old", "new")
    )
    return diffs.select("doc_id", "changes.*")


def _build_sketches(digest_lists: pa.Array, cells_per_table: int) -> np.ndarray:
    """Build one sketch per digest list, as an array indexed by row, table, cell and lane."""
    row, digests = flatten_lists(digest_lists)
    tables = np.zeros((len(digest_lists), TABLES, cells_per_table, _LANES), np.uint32)
    _add_entries(tables, row, digests, _sketch_entries(digests))
    return tables


def _sketch_entries(digests: np.ndarray) -> np.ndarray:
    lanes = (
        np.ones_like(digests),
        digests >> 32,
        digests,
        combine_hashes(digests, digests),
    )
    return np.column_stack([lane.astype(np.uint32) for lane in lanes])


def _add_entries(
    tables: np.ndarray, row: np.ndarray, digests: np.ndarray, entries: np.ndarray
) -> None:
    cells_per_table = tables.shape[2]
    for table in range(TABLES):
        cell = combine_hashes(
            digests, np.array([cells_per_table * TABLES + table])
        ) % np.uint64(cells_per_table)
        np.add.at(tables, (row, table, cell.astype(np.int64)), entries)


def _peel_sketches(tables: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Decode sketch differences in place by peeling pure cells until none remain."""
    recovered = [np.empty((3, 0), np.int64)]
    for _ in range(TABLES * tables.shape[2]):
        for table in range(TABLES):
            counts = tables[:, table, :, 0].view(np.int32)
            row, cell = np.nonzero(np.abs(counts) == 1)
            cell_sums = tables[row, table, cell]
            entries = cell_sums * cell_sums[:, :1]
            digests = entries[:, 1].astype(np.int64) << 32 | entries[:, 2]
            is_pure = (entries == _sketch_entries(digests)).all(axis=1)
            recovered.append(np.stack([digests, row, counts[row, cell]])[:, is_pure])
            _add_entries(tables, row[is_pure], digests[is_pure], -cell_sums[is_pure])
        if not any(peeled.size for peeled in recovered[-TABLES:]):
            break
    all_recovered = np.hstack(recovered)
    digests, row, sign = all_recovered[:, np.lexsort(all_recovered)]
    removed, added = (
        as_lists(digests[mask], np.searchsorted(row[mask], np.arange(len(tables))))
        for mask in (sign > 0, sign < 0)
    )
    return {"removed": removed, "added": added, "decoded": ~tables.any(axis=(1, 2, 3))}
