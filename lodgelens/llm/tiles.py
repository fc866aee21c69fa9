"""Exact Jaccard verification of candidate groups (packs), tiled to bound the work per task."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.partenum import ShingleSets, shingle_sets
from lodgelens.llm.storage import store
from lodgelens.llm.tables import with_texts
from lodgelens.operators.joins import salted_join

BLOCK_SHINGLES = 400_000
"""Approximate number of shingles per block. Each tile compares two blocks."""

_SET_SHINGLES = 300
"""Fixed overhead per set, in shingles, which bounds the number of sets in a block."""

_MATRIX_COLUMNS = 2048


def n_blocks(condition: Column) -> Column:
    """Aggregate ``n_shingles`` into the number of blocks needed for sets matching ``condition``."""
    weight = F.when(condition, F.col("n_shingles") + _SET_SHINGLES).otherwise(0)
    return F.ceil(F.sum(weight) / BLOCK_SHINGLES)


def verify_packs(
    seats: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compare every member-member and member-visitor pair within each pack exactly once.

    ``seats`` assigns shingle sets to packs, with columns ``doc_id``, ``n_shingles``, ``count``
    (number of copies), ``pack`` and a ``visitor`` flag. Each tile emits one row per matched set:
    ``n_links`` is the number of matching documents, and ``root`` is the minimum ID in the set's
    connected component within that tile.
    """
    is_visitor = F.col("visitor")
    packs = store(
        seats.groupBy("pack")
        .agg(
            n_blocks(~is_visitor).alias("member_blocks"),
            n_blocks(is_visitor).alias("visitor_blocks"),
            F.count("*").alias("count"),
        )
        .filter("count > 1 AND member_blocks > 0")
    )
    # Member blocks come first and pair with all blocks. Visitors pair only with member blocks.
    doc_hash = F.xxhash64("doc_id")
    member_blocks = F.col("member_blocks")
    visitor_block = member_blocks + F.pmod(doc_hash, "visitor_blocks")
    block = F.when(is_visitor, visitor_block).otherwise(F.pmod(doc_hash, member_blocks))
    n_tiles = F.when(is_visitor, member_blocks).otherwise(
        member_blocks + F.col("visitor_blocks")
    )
    assignments = salted_join(
        seats.withColumnRenamed("count", "copies"), packs, ["pack"], key_counts=packs
    ).select("doc_id", "copies", "pack", block.alias("block"), n_tiles.alias("n_met"))

    def verify(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, key[1].as_py(), key[2].as_py(), width, threshold)

    return (
        with_texts(store(assignments), texts)
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1)))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .drop("met", "n_met")
        .groupBy("pack", "low", "high")
        .applyInArrow(verify, "doc_id bigint, root bigint, n_links bigint")
    )


def _verify_tile(
    tile: pa.Table, low: int, high: int, width: int, threshold: Fraction
) -> pa.Table:
    ids, first_rows = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    block, copies = (tile[name].to_numpy()[first_rows] for name in ("block", "copies"))
    sets = shingle_sets(tile["text"].combine_chunks().take(first_rows), width)
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    intersection = _intersection_sizes(sets, left, right)
    union = sets.sizes[left, None] + sets.sizes[right] - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    src, dst = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    src, dst = left[src], right[dst]

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    matched = n_links > 0
    roots = ids[_component_roots(len(ids), src, dst)]
    return pa.table(
        {"doc_id": ids[matched], "root": roots[matched], "n_links": n_links[matched]}
    )


def _intersection_sizes(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left-right pair of sets. Not valid for self-pairs."""
    _, shingle_ids, doc_freq = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    mask = is_shared[shingle_ids]
    row = sets.rows[mask]
    column = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    n_columns = int(is_shared.sum())
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        stop = min(start + _MATRIX_COLUMNS, n_columns)
        in_chunk = (column >= start) & (column < stop)
        incidence = np.zeros((len(sets.sizes), stop - start), np.float32)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection


def _component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
