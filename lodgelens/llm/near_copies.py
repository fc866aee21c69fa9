"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are counted and reduced to one representative.
2. PartEnum signatures are computed for each set. Similar sets share many signatures, so each set
   can prune its most frequent ones. This removes signatures that come only from boilerplate.
3. Sets that often share signatures form a candidate cluster (``pack``). A set that shares one with
   a member of another cluster is added to that cluster as a ``visitor``. Candidates are therefore
   stored per set and cluster, and never materialised as pairs.
4. Each cluster's members and visitors are compared exactly, by matrix products in tiles of bounded
   size. A tile returns only link counts and a spanning tree, which yield the connected components.

Counting the links in a large cluster requires all its tiles. Finding its components does not: two
linear passes connect most of it, and sets already known to be connected need no comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm import partenum
from lodgelens.llm.batches import (
    as_lists,
    combine_hashes,
    offsets,
    run_lengths,
    run_starts,
    slice_batches,
)
from lodgelens.llm.partenum import ShingleSets, shingle_sets
from lodgelens.llm.storage import store, stored_result
from lodgelens.llm.tables import split_by_possible_match, select_texts
from lodgelens.llm.tiles import n_blocks, verify_packs
from lodgelens.operators.components import connected_components
from lodgelens.operators.joins import salted_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SIGNATURES_PER_TASK = 4_000_000
_SHARES_PER_TASK = 16
LARGE_CLUSTER_BLOCKS = 8
"""Above this many blocks, it is cheaper to connect most of a cluster's sets in a pre-pass."""

_BAND_BITS = len(partenum.BAND_TOPS).bit_length()
"""Bits for the band index in a ``signer``, which encodes a ``set_key`` followed by its band."""

_SET_KEY_COLUMNS = ["set_key", "set_check"]
"""Composite key of a set. Sets that collide on ``set_key`` alone only share their candidates."""


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ``doc_id`` in each component.

    All columns are preserved, and rows are deduplicated by ``doc_id``. Documents with no words
    match nothing and are always kept. Rows with a null ``doc_id`` are dropped.
    """
    components = jaccard_components(docs, shingle_words, threshold, count_links=False)
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    duplicates = store(
        components.join(duplicate_ids, "doc_id", "left").filter(
            "doc_id <> component_id OR count > 1"
        )
    )
    candidates, unaffected = split_by_possible_match(
        docs.filter(F.col("doc_id").isNotNull()), duplicates
    )
    representatives = candidates.join(
        duplicates.filter("doc_id <> component_id"), "doc_id", "anti"
    )
    return unaffected.union(representatives.dropDuplicates(["doc_id"])).select("doc.*")


@stored_result
def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Find connected components of documents linked by the Jaccard similarity of their shingles.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    component) and, if ``count_links`` is set, its degree as ``n_links``. Documents are linked if
    their similarity is at least ``threshold``. Words are split on ASCII whitespace, with A-Z
    lowercased. A text shorter than one shingle becomes a single shingle. Null or blank texts have
    no shingles or links. Duplicate rows count once, and rows with a null ``doc_id`` are dropped.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    schema = "doc_id bigint, n_shingles bigint, set_key bigint, set_check bigint"
    summaries = store(
        texts.mapInArrow(
            partial(_summarize_shingle_sets, shingle_words), schema
        ).distinct()
    )
    distinct_sets = store(
        summaries.groupBy(*_SET_KEY_COLUMNS, "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
        )
    )
    assignments = _assign_clusters(
        store(_shared_signatures(texts, shingle_words, ratio, summaries))
    )
    assignments = distinct_sets.join(assignments, "set_key").drop(*_SET_KEY_COLUMNS)
    verify = partial(verify_packs, texts=texts, width=shingle_words, threshold=ratio)
    links = store(
        verify(assignments) if count_links else _spanning_links(assignments, verify)
    )

    set_components = distinct_sets.join(_components(links), "doc_id", "left").select(
        *_SET_KEY_COLUMNS,
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.zeroifnull("n_links") + F.col("count") - 1).alias("n_links"),
    )
    doc_components = salted_join(
        summaries, set_components, _SET_KEY_COLUMNS, key_counts=distinct_sets
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0, component_id, doc_id) AS component_id",
        "if(n_shingles > 0, n_links, 0) AS n_links",
    )
    return doc_components if count_links else doc_components.drop("n_links")


def _shared_signatures(
    texts: DataFrame, width: int, threshold: Fraction, summaries: DataFrame
) -> DataFrame:
    """Return each ``signature`` shared by multiple sets, with its ``signer`` and ``spare`` count."""
    band_count_exprs = (
        f"count_if(n_shingles BETWEEN {min_size} AND {max_size})"
        for min_size, max_size in partenum.band_ranges(threshold)
    )
    n_shingles, *band_counts = summaries.selectExpr(
        "zeroifnull(sum(n_shingles))", *band_count_exprs
    ).first()
    band_loads = np.array(band_counts) * partenum.signatures_per_set(threshold)
    expected_signatures = n_shingles * partenum.signatures_per_shingle(threshold)
    n_tasks = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(expected_signatures / SIGNATURES_PER_TASK),
    )
    packed_schema = (
        "task int, signature array<bigint>, "
        "signer array<bigint>, spare array<int>, n_signatures array<int>"
    )
    # A signature's partition depends on its batch, so a retried task must see the same batches.
    return (
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_partition_signatures, width, threshold, band_loads, n_tasks),
            packed_schema,
        )
        .repartitionById(n_tasks, "task")
        .mapInArrow(
            _collect_shared_signatures, "signature bigint, signer bigint, spare int"
        )
    )


@stored_result
def _assign_clusters(shared: DataFrame) -> DataFrame:
    """Assign each set to its own cluster, and as a ``visitor`` to matching lower-id clusters."""
    set_key = F.shiftright("signer", _BAND_BITS)
    buckets = store(
        shared.groupBy("signature").agg(
            F.count("*").alias("count"), F.min(set_key).alias("first")
        )
    )
    by_frequency = F.sort_array(F.collect_set(F.struct("count", "signature", "first")))
    rarest = F.slice(
        by_frequency, 1, F.greatest(F.size(by_frequency) - F.min("spare"), F.lit(0))
    )
    members = store(
        salted_join(shared, buckets, ["signature"], key_counts=buckets)
        .groupBy("signer")
        .agg(rarest.alias("rarest"))
        .select(set_key.alias("set_key"), F.inline("rarest"))
        .groupBy("set_key")
        .agg(
            F.mode("first", deterministic=True).alias("pack"),
            F.collect_list("signature").alias("signatures"),
        )
    )
    member_signatures = members.select(
        "set_key", "pack", F.explode("signatures").alias("signature")
    )
    cluster_signatures = store(
        member_signatures.select("signature", F.col("pack").alias("host")).distinct()
    )
    has_lower_id = F.col("host") < F.col("pack")
    cross_cluster_matches = salted_join(
        member_signatures,
        cluster_signatures,
        ["signature"],
        condition=has_lower_id,
        key_counts=buckets,
    )
    return members.selectExpr("set_key", "pack", "false AS visitor").union(
        cross_cluster_matches.selectExpr("set_key", "host", "true").distinct()
    )


def _spanning_links(
    assignments: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a subset of the links that preserves the connected components.

    Each large cluster is hash-partitioned into single tiles twice, with different seeds. Sets in
    its largest resulting component are then marked as visitors, since visitors are compared with
    all members but not with each other.
    """
    sizes = assignments.groupBy("pack").agg(
        n_blocks(F.lit(True)).alias("n"), F.count("*").alias("count")
    )
    large_clusters = store(sizes.filter(F.col("n") > LARGE_CLUSTER_BLOCKS))
    if large_clusters.isEmpty():
        return verify(assignments)
    with_sizes = store(
        salted_join(
            assignments,
            large_clusters.drop("count"),
            ["pack"],
            "left",
            key_counts=large_clusters,
        )
    )
    large_cluster_rows = with_sizes.filter("n IS NOT NULL")
    tile_keys = (
        F.expr(f"xxhash64(pack, {seed}, pmod(xxhash64({seed}, doc_id), 2 * n))")
        for seed in (0, 1)
    )
    tiled = large_cluster_rows.withColumn("pack", F.explode(F.array(*tile_keys)))
    initial_links = store(verify(tiled.withColumn("visitor", F.lit(False))))

    labelled = store(
        large_cluster_rows.join(_components(initial_links), "doc_id", "left")
    )
    counts = labelled.dropna().groupBy("pack", "component_id").count()
    largest = counts.groupBy("pack").agg(
        F.max(F.struct("count", "component_id")).alias("largest")
    )
    reassigned = salted_join(
        labelled, largest, ["pack"], "left", key_counts=large_clusters
    ).withColumn("visitor", F.expr("(component_id = largest.component_id) IS TRUE"))
    all_assignments = with_sizes.filter("n IS NULL").union(
        reassigned.select(*with_sizes.columns)
    )
    return initial_links.union(verify(store(all_assignments)))


def _components(links: DataFrame) -> DataFrame:
    """Merge per-tile spanning trees and counts into ``component_id`` and ``n_links`` per document."""
    edges = links.filter("doc_id <> root").selectExpr(
        "doc_id AS source", "root AS target"
    )
    labels = store(connected_components(edges))
    component_ids = store(
        labels.groupBy("component").agg(
            F.min("node").alias("component_id"), F.count("*").alias("count")
        )
    )
    node_components = salted_join(
        labels, component_ids, ["component"], key_counts=component_ids
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(
        node_components.selectExpr("node AS doc_id", "component_id"), "doc_id"
    )


def _set_keys(sets: ShingleSets) -> np.ndarray:
    return sets.sums(sets.shingles).view(np.int64) >> _BAND_BITS


def _summarize_shingle_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "set_key": _set_keys(sets),
                "set_check": sets.sums(
                    combine_hashes(sets.shingles, sets.shingles)
                ).view(np.int64),
            }
        )


def _assign_tasks(
    hashes: np.ndarray, band: np.ndarray, band_loads: np.ndarray, n_tasks: int
) -> np.ndarray:
    """Distribute hashes evenly over their band's tasks, allocated in proportion to band load.

    Signatures only match within a band, so one ``signer`` need not fan out to every task.
    """
    offset_in_band = hashes % band_loads.astype(np.uint64)[band]
    position = offsets(band_loads)[band] + offset_in_band.astype(np.int64)
    return position // (band_loads.sum() // n_tasks + 1)


def _partition_signatures(
    width: int,
    threshold: Fraction,
    band_loads: np.ndarray,
    n_tasks: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's signatures into one row per target task, run-length encoding ``signer``.

    To limit skew, even a hot signature is sent to its primary task only once per batch. If several
    sets in the batch share it, they are also sent together to a task chosen with a per-batch salt.
    """
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], width)
        keys, distinct_idx = np.unique(_set_keys(sets), return_index=True)
        signatures = partenum.signatures(sets.take(distinct_idx), threshold)
        order = np.argsort(signatures.signature, kind="stable")
        starts = run_starts(signatures.signature[order])
        lengths = run_lengths(starts, len(order))
        first_idx = order[starts]
        shared_idx = order[np.repeat(lengths > 1, lengths)]

        salted_hashes = combine_hashes(
            signatures.signature[shared_idx], batch["doc_id"].to_numpy()[:1]
        )
        output_idx = np.append(first_idx, shared_idx)
        hashes = np.append(signatures.signature[first_idx], salted_hashes)
        task = _assign_tasks(hashes, signatures.band[output_idx], band_loads, n_tasks)
        task, output_idx = np.divmod(np.sort(task * 2**32 + output_idx), 2**32)
        set_band_keys = (keys[signatures.row] << _BAND_BITS | signatures.band)[
            output_idx
        ]
        runs = run_starts(task, set_band_keys)
        starts = run_starts(task[runs])
        yield pa.record_batch(
            {
                "task": task[runs[starts]].astype(np.int32),
                "signature": as_lists(
                    signatures.signature[output_idx].view(np.int64), runs[starts]
                ),
                "signer": as_lists(set_band_keys[runs], starts),
                "spare": as_lists(
                    signatures.spare[output_idx[runs]].astype(np.int32), starts
                ),
                "n_signatures": as_lists(
                    run_lengths(runs, len(output_idx)).astype(np.int32), starts
                ),
            }
        )


def _collect_shared_signatures(
    parcels: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Unpack one partition and keep the signatures with more than one distinct ``signer``."""
    batches = list(parcels)
    if not batches:
        return
    # Sorting needs several times the memory of its input, so process one shard at a time.
    top_bytes = (
        batch["signature"].flatten().to_numpy().view(np.uint8)[7::8]
        for batch in batches
    )
    shard_ids = [top_byte % _SHARES_PER_TASK for top_byte in top_bytes]
    for shard in range(_SHARES_PER_TASK):
        unpacked = map(
            _unpack_signatures,
            batches,
            (np.flatnonzero(ids == shard) for ids in shard_ids),
        )
        yield from _filter_shared_signatures(
            pa.Table.from_batches(unpacked)
        ).to_batches()


def _unpack_signatures(parcels: pa.RecordBatch, chosen: np.ndarray) -> pa.RecordBatch:
    """Return the signatures at the flattened indices ``chosen``, with ``signer`` and ``spare``."""
    run_ends = np.cumsum(parcels["n_signatures"].flatten().to_numpy())
    run_idx = np.searchsorted(run_ends, chosen, side="right")
    indices = {"signature": chosen, "signer": run_idx, "spare": run_idx}
    return pa.record_batch(
        {name: parcels[name].flatten().take(idx) for name, idx in indices.items()}
    )


def _filter_shared_signatures(table: pa.Table) -> pa.Table:
    signatures = table["signature"].to_numpy()
    order = np.argsort(signatures)
    starts = run_starts(signatures[order])
    set_band_keys = table["signer"].to_numpy()[order]
    is_shared = np.minimum.reduceat(set_band_keys, starts) != np.maximum.reduceat(
        set_band_keys, starts
    )
    return table.take(order[np.repeat(is_shared, run_lengths(starts, len(order)))])
