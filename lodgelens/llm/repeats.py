"""Deduplicate passages across documents using a compacted De Bruijn graph.

Each n-gram of ``window`` words is an edge from its prefix node (all words but the last) to its
suffix node (all but the first). A document is a walk through that graph. A node is a *junction* if
walks enter or leave it by different edges. The path between two junctions does not branch, so all
its edges occur in the same documents and it can be checked for duplicates as a unit.

1. Split the walks into segments of nodes with the same minimizer. Equal nodes have equal
   minimizers, so only segments whose minimizer occurs in multiple documents can be duplicates, and
   junctions occur only where those segments differ. This avoids a word-level shuffle for most of
   the corpus.
2. Resolve duplicates within each batch locally, so a passage is shuffled once per batch regardless
   of how many documents contain it.
3. Group the remaining nodes of the differing segments to find the junctions. Join these back to the
   walks to compact each walk into its non-branching paths.
4. Re-read each path's words from the text and compute their digest. A span is a duplicate only if
   the same digest occurs in an earlier document, which is recorded as its source.

See Minkin, Pham and Medvedev, "TwoPaCo", 2017, and Chikhi, Limasset and Medvedev, "Compacting de
Bruijn graphs from sequencing data quickly and in low memory", 2016.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.batches import (
    as_lists,
    combine_hashes,
    enumerate_runs,
    flatten_lists,
    hash_strings,
    offsets,
    run_lengths,
    run_starts,
    slice_batches,
    rolling_reduce,
    split_words,
)
from lodgelens.llm.expressions import SPACE, WORD, let, find_matches, trim_whitespace
from lodgelens.llm.storage import store, stored_result
from lodgelens.llm.tables import split_by_possible_match, select_texts, with_texts
from lodgelens.operators.joins import salted_join

WINDOW = 50
_MINIMIZER_SHARE = 0.4
"""Minimizer length relative to node length. Lower means fewer segments but more false positives."""

_SPANS = "array<struct<start: int, end: int, source_id: bigint, source_start: int>>"
_CANDIDATE_SCHEMA = (
    f"doc_id bigint, text string, branching array<int>, settled {_SPANS}"
)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from ``text`` every word window that occurs in a document with a smaller ``doc_id``.

    Returns all rows and columns of ``docs``, plus the word count ``n_removed``, which replaces any
    existing column of that name. Windows are matched against the input, not the deduplicated text.
    Retained words keep the whitespace that follows them. Texts with nothing to remove are
    unchanged, including null texts, texts shorter than a window, texts with only internal repeats,
    and those with a null ``doc_id``. Duplicate rows all get the same result.
    """
    spans_by_doc = _spans_by_document(docs, window)
    candidates, unmatched = split_by_possible_match(docs, spans_by_doc)
    deduped = F.when(
        F.col("spans").isNotNull(), _remove_spans(F.col("doc.text"), F.col("spans"))
    )
    doc = (
        F.col("doc")
        .withField("text", F.coalesce("cut.text", "doc.text"))
        .withField("n_removed", F.zeroifnull("cut.n_removed").cast("bigint"))
    )
    return (
        candidates.join(spans_by_doc, "doc_id", "left")
        .select("doc", deduped.alias("cut"))
        .unionByName(unmatched.select("doc"), allowMissingColumns=True)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the spans of each document that also occur in a document with a smaller ``doc_id``.

    Returns one row per occurrence, with the zero-based word range ``[start, end)`` and the
    ``source_id`` and ``source_start`` of an earlier occurrence. Spans have at least ``window``
    words, and spans that share a junction overlap. Words are split on ASCII whitespace and compared
    exactly. Null texts produce no spans, and rows with a null ``doc_id`` are ignored.
    """
    return _spans_by_document(docs, window).select("doc_id", F.inline("spans"))


@stored_result
def _spans_by_document(docs: DataFrame, window: int) -> DataFrame:
    if window < 2:
        raise ValueError(f"A window needs at least two words, not {window}.")
    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    candidates = with_texts(_find_candidate_documents(texts, window), texts)
    candidates = store(
        candidates.mapInArrow(
            partial(_resolve_within_batches, window), _CANDIDATE_SCHEMA
        )
    )
    paths = store(
        candidates.join(_junctions(candidates, window), "doc_id", "left").mapInArrow(
            partial(_unresolved_paths, window),
            "digest binary, doc_id bigint, start int, end int",
        )
    )
    sources = store(
        paths.groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("source"),
            F.count("*").alias("count"),
        )
        .filter("count > 1")
    )
    is_earlier = F.col("source.doc_id") < F.col("doc_id")
    cross_batch = salted_join(
        paths, sources, ["digest"], condition=is_earlier, key_counts=sources
    )
    span = F.struct("start", "end", "source.doc_id", "source.start")
    return (
        candidates.select("doc_id", "settled")
        .filter(F.size("settled") > 0)
        .union(cross_batch.select("doc_id", F.array(span).cast(_SPANS)))
        .groupBy("doc_id")
        .agg(F.sort_array(F.flatten(F.collect_set("settled"))).alias("spans"))
    )


@stored_result
def _find_candidate_documents(texts: DataFrame, window: int) -> DataFrame:
    """Find documents that share a minimizer, with the offsets of their ``branching`` segments."""
    segments = store(
        texts.mapInArrow(
            partial(_hash_segments, window),
            "minimizer bigint, route bigint, doc_id bigint, start int",
        )
    )
    shared_minimizers = store(
        segments.groupBy("minimizer")
        .agg(
            _has_multiple_values("doc_id").alias("shared"),
            _has_multiple_values("route").alias("branches"),
            F.count("*").alias("count"),
        )
        .filter("shared")
    )
    return (
        salted_join(
            segments.drop("route"),
            shared_minimizers,
            ["minimizer"],
            key_counts=shared_minimizers,
        )
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(F.col("branches"), F.col("start"))).alias("branching")
        )
    )


@stored_result
def _junctions(suspects: DataFrame, window: int) -> DataFrame:
    """Find the positions of the junction nodes in each candidate document."""
    visits = store(
        suspects.filter(F.size("branching") > 0).mapInArrow(
            partial(_branching_visits, window),
            "node bigint, turn bigint, doc_id bigint, position int",
        )
    )
    junctions = store(
        visits.groupBy("node")
        .agg(
            _has_multiple_values("turn").alias("branches"), F.count("*").alias("count")
        )
        .filter("branches")
    )
    return (
        salted_join(
            visits.drop("turn"), junctions, ["node"], "semi", key_counts=junctions
        )
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("junctions"))
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted spans, returning the remaining ``text`` and the ``n_removed`` word count."""

    def remove_words(words: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.size(words)),
            lambda start, end: F.slice(
                words, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
        return let(
            F.flatten(gaps),
            lambda remaining_words: F.struct(
                trim_whitespace(F.array_join(remaining_words, "")).alias("text"),
                (F.size(words) - F.size(remaining_words)).alias("n_removed"),
            ),
        )

    return let(find_matches(text, f"{WORD}{SPACE}*"), remove_words)


class _Walks:
    """The De Bruijn graph walks of a batch of texts, with one array element per node visit."""

    def __init__(self, batch: pa.RecordBatch, window: int) -> None:
        self.words, counts = split_words(batch["text"])
        tokens = hash_strings(self.words)
        width = window - 1
        n_nodes = np.maximum(counts - width + 1, 0)
        self.row, self.position = enumerate_runs(n_nodes)
        self.doc_id = batch["doc_id"].to_numpy()[self.row]
        self.word = offsets(counts)[self.row] + self.position
        self.node = rolling_reduce(tokens, width, combine_hashes)[self.word]

        # A turn is the hash of a visit's incoming and outgoing edges; 0 marks a missing edge.
        self.edge_out = combine_hashes(self.node, np.roll(self.node, -1))
        self.edge_out[self.position == n_nodes[self.row] - 1] = 0
        self.turn = combine_hashes(np.roll(self.edge_out, 1), self.edge_out)

        ngram_size = max(1, int(width * _MINIMIZER_SHARE))
        self.minimizer = rolling_reduce(
            rolling_reduce(tokens, ngram_size, combine_hashes),
            width - ngram_size + 1,
            np.minimum,
        )[self.word]
        self.stretch_starts = run_starts(self.row, self.minimizer)
        self.stretch_lengths = run_lengths(self.stretch_starts, len(self.row))


def _hash_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, with an order-sensitive ``route`` hash of its nodes and turns."""
    for batch in slice_batches(batches):
        walks = _Walks(batch, window)
        starts = walks.stretch_starts
        _, offset = enumerate_runs(walks.stretch_lengths)
        route = (
            np.add.reduceat(combine_hashes(walks.turn, offset), starts)
            + walks.node[starts]
        )
        yield pa.record_batch(
            {
                "minimizer": walks.minimizer[starts].view(np.int64),
                "route": route.view(np.int64),
                "doc_id": walks.doc_id[starts],
                "start": walks.position[starts].astype(np.int32),
            }
        )


def _resolve_within_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``settled`` column of spans that also occur in an earlier document of the same batch."""
    for batch in slice_batches(batches):
        batch = batch.sort_by("doc_id")
        walks = _Walks(batch, window)
        repeat_idx, source_idx = _repeated_edges(walks)
        span_starts = run_starts(
            repeat_idx - np.arange(len(repeat_idx)), repeat_idx - source_idx
        )
        visit, source = repeat_idx[span_starts], source_idx[span_starts]
        n_words = run_lengths(span_starts, len(repeat_idx)) + window - 1
        span_digests, source_digests = (
            _digests(walks.words, walks.word[indices], walks.word[indices] + n_words)
            for indices in (visit, source)
        )
        verified = pc.equal(span_digests, source_digests).to_numpy(zero_copy_only=False)
        visit, source, n_words = visit[verified], source[verified], n_words[verified]
        spans = {
            "start": walks.position[visit].astype(np.int32),
            "end": (walks.position[visit] + n_words).astype(np.int32),
            "source_id": walks.doc_id[source],
            "source_start": walks.position[source].astype(np.int32),
        }
        row_offsets = np.searchsorted(walks.row[visit], np.arange(len(batch)))
        resolved_spans = as_lists(pa.record_batch(spans).to_struct_array(), row_offsets)
        yield batch.append_column("settled", resolved_spans)


def _repeated_edges(walks: _Walks) -> tuple[np.ndarray, np.ndarray]:
    """Return the visits whose outgoing edge occurs in an earlier walk, and a source visit for each.

    Consecutive edges stay aligned with the source of their first edge wherever they match it.
    Otherwise, the cycles created by periodic text would start a new span on every repetition.
    """
    edges = walks.edge_out
    order = np.argsort(walks.edge_out)
    group_starts = run_starts(edges[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(
        np.minimum.reduceat(order, group_starts), run_lengths(group_starts, len(order))
    )
    repeat_idx = np.flatnonzero((edges != 0) & (walks.doc_id[first_idx] < walks.doc_id))
    starts = run_starts(repeat_idx - np.arange(len(repeat_idx)))
    run, offset = enumerate_runs(run_lengths(starts, len(repeat_idx)))
    aligned_idx = first_idx[repeat_idx[starts]][run] + offset
    is_match = (edges[aligned_idx] == edges[repeat_idx]) & (
        walks.doc_id[aligned_idx] < walks.doc_id[repeat_idx]
    )
    return repeat_idx, np.where(is_match, aligned_idx, first_idx[repeat_idx])


def _is_resolved(batch: pa.RecordBatch, window: int, edges: np.ndarray) -> np.ndarray:
    """Check which edges, given as ``_encode_positions`` values, lie within a ``settled`` span."""
    row = pc.list_parent_indices(batch["settled"]).to_numpy()
    spans = batch["settled"].flatten()
    first_edges = _encode_positions(row, spans.field("start").to_numpy())
    last_edges = _encode_positions(row, spans.field("end").to_numpy() - window)
    return np.searchsorted(first_edges, edges, "right") > np.searchsorted(
        last_edges, edges, "left"
    )


def _branching_visits(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the node visits in ``branching`` segments, skipping those with both edges resolved."""
    for batch in slice_batches(batches):
        walks = _Walks(batch, window)
        starts = walks.stretch_starts
        branching = np.isin(
            _encode_positions(walks.row[starts], walks.position[starts]),
            _encode_positions(*flatten_lists(batch["branching"])),
        )
        resolved = _is_resolved(
            batch, window, _encode_positions(walks.row, walks.position)
        )
        mask = np.repeat(branching, walks.stretch_lengths) & ~(
            resolved & np.roll(resolved, 1)
        )
        yield pa.record_batch(
            {
                "node": walks.node[mask].view(np.int64),
                "turn": walks.turn[mask].view(np.int64),
                "doc_id": walks.doc_id[mask],
                "position": walks.position[mask].astype(np.int32),
            }
        )


def _unresolved_paths(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each walk at its ``junctions`` and emit the unresolved paths with their digests."""
    for batch in slice_batches(batches):
        words, counts = split_words(batch["text"])
        rows = np.arange(len(counts))
        last_node = np.maximum(counts - window + 1, 0)
        row, position = flatten_lists(batch["junctions"])
        bounds = [
            _encode_positions(rows, 0),
            _encode_positions(row, np.minimum(position, last_node[row])),
            _encode_positions(rows, last_node),
        ]
        bounds = np.unique(np.concatenate(bounds))
        row, position = np.divmod(bounds, 2**32)
        indices = np.flatnonzero(
            (row[:-1] == row[1:]) & ~_is_resolved(batch, window, bounds[:-1])
        )
        row = row[indices]
        start = position[indices]
        end = position[indices + 1] + window - 1
        first_word = offsets(counts)[row]
        yield pa.record_batch(
            {
                "digest": _digests(words, first_word + start, first_word + end),
                "doc_id": batch["doc_id"].to_numpy()[row],
                "start": start.astype(np.int32),
                "end": end.astype(np.int32),
            }
        )


def _encode_positions(row: np.ndarray, position: np.ndarray | int) -> np.ndarray:
    return row * 2**32 + position


def _digests(words: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Compute a cryptographic digest of each word range, independent of the graph's hashes."""
    all_words = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    text = memoryview(pc.binary_join(all_words, b" ")[0].as_buffer())
    byte_offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() + 1))
    ranges = zip(byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist())
    digests = [
        hashlib.blake2b(text[start:end], digest_size=16).digest()
        for start, end in ranges
    ]
    return pa.array(digests, pa.binary())
