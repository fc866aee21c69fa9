"""Vectorized tokenization and hashing for Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20
_ROW_BYTES = 2**11
"""Minimum size counted per row, even for empty text, which also bounds a slice's row count."""

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``SLICE_BYTES`` of ``text`` to bound intermediate array sizes."""
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), _ROW_BYTES)
        starts = run_starts(np.cumsum(sizes) // SLICE_BYTES)
        for start, length in zip(starts, run_lengths(starts, len(batch))):
            yield batch.slice(start, length)
    # Workers are reused across tasks and would otherwise retain Arrow's freed memory while idle.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    texts = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers."""
    mixed = first.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += second.astype(np.uint64, copy=False)
    for multiplier in _MIX_MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, for concatenated runs."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - offsets(lengths)[run_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indexes where any column differs from its previous value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the length of each run, given the start offsets and the total element count."""
    return np.diff(starts, append=total)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into row indexes and values."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def as_lists(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the offsets in ``starts``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
