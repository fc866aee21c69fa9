"""Compute shingle sets and PartEnum signatures for a batch of texts.

Two sets with a Jaccard similarity of at least t, the smaller of size s, differ in at most
s * (1 - t) / t shingles. Set sizes are bucketed into bands. For each band, shingles are hashed into
groups of ``PARTS`` partitions. A signature hashes a set's shingles in all but one of a group's
partitions, and every choice of excluded partition is enumerated. At least two differences are
needed to change all signatures of a group, and each band has enough groups that similar sets cannot
differ that much in all of them. Similar sets therefore always share a signature in the band of the
smaller set.

See Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", VLDB 2006.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgelens.llm.batches import (
    combine_hashes,
    enumerate_runs,
    hash_strings,
    offsets,
    run_starts,
    rolling_reduce,
    split_words,
)

PARTS = 3
BAND_TOPS = np.unique(np.floor(1.5 ** np.arange(56)).astype(np.int64))
"""Inclusive upper bound on the set size for each band."""

# Extra groups above the minimum make similar sets share many signatures instead of just one.
_SPARE_SHARE, _SPARE_GROUPS = 0.1, 3


class ShingleSets(NamedTuple):
    """A flat array of each text's distinct shingle hashes, with the set size per text."""

    shingles: np.ndarray
    sizes: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, rows: np.ndarray) -> ShingleSets:
        """Return the shingle sets at the given row indices."""
        run, position = enumerate_runs(self.sizes[rows])
        indices = offsets(self.sizes)[rows][run] + position
        return ShingleSets(self.shingles[indices], self.sizes[rows])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-shingle ``values`` within each set, modulo 2^64."""
        prefix_sums = np.append(np.uint64(0), np.cumsum(values))
        return np.diff(prefix_sums[np.append(0, np.cumsum(self.sizes))])


class Signatures(NamedTuple):
    """Parallel arrays of each signature's hash, set index, band and ``spare`` count.

    ``spare`` is defined per set and band. A set shares more than ``spare`` signatures with each
    similar set in the band where the two are compared.
    """

    signature: np.ndarray
    row: np.ndarray
    band: np.ndarray
    spare: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    tokens = np.insert(hash_strings(words), np.repeat(np.cumsum(counts), padding), 0)
    counts += padding
    n_shingles = np.maximum(counts - width + 1, 0)
    row, position = enumerate_runs(n_shingles)
    shingles = rolling_reduce(tokens, width, combine_hashes)[
        offsets(counts)[row] + position
    ]
    for text_shingles in np.split(shingles, np.cumsum(n_shingles)[:-1]):
        text_shingles.sort()
    distinct = run_starts(row, shingles)
    return ShingleSets(
        shingles[distinct], np.bincount(row[distinct], minlength=len(counts))
    )


def signatures(sets: ShingleSets, threshold: Fraction) -> Signatures:
    """Generate each non-empty set's signatures for its band and those of smaller possible matches."""
    min_match_size = -(-sets.sizes * threshold.numerator // threshold.denominator)
    min_band, max_band = np.searchsorted(BAND_TOPS, [min_match_size, sets.sizes])
    row, band_offset = enumerate_runs(
        np.where(sets.sizes > 0, max_band - min_band + 1, 0)
    )
    band = min_band[row] + band_offset

    n_groups = _n_groups(BAND_TOPS[band], threshold)
    set_band, group = enumerate_runs(n_groups)
    sums, nonempty = _partition_sums(sets.take(row), n_groups)
    n_nonempty = nonempty.sum(axis=1)

    # Empty signatures are not selective, so emit them only if all of a set's others could mismatch.
    diffs_to_miss = np.bincount(set_band, np.minimum(n_nonempty, 2), len(row)).astype(
        np.int64
    )
    max_diffs = _max_differences(
        np.minimum(sets.sizes[row], BAND_TOPS[band]), threshold
    )
    spare = diffs_to_miss - max_diffs - 1
    group_idx, excluded = np.nonzero(
        (n_nonempty[:, None] > nonempty) | (spare[set_band] < 0)[:, None]
    )

    subset_id = (group[group_idx] * PARTS + excluded) * len(BAND_TOPS) + band[
        set_band[group_idx]
    ]
    signature = combine_hashes(
        subset_id, sums.sum(axis=1)[group_idx] - sums[group_idx, excluded]
    )
    set_band = set_band[group_idx]
    return Signatures(
        signature, row[set_band], band[set_band], np.maximum(spare, 0)[set_band]
    )


def signatures_per_shingle(threshold: Fraction) -> float:
    """Estimate the number of signatures per shingle for large sets."""
    return PARTS * float((1 - threshold) / threshold)


def band_ranges(threshold: Fraction) -> list[tuple[int, int]]:
    """Return the minimum and maximum size of the sets that get signatures in each band."""
    bounds = BAND_TOPS.tolist()
    return [
        (lower + 1, upper // threshold) for lower, upper in zip([0, *bounds], bounds)
    ]


def signatures_per_set(threshold: Fraction) -> np.ndarray:
    """Return the maximum number of signatures per set in each band."""
    return PARTS * _n_groups(BAND_TOPS, threshold)


def _max_differences(smaller_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def _n_groups(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    min_groups = _max_differences(size, threshold) // 2 + 1
    return min_groups + (min_groups * _SPARE_SHARE).astype(np.int64) + _SPARE_GROUPS


def _partition_sums(
    sets: ShingleSets, n_groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each partition's shingle hash sum and a non-empty mask, with one row per group."""
    rows, n_partitions = sets.rows, n_groups * PARTS
    local_partition = sets.shingles % n_partitions.astype(np.uint64)[rows]
    partition = offsets(n_partitions)[rows] + local_partition.astype(np.int64)
    sums = np.zeros(n_partitions.sum(), np.uint64)
    nonempty = np.zeros(n_partitions.sum(), bool)
    np.add.at(sums, partition, sets.shingles)
    nonempty[partition] = True
    return sums.reshape(-1, PARTS), nonempty.reshape(-1, PARTS)
