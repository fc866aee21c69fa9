"""A blocked Bloom filter stored as a DataFrame, built by one aggregation and probed by one join.

Each key maps to a single 512-bit block and sets one bit in each of the block's eight words, so a
probe reads only one row of the filter. See Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import store

BITS_PER_KEY = 16
"""Gives a false positive rate of about 0.1%."""

MAX_BLOCKS = 2**19
"""Caps the broadcast bit array at 32 MB. Additional keys only raise the false positive rate."""

_WORDS = [f"_bloom_word_{i}" for i in range(8)]
_BLOCK = "_bloom_block"
_HASH = "_bloom_hash"
_LIKELY = "_bloom_likely"


class BlockedBloomFilter:
    """A Bloom filter over the values in column ``key``. Building it scans the input twice."""

    def __init__(
        self, keys_df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
    ) -> None:
        required_blocks = math.ceil(keys_df.count() * bits_per_key / (64 * len(_WORDS)))
        self.n_blocks = min(max(required_blocks, 1), MAX_BLOCKS)
        self.blocks = store(
            self._hashed(keys_df.select(key), key)
            .groupBy(_BLOCK)
            .agg(*(F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()))
        )

    def probe(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true for every ``key`` in the filter and for rare false positives."""
        bit_checks = [
            F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()
        ]
        return (
            self._hashed(df, key)
            .join(F.broadcast(self.blocks), _BLOCK, "left")
            .withColumn(
                flag_col,
                F.col(_WORDS[0]).isNotNull() & reduce(operator.and_, bit_checks),
            )
            .drop(_BLOCK, _HASH, *_WORDS)
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible ``key`` matches and definite non-matches, which need no join."""
        probed_df = self.probe(df, key, _LIKELY)
        may_match = F.col(_LIKELY)
        return probed_df.filter(may_match).drop(_LIKELY), probed_df.filter(
            ~may_match
        ).drop(_LIKELY)

    def _hashed(self, df: DataFrame, key: str) -> DataFrame:
        block = F.pmod(F.xxhash64(_HASH), F.lit(self.n_blocks))
        return df.withColumn(_HASH, F.xxhash64(key)).withColumn(_BLOCK, block)


def _bit_masks() -> dict[str, Column]:
    """Return a single-bit mask for each word, selected by six bits of the key's hash."""
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright({_HASH}, {6 * i}) & 63))")
        for i, word in enumerate(_WORDS)
    }
