"""Parse amenity lists, which are published as ``{TV,"Cable TV",Cat(s)}``.

Lists are split on every comma, even inside quotes, and entries are not trimmed. As a result, ``{}``
yields one empty entry, while null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelens.functions.text import WORD_CONNECTORS, normalize


def display_names(amenities: Column) -> Column:
    """Return amenity names for display, with quotes and braces removed: ``Cat(s)``."""
    return F.split(F.translate(amenities, '"{}', ""), ",")


def normalized_names(amenities: Column) -> Column:
    """Return names for matching, with punctuation removed and ASCII lowercased: ``cats``."""
    return F.split(normalize(amenities, keep=WORD_CONNECTORS + ","), ",")


def normalized_name_hashes(amenities: Column) -> Column:
    """Return a 64-bit hash of each normalized name, which is cheaper to shuffle and compare."""
    return F.transform(normalized_names(amenities), lambda entry: F.xxhash64(entry))


def amenity_set(amenities: Column) -> Column:
    """Return the sorted, distinct, non-empty normalized names. Null gives an empty array."""
    entries = normalized_names(F.coalesce(amenities, F.lit("")))
    return F.sort_array(F.array_distinct(F.array_remove(entries, "")))


def count_common(candidate: Column, target: Column) -> Column:
    """Count ``candidate`` entries in ``target``, including duplicates; 0 if either is null."""
    common = F.filter(candidate, lambda entry: F.array_contains(target, entry))
    return F.coalesce(F.array_size(common), F.lit(0))


def signature(hashes: Column) -> Column:
    """Build a 64-bit mask in which each entry sets one bit. An unset bit rules out an entry."""

    def set_bit(acc: Column, entry_hash: Column) -> Column:
        bit_index = entry_hash.bitwiseAND(63).cast("int")
        return acc.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    return F.zeroifnull(F.aggregate(hashes, F.lit(0).cast("bigint"), set_bit))


def common_count_upper_bound(
    candidate: Column, candidate_signature: Column, target_signature: Column
) -> Column:
    """Return a cheap upper bound on ``count_common`` using bitwise operations."""
    unmatched_bits = F.bit_count(
        candidate_signature.bitwiseAND(F.bitwise_not(target_signature))
    )
    return F.zeroifnull(F.array_size(candidate)) - unmatched_bits
