"""Text normalization and tokenization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CONNECTORS = "/-"
"""Punctuation treated as part of a word, as in ``a/c`` and ``wi-fi``."""


def normalize(text: Column, keep: str = WORD_CONNECTORS) -> Column:
    """Remove ASCII punctuation not in ``keep`` and lowercase A-Z, leaving the rest unchanged."""
    chars_to_remove = "".join(char for char in string.punctuation if char not in keep)
    return F.translate(
        text, string.ascii_uppercase + chars_to_remove, string.ascii_lowercase
    )


def split_words(text: Column) -> Column:
    """Split on spaces (U+0020 only) and drop empty tokens. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def terms(text: Column) -> Column:
    """Tokenize text into normalized terms, preserving order and duplicates."""
    return split_words(normalize(text))
