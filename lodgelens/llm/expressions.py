"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
_TERM = r"[\p{L}\p{N}\p{M}]+"


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regular expression, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return find_matches(text, WORD)


def terms(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, discarding punctuation."""
    return find_matches(F.lower(text), _TERM)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is read in a loop."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]
