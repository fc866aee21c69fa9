"""Strict parsers for numbers, prices and dates. Invalid input returns null instead of raising.

Spark's casts are too lenient (``1d``, ``NaN``, ``2016-1-5``), so a regex validates the input first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL, "date": _DATE}


def parse(text: Column, data_type: str) -> Column:
    """Parse text as a Spark SQL ``data_type``. Doubles must be finite, dates ``yyyy-MM-dd``."""
    if data_type in _PATTERNS:
        text = F.when(text.rlike(_PATTERNS[data_type]), text)
    value = text.try_cast(data_type)
    return F.when(F.abs(value) < math.inf, value) if data_type == "double" else value


def strip_currency(text: Column) -> Column:
    """Remove leading and trailing dollar signs, then thousands separators, as in ``$1,250.00``."""
    return F.replace(F.btrim(text, F.lit("$")), F.lit(","))
