"""Strict parsing of numbers and booleans delivered as text.

A field that fails these rules is not guessed at: the parser returns
NULL, and the caller marks the line invalid when the text was not empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_SHAPE = r"\A-?[0-9]+\z"
DECIMAL_SHAPE = r"\A-?[0-9]+(\.[0-9]{0,6})?\z"
BOOLEAN_VALUES = {"True": True, "False": False, "1": True, "0": False}


def blank_to_null(text: Column) -> Column:
    """Remove surrounding spaces; an empty result is NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def parse_boolean_text(text: Column) -> Column:
    """``True``/``1`` and ``False``/``0``; anything else is NULL."""
    value = blank_to_null(text)
    result = None
    for literal, flag in BOOLEAN_VALUES.items():
        result = (F.when(value == literal, F.lit(flag)) if result is None
                  else result.when(value == literal, F.lit(flag)))
    return result
