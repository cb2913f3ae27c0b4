"""Strict parsers for IDs and numbers in string columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_DECIMAL_PATTERN = (
    r"(?i:[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|nan|infinity|inf))"
)
_INTEGER_PATTERN = r"[+-]?[0-9]++"


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only U+0020."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def _extract_trimmed_match(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(
        text, rf"\A{_WHITESPACE_PATTERN}*+({pattern}){_WHITESPACE_PATTERN}*+\z", 1
    )


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal number, NaN or infinity as a double, returning null for invalid input.

    A plain cast would also accept `5d` and `0x1p3`.
    """
    number_text = _extract_trimmed_match(text, _DECIMAL_PATTERN)
    return F.coalesce(
        number_text.try_cast("double"), F.when(number_text.ilike("%nan"), math.nan)
    )


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null for invalid input or overflow."""
    return _extract_trimmed_match(text, _INTEGER_PATTERN).try_cast("bigint")
