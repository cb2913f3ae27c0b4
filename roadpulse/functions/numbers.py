"""Predicates and formatting for doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KMH_PER_METRE_PER_SECOND = 3.6

# Every double that is nonzero at two decimal places is an integer multiple of 1 / _FRACTION_UNITS.
_FRACTION_UNITS = 2**62
# Group count and digits per group, sized to hold the 309 digits of the largest double.
_DIGIT_GROUPS = _GROUP_DIGITS = 18


def is_finite(col_name: str) -> Column:
    """Check that a column is finite, propagating nulls.

    Spark orders NaN above infinity, so two comparisons suffice and can be pushed down to the Parquet scan.
    """
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def is_positive(col_name: str) -> Column:
    """Check that a column is finite and greater than 0, propagating nulls."""
    return (F.col(col_name) > 0) & (F.col(col_name) < math.inf)


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))


def _exact_integer_digits(magnitude: Column) -> Column:
    """Return the exact digits of a double >= 2**62 by doubling its significand in decimal once per remaining bit."""
    base = 10**_GROUP_DIGITS
    exponent = F.floor(F.log2(magnitude)) - 56
    significand = (magnitude / F.pow(F.lit(2.0), exponent)).cast("bigint")

    def double_with_carry(groups: Column, _: Column) -> Column:
        lower_groups = F.slice(groups, 2, _DIGIT_GROUPS)
        return F.zip_with(
            groups,
            lower_groups,
            lambda high, low: high * 2 % base + F.when(low * 2 >= base, 1).otherwise(0),
        )

    initial_groups = F.array_append(
        F.array_repeat(F.lit(0).cast("bigint"), _DIGIT_GROUPS - 1), significand
    )
    groups = F.aggregate(
        F.sequence(F.lit(1), exponent), initial_groups, double_with_carry
    )
    padded = F.transform(
        groups, lambda group: F.lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))


def format_two_decimals(value: Column) -> Column:
    """Format a double's exact binary value to two decimal places, rounding ties away from zero.

    Spark's built-in formatters round the shortest decimal representation (1.005 would give 1.01) or round ties to
    even (20.125 would give 20.12), so the hundredths are computed with integer arithmetic.
    """
    magnitude = F.abs(value)
    scaled_fraction = (
        (magnitude % 1 * float(_FRACTION_UNITS)).cast("bigint").cast("decimal(20, 0)")
    )
    hundredths = F.call_function(
        "div", scaled_fraction * 100 + _FRACTION_UNITS // 2, F.lit(_FRACTION_UNITS)
    )
    rounded = F.floor(magnitude).cast("decimal(20, 0)") + hundredths.cast(
        "decimal(3, 0)"
    ) * F.expr("0.01BD")
    digits = F.when(
        magnitude < float(_FRACTION_UNITS), rounded.cast("string")
    ).otherwise(F.concat(_exact_integer_digits(magnitude), F.lit(".00")))
    signed = F.concat(F.when(value < 0, "-").otherwise(""), digits)
    return F.when(magnitude < math.inf, signed).otherwise(value.cast("string"))
