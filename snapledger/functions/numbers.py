"""Numeric helpers, mainly for validating and parsing numeric strings.

Casting is too lenient for validation: Spark trims spaces, parses `3d` and `NaN` as doubles, and
drops extra decimal places. These expressions inspect the raw text instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    left,
    length,
    lit,
    percentile,
    regexp_extract,
    regexp_replace,
    repeat,
    right,
    rtrim,
    translate,
    when,
)

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL_LITERAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,9})?\z"


def is_integer(text: Column) -> Column:
    """Check for an integer of any size: an optional sign followed by ASCII digits."""
    return text.rlike(_INTEGER)


def is_integer_within(text: Column, bits: int) -> Column:
    """Check for an integer that fits a signed type of the given bit width.

    The range is encoded in the regex, because a failed cast costs an exception per row.
    """
    limit = 2 ** (bits - 1)
    return text.rlike(
        rf"\A(?:\+?0*{_build_range_regex(limit - 1)}|-0*{_build_range_regex(limit)})\z"
    )


def _build_range_regex(limit: int) -> str:
    """Build a regex for 0 to `limit`: numbers that are shorter, equal, or lower at some digit."""
    digits = str(limit)
    lower_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        "(?:"
        + "|".join([f"[0-9]{{1,{len(digits) - 1}}}", digits, *lower_patterns])
        + ")"
    )


def is_decimal_literal(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_LITERAL)


def precision(literal: Column) -> Column:
    """Count the digits before the exponent, excluding leading zeros. The minimum is 1."""
    return greatest(length(_significant_digits(literal)), lit(1))


def _significant_digits(literal: Column) -> Column:
    return regexp_replace(literal, r"\A[+\-0.]+|\.|[eE].*", "")


def scale(literal: Column) -> Column:
    """Return the number of decimal places minus the exponent. The result may be negative."""
    places = length(regexp_extract(literal, r"\.([0-9]*)", 1))
    exponent = regexp_extract(concat(literal, lit("e0")), "[eE]([+-]?[0-9]+)", 1)
    return places - exponent.try_cast("int")


def is_short_decimal(text: Column, max_precision: int, max_scale: int) -> Column:
    """Check for a decimal literal within at least one of the precision and scale limits."""
    fast_path_regex = rf"\A[+-]?[0-9]++(?:\.[0-9]{{0,{max_scale}}})?\z"
    within_limits = (precision(text) <= max_precision) | (scale(text) <= max_scale)
    return text.rlike(fast_path_regex) | (is_decimal_literal(text) & within_limits)


def parse_decimal(literal: Column, digits: int, places: int) -> Column:
    """Parse as decimal(digits, places), rounding half away from zero. Return null on overflow.

    Extreme exponents are detected from the text, since a cast would expand them digit by digit.
    """
    spark_type = f"decimal({digits},{places})"
    integer_digits = precision(literal) - scale(literal)
    rounds_to_zero = (_significant_digits(literal) == "") | (integer_digits < -places)
    return when(rounds_to_zero, lit(0).cast(spark_type)).when(
        integer_digits <= digits - places, literal.try_cast(spark_type)
    )


def round_literal(literal: Column, places: int) -> Column:
    """Round a numeric string half away from zero to `places` decimals, returning a string.

    The input must have more than `places` decimals. Rounding operates on the digit string, so it
    is exact for literals of any length.
    """
    digits = concat(lit("0"), _significant_digits(literal))
    truncated_length = length(digits) - (scale(literal) - places)
    truncated = digits.substr(lit(1), truncated_length)
    rounded = (
        when(truncated_length < 1, "0")
        .when(
            digits.substr(truncated_length + 1, lit(1)) >= "5",
            _increment_digits(truncated),
        )
        .otherwise(truncated)
    )
    sign = when(literal.startswith("-"), "-").otherwise("")
    return concat(sign, rounded, lit(f"e-{places}"))


def _increment_digits(digits: Column) -> Column:
    """Add one to a string of digits that starts with a zero."""
    prefix = rtrim(digits, lit("9"))
    return concat(
        left(prefix, length(prefix) - 1),
        translate(right(prefix, lit(1)), "012345678", "123456789"),
        repeat(lit("0"), length(digits) - length(prefix)),
    )


def is_finite(number: Column) -> Column:
    """Check that the number is not null, NaN or infinite. The result is never null."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def grid_percentile(
    log_value: Column, quantile: float, grid_step: float = 0.01
) -> Column:
    """Aggregate log values into a percentile after rounding each to a multiple of `grid_step`.

    Rounding leaves few distinct values, so memory is bounded. Unlike an approximate percentile,
    the result does not depend on row order.
    """
    return percentile(F.round(log_value / grid_step), quantile) * grid_step
