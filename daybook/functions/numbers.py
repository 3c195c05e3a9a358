"""Safe conversions between strings, integers and floats that return null where a plain cast would fail."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, substring_index, when

_PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Ten trillion values below this magnitude can be summed without overflowing the decimal type.
_EXACT_BELOW = 1e9
_EXACT_TYPE = "decimal(38,16)"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def truncate(number: Column) -> Column:
    """Truncate a float of any magnitude toward zero."""
    return when(is_finite(number), number - number % 1).otherwise(number)


def to_integer(number: Column) -> Column:
    """Cast a float to bigint, truncating toward zero. Return null if it is non-finite or out of range."""
    return when((number >= -(2.0**63)) & (number < 2.0**63), number.try_cast("bigint"))


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text consists of an optional minus sign, digits and an optional fractional part."""
    return text.rlike(_PLAIN_DECIMAL)


def is_number(text: Column) -> Column:
    """Check whether the text is a finite number in a common notation, such as ``+1``, ``.5``, ``2.`` or ``1.0E7``."""
    return text.rlike(_NUMBER) & is_finite(text.try_cast("double"))


def parse_float(text: Column) -> Column:
    """Parse a plain decimal string as a double. Return null for any other input."""
    return when(is_plain_decimal(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse the integer part of a plain decimal as a bigint. Return null if it is invalid or out of range.

    There is no intermediate float conversion, so no precision is lost.
    """
    return when(
        is_plain_decimal(text), substring_index(text, ".", 1).try_cast("bigint")
    )


def exact_sum(number: Column) -> Column:
    """Sum floats using decimal arithmetic, so that ten values of 0.1 total exactly 1 regardless of order.

    Values are summed with 16 decimal places. Only values too large for that are summed as floats.
    """
    fits_decimal = F.abs(number) < _EXACT_BELOW
    decimal_sum = F.sum(when(fits_decimal, number.cast(_EXACT_TYPE))).cast("double")
    float_sum = F.sum(when(~fits_decimal, number))
    return coalesce(decimal_sum + float_sum, decimal_sum, float_sum)


def widen_for_sum(integer: Column) -> Column:
    """Cast a bigint to decimal so that partial sums cannot overflow when the final total fits in 64 bits."""
    return integer.cast("decimal(38,0)")
