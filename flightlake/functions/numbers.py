"""Numeric parsing and the rounding rules used for all published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept tabs, 'NaN' and '1d', and incur the cost of an exception for every
# rejected value. Validating with a regex first is both stricter and faster.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?[0-9.]++(?:[eE][+-]?[0-9]++)? *+\z"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer (ASCII digits, optional sign and space padding); null if invalid.

    Keep this expression small. Spark parses all columns of a row in one generated method, and the
    JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite double with optional sign, fraction and exponent; null if invalid."""
    parsed = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(parsed) < float("inf")), parsed)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded to two decimals (HALF_UP), or null if the denominator is 0."""
    return F.round(F.try_divide(numerator, denominator), 2)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, scaling first to keep rounding ties exact."""
    return rounded_ratio(F.try_multiply(part, F.lit(100)), total)


def clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clip ``value`` to the given bounds. Nulls become ``lower_bound``."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
