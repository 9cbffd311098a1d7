"""Rounding, division and parsing of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimals beyond this precision are floating-point summation error and must not affect ties.
RELIABLE_DIGITS = 12

DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def round_half_up(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties away from zero, as used in the reports."""
    return F.round(F.round(value, RELIABLE_DIGITS), digits)


def round_half_even(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even, as used in the dashboard."""
    return F.bround(F.round(value, RELIABLE_DIGITS), digits)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def divide_or_zero(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is 0 or either operand is null."""
    return null_to_zero(F.try_divide(dividend, divisor))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or null. A plain cast accepts 'NaN' and '1f'."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)
