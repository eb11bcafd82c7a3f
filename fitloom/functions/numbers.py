"""Strict numeric parsing. Invalid and non-finite values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    lit,
    sequence,
    struct,
    when,
)

# These patterns are stricter than Spark's cast, which also accepts "NaN", "1d", "0x1p3" and tabs.
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def is_finite(number: Column) -> Column:
    """Return whether the number is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Cast the number to double, returning null if it is NaN or infinite."""
    value = number.cast("double")
    return when(is_finite(value), value)


def is_decimal_string(text: Column) -> Column:
    """Return whether the string is a decimal number, with optional sign, exponent and surrounding spaces."""
    # Every valid first character sorts before ":", so this comparison skips the regex for alphabetic text.
    return (text < ":") & text.rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or non-finite."""
    value = text.try_cast("double")
    return when(is_decimal_string(text) & is_finite(value), value)


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse optionally signed digits as ``integer_type``, returning null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(integer_type))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact sort key for a fraction, or null if the denominator is zero.

    Cross-multiplying two fractions of row counts overflows every numeric type on large tables.
    This uses long division instead, producing an array of nine-digit groups with enough precision
    to distinguish any two fractions in [0, 1] with denominators below 10^28.
    """
    decimal_type = "decimal(38,0)"
    divisor = denominator.cast(decimal_type)

    def append_digit_group(acc: Column, _: Column) -> Column:
        quotient = call_function("div", acc["rest"], divisor)
        remainder = (acc["rest"] % divisor * 10**9).cast(decimal_type)
        return struct(
            array_append(acc["groups"], quotient).alias("groups"),
            remainder.alias("rest"),
        )

    initial = struct(
        array().cast("array<bigint>").alias("groups"),
        numerator.cast(decimal_type).alias("rest"),
    )
    return when(
        divisor > 0,
        aggregate(sequence(lit(1), lit(8)), initial, append_digit_group)["groups"],
    )
