"""Strict number parsing and finiteness checks that never raise, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces; null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_float(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent, then cast to float32; null if invalid."""
    return F.when(
        text.rlike(_DECIMAL), if_finite(text.try_cast("double")).cast("float")
    )


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null stays null."""
    return F.abs(value) < math.inf


def if_finite(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def all_finite(values: Column) -> Column:
    """Check whether an array is non-empty and contains only finite numbers; never null.

    Avoids higher-order functions to stay within whole-stage codegen. ``array_contains`` returns
    false, rather than null, only if the array has no null elements.
    """
    no_null_or_neg_inf = ~F.array_contains(values, F.lit(-math.inf).cast("float"))
    return F.coalesce(
        no_null_or_neg_inf & (F.array_max(values) < math.inf), F.lit(False)
    )


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding towards negative infinity; exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def or_zero(value: Column | str) -> Column:
    """Replace null with zero, for the sums and counts of empty groups."""
    return F.coalesce(value, F.lit(0))
