"""Exact means of doubles, independent of summation order.

Every finite double is an integer times a power of two. Values are grouped by a bucketed exponent,
their ``scale``, and the integer mantissas are summed exactly as three 30-bit digits in an
ordinary partial aggregate. Each group's few partial sums are then combined and divided once, so
mathematically equal means produce identical doubles.
"""

from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stipple.functions.numbers import if_finite, is_finite, or_zero

SUMS_TYPE = "struct<n_values: bigint, unbounded: double, digits: array<bigint>>"

_DIGIT_BITS = 30
_SCALE_STEP = 32
# A double's 53 mantissa bits, plus a guard bit because the logarithm may round up.
_PRECISION = 54
_LOWEST_SCALE = -1074


@cache
def scale_of(name: str) -> Column:
    """Return ``scale`` such that the value is ``m * 2 ** scale`` for an integer |m| < 2 ** 87."""
    bucket = F.floor((F.log2(F.abs(if_finite(F.col(name)))) - _PRECISION) / _SCALE_STEP)
    return (
        F.greatest(bucket * _SCALE_STEP, F.lit(_LOWEST_SCALE))
        .cast("int")
        .alias("scale")
    )


@cache
def exact_sums(name: str) -> Column:
    """Aggregate a column into a ``sums`` struct; each group must have one ``scale_of(name)``."""
    value = F.col(name)
    mantissa = if_finite(value) / F.pow(F.lit(2.0), scale_of(name))
    digits = [
        F.signum(mantissa)
        * (F.abs(mantissa) / 2.0 ** (_DIGIT_BITS * i) % 2.0**_DIGIT_BITS)
        for i in range(3)
    ]
    return F.struct(
        F.count(value).alias("n_values"),
        F.sum(F.when(~is_finite(value), value)).alias("unbounded"),
        F.array(*(or_zero(F.sum(digit.cast("long"))) for digit in digits)).alias(
            "digits"
        ),
    ).alias("sums")


def mean_of(parts: Iterable[Mapping]) -> float | None:
    """Compute the correctly rounded mean from ``scale`` and ``sums`` rows; None if no values."""
    count, total, non_finite = 0, Fraction(), []
    for part in parts:
        sums = part["sums"]
        mantissa = sum(
            digit << _DIGIT_BITS * i for i, digit in enumerate(sums["digits"])
        )
        total += mantissa * Fraction(2) ** part["scale"]
        count += sums["n_values"]
        non_finite += [] if sums["unbounded"] is None else [sums["unbounded"]]
    return sum(non_finite) if non_finite else float(total / count) if count else None


def exact_mean(condition: Column | bool = True) -> Column:
    """Aggregate rows matching ``condition`` with ``mean_of``; the UDF gets one row per group."""

    @F.arrow_udf("double")
    def finalize_mean(groups: pa.Array) -> pa.Array:
        return pa.array(map(mean_of, groups.to_pylist()), pa.float64())

    return finalize_mean(
        F.collect_list(F.when(F.lit(condition), F.struct("scale", "sums")))
    )
