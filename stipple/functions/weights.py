"""Validation and summary statistics for stored model weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stipple.functions.numbers import all_finite, or_zero
from stipple.models.linear import GRID_BY_WEIGHT_COUNT


def is_loadable(weights: Column) -> Column:
    """Check that linear model weights are all finite and their count matches a supported grid."""
    return all_finite(weights) & F.array_size(weights).isin(*GRID_BY_WEIGHT_COUNT)


def weight_stats(weights: Column) -> list[Column]:
    """Return ``n_weights`` and ``weight_size`` (the L1 norm) as a compact fingerprint."""
    l1_norm = F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, weight: acc + or_zero(F.abs(weight).cast("double")),
    )
    return [F.array_size(weights).alias("n_weights"), l1_norm.alias("weight_size")]
