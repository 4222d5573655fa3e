"""Approximate quantiles from mergeable sketches, which avoid sorting a group in a single task."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2000


def tail_quantiles(value_col: str) -> list[Column]:
    """Estimate ``p50``, ``p90`` and ``p99`` from one shared sketch; each is an observed value."""
    estimates = F.percentile_approx(value_col, list(_QUANTILES.values()), _ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
