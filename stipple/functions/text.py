"""Number formatting for reports."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed_point(number: Column | str, decimals: int) -> Column:
    """Format a double with exactly ``decimals`` places, or as ``nan``, ``inf`` or ``-inf``.

    The exact binary value is rounded half to even. This needs a Python UDF because
    ``format_string`` and ``bround`` start from the shortest decimal representation and so
    misformat values such as 0.00005 or 1e23.
    """

    @F.arrow_udf("string")
    def format_batch(values: pa.Array) -> pa.Array:
        texts = [
            None if value is None else f"{value:.{decimals}f}"
            for value in values.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return format_batch(number)
