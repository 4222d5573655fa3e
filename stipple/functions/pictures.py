"""Column expressions for stored images and their float tensors."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def is_readable() -> Column:
    """Check that ``height``, ``width`` and ``pixels`` form a valid greyscale image; never null."""
    height, width = F.col("height"), F.col("width")
    size_matches = F.octet_length("pixels") == height.cast("long") * width
    return F.coalesce((height > 0) & (width > 0) & size_matches, F.lit(False))


def tensor_rows(values: Column, height: Column, width: Column) -> Column:
    """Reshape a flat array of pixel values into an array of rows, top to bottom."""
    row_indices = F.sequence(F.lit(0), height - 1)
    return F.transform(row_indices, lambda row: F.slice(values, row * width + 1, width))
