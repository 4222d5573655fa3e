"""Lossless delta encoding for storing standardised frame tensors in tables.

Each value is one of 256 floats, so its 8-bit pixel intensity fully determines it. Each pixel row is
stored as its difference from the row above, modulo 256, as in PNG's Up filter. Adjacent rows are
similar, so Parquet compresses these deltas far better than floats or raw intensities.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipple.cluster import ship_package
from stipple.constants import FRAME_SIZE
from stipple.functions import raster

PACKED_COLUMN = "packed_tensor"
# A tensor takes 200 KB and Python workers cannot spill to disk, so keep output batches small.
_TENSORS_PER_BATCH = 16


def pack(frame: np.ndarray) -> bytes:
    """Delta-encode a frame's pixel rows as bytes."""
    return np.diff(frame, axis=0, prepend=np.uint8(0)).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """Decode a packed frame into a 2D array of standardised float32 values."""
    deltas = raster.from_bytes(packed, FRAME_SIZE, FRAME_SIZE)
    return raster.standardize(deltas.cumsum(axis=0, dtype=np.uint8))


def _unpack_tensors(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        for start in range(0, len(column), _TENSORS_PER_BATCH):
            batch = column.slice(start, _TENSORS_PER_BATCH).to_pylist()
            yield pa.array(
                [packed and unpack(packed).tobytes() for packed in batch], pa.binary()
            )


def with_tensors(df: DataFrame) -> DataFrame:
    """Replace the packed column, if any, with ``tensor``, decoded only when a query uses it."""
    if PACKED_COLUMN not in df.columns:
        return df
    ship_package(df.sparkSession)
    tensor = F.arrow_udf(_unpack_tensors, "binary")(PACKED_COLUMN)
    return df.withColumn(PACKED_COLUMN, tensor).withColumnRenamed(
        PACKED_COLUMN, "tensor"
    )
