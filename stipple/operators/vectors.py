"""Broadcast models to executors and aggregate the model-sized vectors that tasks return."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import ship_package

MAX_BROADCAST_BYTES = 1 << 30

CHUNK_SCHEMA = "source int, piece int, content binary"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {"source": pa.int32(), "piece": pa.int32(), "content": pa.binary()}
)
_CHUNK_LENGTH = 1 << 15
_FAN_IN = 64
_MAX_COLLECTED_BYTES = 32 << 20


class _PickleWrapper:
    """Unpickles as the wrapped object, using cloudpickle to support notebook-defined classes."""

    def __init__(self, wrapped: object):
        self._wrapped = wrapped

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._wrapped),)


def broadcast_model(spark: SparkSession, model: object, nbytes: int) -> Broadcast:
    """Broadcast a model, raising ``ValueError`` if it exceeds ``MAX_BROADCAST_BYTES``."""
    if nbytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model of {nbytes} bytes is too large to copy into every worker"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(_PickleWrapper(model))


def as_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type[np.generic]
) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays or packed vectors to the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    else:
        flat = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return flat.reshape(len(column), -1)


def to_chunks(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a task's vector into ``CHUNK_SCHEMA`` rows of at most 256 KB each."""
    partition_id = TaskContext.get().partitionId()
    for chunk_index, start in enumerate(range(0, len(vector), _CHUNK_LENGTH)):
        content = vector[start : start + _CHUNK_LENGTH].tobytes()
        yield pa.record_batch(
            [[partition_id], [chunk_index], [content]], schema=_CHUNK_ARROW_SCHEMA
        )


def sum_vectors(
    chunks: DataFrame, num_vectors: int, template: np.ndarray
) -> np.ndarray:
    """Sum at most ``num_vectors`` per-task vectors, each with the shape and dtype of ``template``.

    Executors tree-reduce the chunks until one vector or at most 32 MB is left to collect. The
    summation order is deterministic, so task retries cannot change the result.
    """
    dtype = template.dtype

    def sum_chunks(key: tuple, group: pa.Table) -> pa.Table:
        total = as_matrix(group.sort_by("source")["content"], dtype).sum(axis=0)
        row = [[key[0].as_py()], [key[1].as_py()], [total.tobytes()]]
        return pa.table(row, schema=_CHUNK_ARROW_SCHEMA)

    while num_vectors > 1 and num_vectors * template.nbytes > _MAX_COLLECTED_BYTES:
        num_vectors = math.ceil(num_vectors / _FAN_IN)
        bucketed = chunks.withColumn("branch", F.col("source") % num_vectors)
        chunks = bucketed.groupBy("branch", "piece").applyInArrow(
            sum_chunks, CHUNK_SCHEMA
        )

    is_large = template.nbytes > _MAX_COLLECTED_BYTES
    rows = (
        chunks.toLocalIterator(prefetchPartitions=True)
        if is_large
        else sorted(chunks.collect())
    )
    total = np.zeros(template.size, dtype)
    for _, chunk_index, content in rows:
        total[chunk_index * _CHUNK_LENGTH :][:_CHUNK_LENGTH] += np.frombuffer(
            content, dtype
        )
    return total.reshape(template.shape)
