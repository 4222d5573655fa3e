"""DataFrame utilities shared by the corpus operators."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stipple.cluster import get_output_dir, ship_package
from stipple.llm.arrays import slices_by_weight

SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_C_LIBRARY = ctypes.CDLL(None) if sys.platform == "linux" else None


def column(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def stash_columns(frame: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add ``temp_columns``, renaming existing columns by position to avoid name collisions."""
    positional_names = [f"_{i}" for i in range(len(frame.columns))]
    return frame.select("*", *temp_columns.values()).toDF(
        *positional_names, *temp_columns
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Undo ``stash_columns`` and append ``results``, replacing any columns of the same name."""
    replaced_names = {name.lower() for name in results}
    indexed_columns = enumerate(original_df.columns)
    return stashed_df.select(
        *(
            F.col(f"_{i}").alias(name)
            for i, name in indexed_columns
            if name.lower() not in replaced_names
        ),
        *(value.alias(name) for name, value in results.items()),
    )


def sanitize_utf8(text: Column) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def stored(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame by writing it to Parquet in shared storage and reading it back.

    Downstream stages can then survive executor loss without recomputation, so Spark is allowed
    to clean up the upstream shuffle files.
    """
    spark = frame.sparkSession
    path = get_output_dir(spark, "corpus")
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers, whose allocators would otherwise retain one stage's peak memory
    through all later stages. NumPy allocates on the C heap, which can only be trimmed with glibc.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):
        _C_LIBRARY.malloc_trim(ctypes.c_size_t(0))


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to compute a group's result, then return the result."""
    release_memory()
    return result


def iter_value_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``limit`` bytes or list elements, keeping values intact."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    weights = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
    return (values[row_slice] for row_slice in slices_by_weight(weights, limit))


def with_computed_columns(
    frame: DataFrame, source: Column, compute: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``source``, one bounded-size slice at a time.

    ``compute`` must return one NumPy or Arrow array for each field of ``schema``.
    """
    ship_package(frame.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def compute_slice(values: pa.Array) -> pa.Array:
        results = compute(values)
        arrays = [
            pa.array(results[field.name]).cast(field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_value_slices(batch):
                yield compute_slice(batch_slice)
                release_memory()

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for each reference.
    compute_udf = F.arrow_udf(compute_batches, spark_type).asNondeterministic()
    computed_df = stash_columns(frame, result=compute_udf(source))
    return restore_columns(
        computed_df, frame, **{name: F.col("result")[name] for name in spark_type.names}
    )


def sample_by_hash(frame: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly and deterministically, by lowest hash of ``keys``.

    A prefilter with a generous margin keeps the input to the final top-k selection close to the
    sample size, regardless of how many tasks scan the table.
    """
    row_hash = F.xxhash64(*keys, F.lit("sample"))
    fraction = (1.1 * max_rows + 1000) / max(frame.count(), 1)
    candidates = (
        frame.where(row_hash <= int((2 * fraction - 1) * 2**63))
        if fraction < 1
        else frame
    )
    return candidates.orderBy(row_hash).limit(max_rows)
