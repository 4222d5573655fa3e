"""Hash-partition a corpus into bounded-size blocks and count key frequencies across them.

Texts are shuffled only once, into their blocks. After that, blocks exchange packed messages, and
every stage of a query reuses the same shuffle output.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stipple.cluster import MAX_TASKS, ship_package
from stipple.llm.arrays import to_binary_array, from_binary_array, run_offsets
from stipple.llm.frames import release_memory_and_return

BLOCK_BYTES = 8 << 20

_ROW_BYTES = 64
# Width of the tag that identifies a key within its bucket. Colliding keys are counted together.
_TAG_BITS = 32


def group_by_bucket(df: DataFrame, bucket_column: str, num_buckets: int) -> GroupedData:
    """Group rows by a bucket id in ``[0, num_buckets)``, spreading groups evenly across tasks."""
    return df.repartitionById(min(num_buckets, MAX_TASKS), bucket_column).groupBy(
        bucket_column
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Apply ``func`` to each group's rows, releasing its working memory afterwards."""
    return groups.applyInArrow(
        lambda rows: release_memory_and_return(func(rows)), schema
    )


def pack_by_destination(
    destinations: np.ndarray, **records: np.ndarray
) -> tuple[pa.Array, dict[str, pa.Array]]:
    """Pack records into one binary value per destination and return the destinations and values."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(destinations[order])
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in records.items()
    }
    return pa.array(destinations[order[offsets[:-1]]], pa.int32()), packed


def _frequency_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Scale uniform 64-bit hashes down to keys made of a bucket id followed by a tag."""
    return hashes // np.uint64((1 << 64 - _TAG_BITS) // num_buckets + 1)


def _count_bucket_frequencies(asked: pa.Table) -> pa.Table:
    tags, offsets = from_binary_array(asked["tags"], np.uint32)
    _, inverse = np.unique(tags, return_inverse=True)
    totals = np.bincount(inverse, from_binary_array(asked["counts"], np.uint32)[0])
    levels = np.ceil(np.log2(totals)).astype(np.uint8)[inverse]
    return asked.select(["block", "bucket"]).append_column(
        "levels", to_binary_array(levels, offsets)
    )


def log_frequencies(
    hashes: np.ndarray, responses: pa.Table, num_blocks: int
) -> np.ndarray:
    """Return ``ceil(log2(corpus count))`` for each hash a block submitted to ``Blocks.census``.

    Level 0 guarantees that a hash occurs once. Collisions may inflate a count, but every block
    sees the same value.
    """
    _, inverse = np.unique(_frequency_keys(hashes, num_blocks), return_inverse=True)
    return from_binary_array(responses.sort_by("bucket")["levels"])[0][inverse]


class Blocks:
    """Rows of ``id`` and ``text``, hash-partitioned by id into blocks of about ``block_bytes``."""

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = rows.sparkSession
        ship_package(spark)
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
        )
        self.total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
        min_blocks = math.ceil(self.total_bytes / block_bytes)
        self.count = max(min_blocks, spark.sparkContext.defaultParallelism)
        row_hash = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")))
        bucketed_df = rows.withColumn(
            "block", F.pmod(row_hash, F.lit(self.count)).cast("int")
        )
        self._grouped = group_by_bucket(bucketed_df, "block", self.count)

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup the rows with ``messages`` on ``block`` and apply ``func`` to each cogroup."""
        cogrouped = self._grouped.cogroup(
            group_by_bucket(messages, "block", self.count)
        )
        return cogrouped.applyInArrow(
            lambda block, block_messages: release_memory_and_return(
                func(block, block_messages)
            ),
            schema,
        )

    def census(self, hash_func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count each block's hashes across the corpus and return messages for ``log_frequencies``.

        Counts are pre-aggregated within each block, so a frequent hash does not skew its bucket.
        """
        num_buckets = self.count

        def count_block_hashes(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                _frequency_keys(hash_func(block), num_buckets), return_counts=True
            )
            tags = keys.astype(np.uint32)
            counts = counts.astype(np.uint32)
            bucket_ids, packed = pack_by_destination(
                keys >> _TAG_BITS, tags=tags, counts=counts
            )
            block_ids = pa.repeat(block["block"][0], len(bucket_ids))
            return pa.table({"block": block_ids, "bucket": bucket_ids, **packed})

        partial_counts = map_groups(
            self._grouped,
            count_block_hashes,
            "block int, bucket int, tags binary, counts binary",
        )
        response_schema = "block int, bucket int, levels binary"
        return map_groups(
            group_by_bucket(partial_counts, "bucket", num_buckets),
            _count_bucket_frequencies,
            response_schema,
        )
