"""Joins and deduplication for skewed keys.

Adaptive query execution only splits a skewed join partition once it is large in bytes. An image
shared by many annotations causes a straggler task well before that, so hot keys are salted here
based on row count.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipple.cluster import fits_broadcast, widest_stage

# Caps the broadcast list of hot keys. Any other key has under 1/10,000 of the rows and is
# joined unsalted, so no rows are lost.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT_BUCKET = 256
# Caps the broadcast in ``prefilter_by_keys``, which uses eight bytes per key.
MAX_BROADCAST_KEYS = 2_000_000
# Caps the rows per block, including duplicates, that ``deduplicate`` sends to a single task.
MAX_BLOCK_ROWS = 16_384


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys, including null, with the number of salt buckets for each."""
    max_buckets = 4 * widest_stage(rows.sparkSession)
    num_buckets = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT_BUCKET), F.lit(max_buckets)
    )
    return (
        rows.groupBy(F.col(key).alias("_hot"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select("_hot", num_buckets.alias("_shares"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_key: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` (inner or left), salting hot keys and shuffling each side once.

    Rows with a hot key are hashed into salt buckets by ``row_key``. Only the lookup rows of hot
    keys are replicated, once per bucket.

    ``tasks`` sets the number of partitions, for callers that follow the join with compute-heavy
    work on little data. Each partition of ``rows`` is then small enough for a shuffle hash join,
    which avoids sorting a large lookup.

    ``census`` is an optional superset of ``rows`` that is cheaper to scan. If given, it is used
    to count key frequencies.
    """
    hot_keys = F.broadcast(_find_hot_keys(rows if census is None else census, key))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot")), "left")
        salted = flagged.withColumn("_share", salt).drop("_hot", "_shares")
        return salted.repartition(tasks, key, "_share") if tasks else salted

    rows = add_salt(rows, F.pmod(F.xxhash64(*row_key), F.expr("coalesce(_shares, 1)")))
    lookup = add_salt(lookup, F.expr("explode(sequence(0L, coalesce(_shares, 1) - 1))"))
    join_keys = [key, "_share"]
    if tasks and tasks >= widest_stage(rows.sparkSession):
        return rows.hint("shuffle_hash").join(lookup, join_keys, how).drop("_share")
    # Spark never joins on fewer partitions than the session's setting, so a task may get several.
    # A hash join would hold all their hash tables until the task ends; sort-merge avoids that.
    joined = rows.join(lookup.hint("merge"), join_keys, how).drop("_share")
    return joined.coalesce(tasks) if tasks else joined


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup`` (inner or left), broadcasting it if small, otherwise salting."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, row_key, how)


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Return a superset of the rows of ``table`` whose keys occur in ``keys_df``.

    A broadcast semi join on key hashes drops other rows at the scan, so a downstream join does not
    shuffle them. If ``size``, the row count of ``keys_df``, exceeds ``MAX_BROADCAST_KEYS``, the
    table is returned unchanged.
    """
    if size > MAX_BROADCAST_KEYS:
        return table
    key_hashes = keys_df.select(F.xxhash64(*keys).alias("_wanted"))
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def _deduplicate_in_blocks(
    rows: DataFrame, key: list[str], block_id: Column
) -> DataFrame:
    *group_cols, order_col = key
    block_sizes = rows.groupBy(F.xxhash64(*group_cols, block_id)).count()
    if not block_sizes.filter(F.col("count") > MAX_BLOCK_ROWS).isEmpty():
        # Windows have no map-side aggregation, so shrink oversized blocks in an extra shuffle first.
        rows = rows.dropDuplicates(key)
    block_window = Window.partitionBy(*group_cols, "block").orderBy(order_col)
    return (
        rows.withColumn("block", block_id)
        .withColumn(
            "_is_first",
            F.row_number().over(block_window) == F.rank().over(block_window),
        )
        .filter("_is_first")
        .drop("_is_first")
    )


def deduplicate(
    rows: DataFrame, key: Sequence[str], block_id: Column | None = None
) -> DataFrame:
    """Keep one row per key, assuming rows with equal keys are duplicates. Supports streaming.

    In batch queries, Spark drops duplicates map-side before the shuffle. In streaming queries it
    does not, so each task first deduplicates its own Arrow batches. This stops a repeatedly
    delivered row from overloading one partition.

    For batch input, ``block_id`` can bucket the last key column into short ranges. The result is
    then partitioned by the remaining key columns and ``block``, so per-block operations need no
    further shuffle. In that case the call eagerly scans the keys once to detect oversized blocks.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    key = list(key)
    if rows.isStreaming:
        rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    elif block_id is not None:
        return _deduplicate_in_blocks(rows, key, block_id)
    return rows.dropDuplicates(key)
