"""Sharding balanced by byte size, using histogram sort (Kale and Krishnan, 1993).

Each document is assigned a sort key. Each pass over the keys counts the exact bytes below candidate
boundaries (probes), refining only the ranges where a splitter is still out of tolerance. The
documents themselves are shuffled once, at the end. Implemented entirely in Spark SQL.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipple.cluster import task_count, widest_stage
from stipple.llm.frames import column, restore_columns, stash_columns, stored

# A key's high bits come from the text hash and its low bits from the id hash, so duplicate texts
# sort together but can still be separated by a splitter.
_KEY_BITS = 62
_ID_BITS = 20
_PROBES_PER_BRACKET = 16
# Limits the size of the histograms collected on the driver and the boundary list sent to executors.
_MAX_PARTS = 1 << 14


class _Bin(NamedTuple):
    """Key range, byte size and row count of the data between two adjacent probes."""

    lowest: int
    highest: int
    size: int
    rows: int

    @property
    def is_one_text(self) -> bool:
        return self.lowest >> _ID_BITS == self.highest >> _ID_BITS


class _SplitTarget(NamedTuple):
    """A splitter's target byte offset, its tolerance, and the tolerance for keeping duplicates together."""

    size: float
    slack: float
    group_slack: float


def _array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def _count_at_or_below(boundaries: Sequence[int], key: Column) -> Column:
    """Count the sorted ``boundaries`` that are at or below ``key`` using binary search."""
    boundary_array = _array_literal(boundaries)

    def advance(count: Column, stride: Column) -> Column:
        next_count = count + stride
        return F.when(
            F.get(boundary_array, next_count - 1) <= key, next_count
        ).otherwise(count)

    strides = [
        1 << bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))
    ]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _histogram(keys: DataFrame, probes: set[int]) -> list[_Bin]:
    """Return the non-empty bins in key order."""
    bin_index = _count_at_or_below(sorted(probes), F.col("key")).alias("place")
    bin_stats = keys.groupBy(bin_index).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(_Bin(*row[1:]) for row in bin_stats.collect())


def _probes_within(min_key: int, max_key: int, count: int) -> set[int]:
    """Return evenly spaced probes, splitting duplicates only if the range has a single text hash."""
    shift = 0 if min_key >> _ID_BITS == max_key >> _ID_BITS else _ID_BITS
    low, high = min_key >> shift, max_key >> shift
    return {
        (low + (high - low) * step // count) << shift for step in range(1, count + 1)
    }


def _refine_histogram(
    keys: DataFrame, bins: list[_Bin], targets: list[_SplitTarget]
) -> tuple[list[_Bin], list[int]]:
    """Refine the histogram until every target is within tolerance or falls within a single key.

    Return the final bins and the number of bins below each splitter.
    """
    while True:
        offsets = [0, *accumulate(bin_.size for bin_ in bins)]
        split_indices, edges, probes = [], set(), set()
        for target in targets:
            index = min(bisect_right(offsets, target.size), len(bins)) - 1
            bracket = bins[index]
            error, split_index = min(
                (abs(offsets[i] - target.size), i) for i in (index, index + 1)
            )
            split_indices.append(split_index)
            edges |= {bracket.lowest, bracket.highest + 1}
            max_error = target.group_slack if bracket.is_one_text else target.slack
            if error > max_error and bracket.lowest < bracket.highest:
                probes |= _probes_within(
                    bracket.lowest, bracket.highest, _PROBES_PER_BRACKET
                )
        if not probes:
            return bins, split_indices
        bins = _histogram(keys, edges | probes)


def _find_splitters(
    keys: DataFrame,
    num_ranges: int,
    initial_probes: int,
    tolerance: float,
    group_tolerance: float,
) -> list[tuple[int, int]]:
    """Return the start key and row offset of every range except the first."""
    bins = _histogram(keys, _probes_within(0, 1 << _KEY_BITS, initial_probes))
    if not bins:
        return []
    range_bytes = sum(bin_.size for bin_ in bins) / num_ranges
    max_errors = range_bytes * tolerance, range_bytes * max(tolerance, group_tolerance)
    bins, split_indices = _refine_histogram(
        keys,
        bins,
        [_SplitTarget(range_bytes * n, *max_errors) for n in range(1, num_ranges)],
    )
    start_keys = [*(bin_.lowest for bin_ in bins), 1 << _KEY_BITS]
    row_offsets = [0, *accumulate(bin_.rows for bin_ in bins)]
    return [(start_keys[i], row_offsets[i]) for i in split_indices]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.0005,
    group_tolerance: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (consecutive from 0 in each shard).

    Each splitter is within ``tolerance`` times the shard size of its ideal byte offset, unless a
    single document spans that range. Duplicate texts stay in one shard if that moves a splitter by
    no more than ``group_tolerance``; larger groups are split. Rows are numbered in parallel across
    many partitions, and the result does not depend on the partitioning or the cluster.

    Null text is treated as empty, and a null id is treated like any other id. Rows with the same id
    and text get adjacent slots in the same shard. Some shards stay empty if there are too few
    documents, and empty input returns no rows. Existing columns with the same names as the output
    columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(column(text_column), F.lit(""))
    doc_id = column(id_column)
    text_bits = F.shiftrightunsigned(F.xxhash64(text), 64 - _KEY_BITS + _ID_BITS)
    id_bits = F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS)
    keyed = stash_columns(
        docs,
        id=doc_id,
        key=F.shiftleft(text_bits, _ID_BITS) + id_bits,
        size=F.octet_length(text).cast("long") + 1,
    )
    keys = stored(keyed.select("key", "size"))
    shard_starts = _find_splitters(
        keys, num_shards, max(4096, 4 * num_shards), tolerance, group_tolerance
    )
    # Partitions only provide parallelism, so their splitters can be approximate.
    num_parts = min(
        4 * max(task_count(docs), widest_stage(docs.sparkSession)), _MAX_PARTS
    )
    part_starts = sorted(
        {*shard_starts, *_find_splitters(keys, num_parts, 4 * num_parts, 0.5, 0.5)}
    )

    shard_keys = [key for key, _ in shard_starts]
    shard_offsets = [0, *(row_offset for _, row_offset in shard_starts)]
    part_to_shard, first_slots = [], []
    for key, row_offset in [(-1, 0), *part_starts]:
        part_to_shard.append(bisect_right(shard_keys, key))
        first_slots.append(row_offset - shard_offsets[part_to_shard[-1]])

    part = _count_at_or_below([key for key, _ in part_starts], F.col("key"))
    row_index = F.row_number().over(Window.partitionBy("part").orderBy("key", "id")) - 1
    return restore_columns(
        keyed.withColumn("part", part),
        docs,
        size=F.col("size"),
        shard=F.get(_array_literal(part_to_shard), "part").cast("int"),
        slot=F.get(_array_literal(first_slots), "part") + row_index,
    )


def write_shards(
    docs: DataFrame, out_dir: str, num_shards: int, **options: float | str
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded = assign_shards(docs, num_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").mode("errorifexists").parquet(out_dir)
