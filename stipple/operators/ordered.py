"""Running totals, ranks and top-N rows for groups of any size.

A standard window processes a whole group in one task. ``with_cumulative_measures`` splits each
group into blocks of consecutive rows, evaluates the window on each block in parallel, and merges
in the aggregate of the preceding blocks. Only one summary row per block is shuffled by group.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stipple.cluster import task_count
from stipple.functions.numbers import or_zero

_COUNTER_BLOCK_BITS = 10
_MAX_RANGE_BLOCKS = 1 << 14
_SAMPLES_PER_BLOCK = 16


class CumulativeMeasure(NamedTuple):
    """An input column, its aggregate function, and a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> CumulativeMeasure:
    """Define a cumulative sum that is 0 before the first value."""
    return CumulativeMeasure(
        value, F.sum, lambda left, right: or_zero(left) + or_zero(right)
    )


def running_count(condition: Column | None = None) -> CumulativeMeasure:
    """Define a cumulative row count, optionally limited to rows matching ``condition``."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def running_min(value: Column) -> CumulativeMeasure:
    """Define a cumulative minimum that ignores nulls."""
    return CumulativeMeasure(value, F.min, F.least)


def running_max(value: Column) -> CumulativeMeasure:
    """Define a cumulative maximum that ignores nulls."""
    return CumulativeMeasure(value, F.max, F.greatest)


def counter_blocks(counter_col: str, within: str | None = None) -> Column:
    """Assign a block ID per 1,024 counter values; ``within`` is an outer counter that resets it."""
    block_id = F.shiftright(counter_col, _COUNTER_BLOCK_BITS)
    return (
        F.shiftleft(F.col(within).cast("long"), 32) + block_id if within else block_id
    )


def range_blocks(source_df: DataFrame, *order_cols: Column | str) -> Column:
    """Assign block IDs that split integer and string sort keys into ranges of similar row count.

    To handle skew, boundaries come from a bounded sample of ``source_df``, which can be any table
    that is cheap to scan and has similar keys. They affect only load balancing, never results.
    """
    columns = [
        F.col(column) if isinstance(column, str) else column for column in order_cols
    ]
    sort_key = F.struct(*(column.alias(f"k{i}") for i, column in enumerate(columns)))
    sample_size = _SAMPLES_PER_BLOCK * min(4 * task_count(source_df), _MAX_RANGE_BLOCKS)
    keys = source_df.select(sort_key.alias("key"))
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0)
    sorted_sample = sample.orderBy("key").limit(2 * sample_size).collect()
    boundaries = [
        row.key.asDict()
        for row in sorted_sample[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)), ArrayType(keys.schema["key"].dataType)
    )

    def search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.get(boundary_array, next_index - 1) <= sort_key, next_index
        ).otherwise(index)

    # Binary search for the number of boundaries at or below the row's sort key.
    strides = [
        1 << bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))
    ]
    return F.aggregate(F.lit(strides), F.lit(0), search_step)


def with_cumulative_measures(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_id: Column,
    measures: dict[str, CumulativeMeasure],
    *,
    include_current: bool = True,
    backwards: bool = False,
    with_totals: bool = False,
    partitioned: bool = False,
) -> DataFrame:
    """Add a cumulative column per measure, grouped by ``group_cols`` and sorted by ``order_cols``.

    ``block_id`` must be an integer that is non-decreasing in ``order_cols``. Group keys must be
    non-null. ``with_totals`` also adds each measure over its whole group as ``<name>_total``.
    Set ``partitioned`` if rows are already partitioned by group and block and sorted by
    ``order_cols``: block totals then use a window, avoiding the memory cost of a hash aggregate.
    """
    direction = F.desc if backwards else F.asc
    block_key = [*group_cols, "_block"]
    block_window = Window.partitionBy(*block_key).orderBy(*map(direction, order_cols))
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_window = Window.partitionBy(*group_cols).orderBy(direction("_block"))
    prior_blocks_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    block_aggs = {}
    offset_cols = []
    local_cols = {}
    combined_cols = {}
    for name, (value, aggregate, combine) in measures.items():
        block_aggs[name] = aggregate(value)
        offset_cols.append(
            aggregate(F.col(name)).over(prior_blocks_window).alias(f"_before_{name}")
        )
        if with_totals:
            offset_cols.append(
                aggregate(F.col(name)).over(full_group_window).alias(f"{name}_total")
            )
        local_cols[name] = aggregate(value).over(cumulative_window)
        combined_cols[name] = combine(F.col(f"_before_{name}"), F.col(name))

    rows = rows.withColumn("_block", or_zero(block_id))
    if partitioned:
        totals = [
            total.over(full_block_window).alias(name)
            for name, total in block_aggs.items()
        ]
        row_number = F.row_number().over(block_window).alias("_place")
        summaries = rows.select(*block_key, *totals, row_number).filter(
            F.col("_place") == 1
        )
    else:
        totals = [total.alias(name) for name, total in block_aggs.items()]
        summaries = rows.groupBy(*block_key).agg(*totals)
    block_offsets = summaries.select(*block_key, *offset_cols)
    # With an inner join on a non-null block ID, Spark infers the same filters on both sides and
    # can reuse the upstream scan and shuffle.
    return (
        rows.withColumns(local_cols)
        .join(block_offsets, block_key)
        .withColumns(combined_cols)
        .drop("_block", *(f"_before_{name}" for name in measures))
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies this limit before the shuffle, so each task emits at most ``n`` rows per
    group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)
