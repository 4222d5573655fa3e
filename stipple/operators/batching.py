"""Train/validation splitting, shuffling, batching and sampling of augmentation parameters.

``key_cols`` lists the columns that uniquely identify a row. Random values are derived
deterministically from those columns and the seed.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipple.cluster import task_count
from stipple.constants import (
    BATCH_SIZES,
    MAX_ANGLE,
    MAX_JITTER,
    NUM_EPOCHS,
    SEED,
    TRAIN,
    TRAIN_FRACTION,
    VALID,
)
from stipple.functions import draws
from stipple.functions.numbers import floor_div, or_zero
from stipple.operators.ordered import (
    with_cumulative_measures,
    range_blocks,
    running_count,
)

DRAW_COLUMNS = ("angle", "brightness", "contrast", "brightness_first")


def split_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: training with probability ``train_fraction``, otherwise validation."""
    is_train = (
        draws.uniform(draws.digest("split", *key_cols, seed=seed)) < train_fraction
    )
    return df.withColumn("split", F.when(is_train, TRAIN).otherwise(VALID))


def batch_size_for_split(sizes: dict[str, int] = BATCH_SIZES) -> Column:
    """Return the batch size for a row's ``split``."""
    return F.when(F.col("split") == TRAIN, sizes[TRAIN]).otherwise(sizes[VALID])


def steps_per_epoch(n_rows: Column, batch_size: Column) -> Column:
    """Return the number of batches for ``n_rows`` rows, including any final partial batch."""
    return floor_div(n_rows + batch_size - 1, batch_size)


def fill_missing_splits(per_split_df: DataFrame) -> DataFrame:
    """Ensure both splits have exactly one row, and add ``n_total``, the sum of their ``n_rows``."""
    metrics = F.struct(*per_split_df.drop("split").columns)
    pivoted_df = per_split_df.agg(
        or_zero(F.sum("n_rows")).alias("n_total"),
        *(
            F.max(F.when(F.col("split") == name, metrics)).alias(name)
            for name in BATCH_SIZES
        ),
    )
    return (
        pivoted_df.unpivot("n_total", list(BATCH_SIZES), "split", "figures")
        .select("split", "n_total", "figures.*")
        .withColumn("n_rows", or_zero("n_rows"))
    )


def split_counts(df: DataFrame) -> DataFrame:
    """Return the row count, batch count and last batch size of each split."""
    n_rows = F.col("n_rows")
    batch_size = batch_size_for_split()
    last_batch_size = F.when(n_rows > 0, (n_rows - 1) % batch_size + 1).otherwise(0)
    return fill_missing_splits(
        df.groupBy("split").agg(F.count("*").alias("n_rows"))
    ).withColumns(
        {
            "batch_size": batch_size,
            "n_steps": steps_per_epoch(n_rows, batch_size),
            "last_batch_size": last_batch_size.cast("int"),
        }
    )


def explode_epochs(df: DataFrame, epochs: int = NUM_EPOCHS) -> DataFrame:
    """Repeat every row once per ``epoch``, numbered from 1."""
    return df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))


def _epoch_column(df: DataFrame) -> Column:
    return F.col("epoch") if "epoch" in df.columns else F.lit(1)


@cache
def _augmentation_from_hash() -> dict[str, Column]:
    digest = F.col("_digits")
    jitter_range = (1 - MAX_JITTER, 1 + MAX_JITTER)
    return {
        "angle": draws.uniform(digest, 0, -MAX_ANGLE, MAX_ANGLE),
        "brightness": draws.uniform(digest, 1, *jitter_range),
        "contrast": draws.uniform(digest, 2, *jitter_range),
        "brightness_first": draws.uniform(digest, 3) < 0.5,
    }


def draw_augmentation(
    df: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add augmentation parameters (``DRAW_COLUMNS``) for each row's ``epoch`` (1 if absent)."""
    digest = draws.digest("augment", _epoch_column(df), *key_cols, seed=seed)
    return (
        df.withColumn("_digits", digest)
        .withColumns(_augmentation_from_hash())
        .drop("_digits")
    )


def _with_shuffle_key(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    return df.withColumn(
        "_lot", draws.digest("shuffle", _epoch_column(df), *key_cols, seed=seed)
    )


def first_batch(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Return the first ``size`` rows in ``shuffle_rows`` order, without a full sort."""
    return (
        _with_shuffle_key(df, key_cols, seed)
        .orderBy("_lot", *key_cols)
        .limit(size)
        .drop("_lot")
    )


def shuffle_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add ``place``: a contiguous 0-based index within each group, reshuffled every ``epoch``."""
    # Digests are uniformly distributed, so their prefixes split any group into balanced blocks.
    prefix_length = min(1 + math.ceil(math.log(task_count(df), 16)), 5)
    return with_cumulative_measures(
        _with_shuffle_key(df, key_cols, seed),
        group_cols,
        ["_lot", *key_cols],
        draws.digest_prefix_value(F.col("_lot"), prefix_length),
        {"place": running_count()},
        include_current=False,
    ).drop("_lot")


def _assign_step_and_slot(indexed_df: DataFrame, batch_size: Column | int) -> DataFrame:
    step = floor_div(F.col("place"), batch_size) + 1
    slot = F.col("place") % batch_size
    return indexed_df.withColumns(
        {"step": step.cast("int"), "slot": slot.cast("int")}
    ).drop("place")


def assign_batches(
    df: DataFrame,
    key_cols: Sequence[str],
    batch_size: Column | int,
    group_cols: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Shuffle and batch each group, adding ``step`` (1-based) and ``slot`` (0-based)."""
    return _assign_step_and_slot(
        shuffle_rows(df, key_cols, group_cols, seed), batch_size
    )


def assign_ordered_batches(
    df: DataFrame, key_cols: Sequence[str], batch_size: int
) -> DataFrame:
    """Batch rows in key order, adding ``step`` (1-based) and ``slot`` (0-based)."""
    blocks = range_blocks(df, *key_cols)
    measures = {"place": running_count()}
    indexed_df = with_cumulative_measures(
        df, (), key_cols, blocks, measures, include_current=False
    )
    return _assign_step_and_slot(indexed_df, batch_size)


def sample_batches(
    df: DataFrame,
    key_cols: Sequence[str],
    batch_size: int = BATCH_SIZES[TRAIN],
    epochs: int = NUM_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Sample a full batch without replacement for each step, independently of other steps.

    Each step selects row indexes with Floyd's algorithm (Bentley and Floyd, 1987) and a join
    fetches those rows, so the cost scales with the rows sampled rather than with rows times steps.
    """
    n_rows = df.count()
    size = min(batch_size, n_rows)
    n_steps = math.ceil(n_rows / batch_size)

    def sample_next(acc: Column, max_index: Column) -> Column:
        candidate = draws.uniform_int(
            draws.digest("batch", "epoch", "step", max_index, seed=seed), max_index + 1
        )
        # If the candidate was already sampled, the union drops it and the slice keeps max_index.
        return F.slice(
            F.array_union(acc, F.array(candidate, max_index)), 1, F.array_size(acc) + 1
        )

    max_indexes = F.sequence(
        F.lit(n_rows - size).cast("long"), F.lit(n_rows - 1).cast("long")
    )
    sampled_indexes = F.aggregate(
        max_indexes, F.array().cast("array<bigint>"), sample_next
    )
    steps_df = df.sparkSession.range(1, n_steps + 1, numPartitions=task_count(df))
    sampled_df = explode_epochs(
        steps_df.select(F.col("id").cast("int").alias("step")), epochs
    ).select("epoch", "step", F.posexplode(sampled_indexes).alias("slot", "place"))
    return sampled_df.join(
        shuffle_rows(df, key_cols, seed=seed).hint("merge"), "place"
    ).drop("place")


def regroup_by_step(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Regroup a task's Arrow batches, sorted by ``step``, into one table per step."""

    def iter_step_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            step_ranges = np.unique(
                batch["step"].to_numpy(), return_index=True, return_counts=True
            )
            for step, start, length in zip(*step_ranges):
                yield int(step), batch.slice(start, length)

    for step, slices in groupby(iter_step_slices(), itemgetter(0)):
        yield step, pa.Table.from_batches([batch_slice for _, batch_slice in slices])
