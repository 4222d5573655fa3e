"""Tests for shuffle volume, null key handling and duplicate handling in the step log jobs."""

import math

import pytest
from pyspark.sql import functions as F

from stipple.operators import losses, skew
from stipple.operators.losses import CURVE_KEY
from stipple.plans import tracking
from tests.support import (
    assert_rows_match,
    count_scanned_rows,
    count_shuffled_rows,
    write_tables,
    read_output_rows,
)


def test_running_loss_shuffles_each_step_once(spark, sample_dir, no_broadcasts):
    result_df = tracking.running_loss(spark, sample_dir)
    result_df.collect()
    assert (
        count_shuffled_rows(result_df, "step")
        == count_scanned_rows(result_df, "step")
        > 0
    )


def test_heavily_duplicated_step_is_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(4 * skew.MAX_BLOCK_ROWS, numPartitions=4)
    step_log_df = duplicates_df.select(
        *(
            F.when(F.col("id") >= 0, 1).alias(name)
            for name in (*CURVE_KEY, "step", "loss")
        )
    )
    result_df = losses.running_loss(step_log_df)
    assert [row.n_steps for row in result_df.collect()] == [1]
    assert count_shuffled_rows(result_df, "step") <= 4 + 1


@pytest.mark.parametrize("block_rows", [skew.MAX_BLOCK_ROWS, 1])
def test_running_loss_handles_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, block_rows
):
    monkeypatch.setattr(skew, "MAX_BLOCK_ROWS", block_rows)
    columns = ("step", "loss", "n_steps", "running_loss")
    loss_curve = [
        (-1, 2.0, 1, 2.0),
        (None, 4.0, 2, 3.0),
        (1, None, 3, 2.0),
        (1023, 10.0, 4, 4.0),
        (1024, 9.0, 5, 5.0),
        (5000, math.inf, 6, math.inf),
        (2**31 - 1, math.nan, 7, math.nan),
    ]
    steps = [("", 1, "train", step, loss) for step, loss, *_ in loss_curve]
    null_key_rows = [
        (None, 1, "train", 1, 1.0),
        ("", None, "train", 1, 1.0),
        ("", 1, None, 1, 1.0),
    ]
    data_dir = write_tables(tmp_path, {"step_log": 3 * (steps + null_key_rows)})
    expected = [dict(zip(columns, row)) for row in loss_curve]
    assert_rows_match(tracking.running_loss(spark, data_dir), expected, ["step"])


def test_write_checkpoints_does_not_shuffle_weights(spark, sample_dir, no_broadcasts):
    result_df = tracking.write_checkpoints(spark, sample_dir)
    assert result_df.collect()
    assert count_shuffled_rows(result_df, "weights") == 0


def test_write_checkpoints_handles_nulls_and_duplicates(spark, tmp_path, no_broadcasts):
    expected = [(1, None), (2, []), (3, [1.0, None, -2.0]), (3, [1.0, None, -2.0])]
    epochs = [("run", 1), ("run", 2), ("run", 3), ("run", 4), ("run", None), (None, 1)]
    weights = [("run", epoch, None, values) for epoch, values in expected]
    tables = {
        "step_log": 2
        * [(run_id, epoch, "valid", 1, 9.0 - (epoch or 0)) for run_id, epoch in epochs],
        "epoch_weights": [*weights, ("run", None, None, [5.0]), (None, 1, None, [6.0])],
    }
    result_df = tracking.write_checkpoints(
        spark, write_tables(tmp_path, tables), str(tmp_path)
    )
    assert [tuple(row) for row in result_df.orderBy("epoch").collect()] == [
        ("run", 1, 8.0, None, None, False),
        ("run", 2, 7.0, 0, 0.0, False),
        ("run", 3, 6.0, 3, 3.0, True),
        ("run", 3, 6.0, 3, 3.0, True),
    ]
    saved = sorted(
        read_output_rows(spark, tmp_path / "checkpoints"), key=lambda row: row["epoch"]
    )
    assert [(row["epoch"], row["weights"]) for row in saved] == expected
