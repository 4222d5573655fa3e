"""Tests that epochs with equal losses tie exactly, regardless of row order and partitioning."""

import math
import random
from fractions import Fraction

import pytest

from stipple.operators import losses
from stipple.plans import tracking
from stipple.sources.literals import create_dataframe
from stipple.sources.tables import SCHEMAS
from stipple.streaming import runs
from stipple.streaming.runner import TriggerConfig
from tests.odd_tables import timestamp_at
from tests.support import append_rows, write_tables

RUN_IDS = [f"run{i}" for i in range(200)]
EPOCHS = (1, 2, 3)
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def true_mean(values: list[float]) -> float:
    return float(sum(map(Fraction, values)) / len(values))


def generate_losses(run_id: str) -> list[float]:
    rng = random.Random(run_id)
    return [round(rng.random() ** 8, 4) for _ in range(12)]


@pytest.fixture(scope="module", params=[2, 7])
def tied_dir(request, spark, tmp_path_factory):
    """Write a dataset where each epoch of a run has the same 12 losses, shuffled across files."""
    rng = random.Random(request.param)
    steps = [
        (run_id, epoch, phase, step, loss, timestamp_at(0))
        for run_id in RUN_IDS
        for epoch in EPOCHS
        for phase in ("train", "valid")
        for step, loss in enumerate(rng.sample(generate_losses(run_id), 12), start=1)
    ]
    rng.shuffle(steps)
    tables = {
        "training_runs": [
            (
                run_id,
                run_id,
                run_id,
                run_id,
                3,
                "FINISHED",
                timestamp_at(0),
                timestamp_at(1),
            )
            for run_id in RUN_IDS
        ],
        "epoch_weights": [
            (run_id, epoch, timestamp_at(0), [epoch])
            for run_id in RUN_IDS
            for epoch in EPOCHS
        ],
        "model_versions": [
            (run_id, 1, run_id, timestamp_at(0), None) for run_id in RUN_IDS
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("tied"), tables)
    for start in range(request.param):
        append_rows(data_dir, "step_log", steps[start :: request.param])
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, request.param)
    yield data_dir
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def collect_run_epochs(df, run: str = "run_id", epoch: str = "epoch") -> list[tuple]:
    return sorted(map(tuple, df.select(run, epoch).collect()))


def test_ties_resolve_to_earliest_epoch(spark, tied_dir):
    expected = sorted((run_id, 1) for run_id in RUN_IDS)
    best_epochs = tracking.best_epoch(spark, tied_dir).collect()
    assert {row.run_id: (row.best_epoch, row.best_loss) for row in best_epochs} == {
        run_id: (1, true_mean(generate_losses(run_id))) for run_id in RUN_IDS
    }
    results = {
        "improving": tracking.improving_epochs(spark, tied_dir).filter("improved"),
        "reported": tracking.report_lines(spark, tied_dir).filter(
            "saved_line IS NOT NULL"
        ),
        "saved": tracking.write_checkpoints(spark, tied_dir),
        "streamed": runs.stream_best_checkpoints(
            spark, tied_dir, pace=TriggerConfig(max_files=4)
        ),
    }
    for name, df in results.items():
        assert collect_run_epochs(df) == expected, name
    assert (
        collect_run_epochs(
            tracking.run_leaderboard(spark, tied_dir), epoch="best_epoch"
        )
        == expected
    )
    resolved_df = tracking.resolve_models(spark, tied_dir)
    assert collect_run_epochs(resolved_df, "model_name", "best_epoch") == expected
    assert tracking.run_summary(spark, tied_dir).filter("last_is_best").count() == len(
        RUN_IDS
    )


def test_means_are_correctly_rounded_at_every_magnitude(spark):
    rng = random.Random(0)
    cases = [
        [0.1] * 3,
        [5e-324, 0.0],
        [1.7e308] * 4,
        [1e300, 1.0, -1e300],
        [math.nextafter(1, 0)],
    ]
    cases += [
        [math.nextafter(2.0**power, 0), 2.0**power] for power in range(-1073, 1023, 7)
    ]
    cases += [[rng.uniform(-1, 1) * 10.0 ** rng.randint(-9, 9) for _ in range(9)]] * 2
    steps = [
        ("run", epoch, "valid", step, loss, timestamp_at(0))
        for epoch, values in enumerate(cases)
        for step, loss in enumerate(values)
    ]
    epochs_df = losses.validation_losses(
        create_dataframe(spark, steps, SCHEMAS["step_log"])
    )
    assert [row.valid_loss for row in sorted(epochs_df.collect())] == list(
        map(true_mean, cases)
    )
