"""Tests for random sampling distributions and the error bounds of approximate quantiles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stipple.operators import accuracy, batching, monitoring
from stipple.plans import logged_outputs, sampling, service
from stipple.sources.tables import read_table
from tests import by_hand

N, KEY = 20_000, ["id"]


def abs_correlation(x, y) -> float:
    return abs(np.corrcoef(np.asarray(x, float), np.asarray(y, float))[0, 1])


def test_split_ratio_holds_across_subsets(spark):
    pdf = batching.split_rows(spark.range(N), KEY).toPandas()
    for subset in (pdf, pdf[pdf.id < N / 2], pdf[pdf.id % 7 == 0]):
        assert (
            abs((subset.split == "valid").sum() - len(subset) / 10)
            <= 1.5 * len(subset) ** 0.5 + 1
        )


def test_augmentation_is_uniform_and_independent(spark):
    pdf = batching.draw_augmentation(
        batching.explode_epochs(spark.range(N), 2), KEY
    ).toPandas()
    ranges = {"angle": (-10, 10), "brightness": (0.7, 1.3), "contrast": (0.7, 1.3)}
    for name, (low, high) in ranges.items():
        normalized = (np.sort(pdf[name]) - low) / (high - low)
        assert abs(normalized - np.linspace(0, 1, len(pdf))).max() < 3 / len(pdf) ** 0.5
    assert abs(pdf.brightness_first.mean() - 0.5) < 3 / len(pdf) ** 0.5
    pivoted_pdf = pdf.pivot(index="id", columns="epoch").astype(float)
    assert (abs(pivoted_pdf.corr().to_numpy() - np.eye(8)) < 6 / N**0.5).all()


def test_shuffles_are_uncorrelated_permutations_independent_of_partitioning(spark):
    def get_shuffled_positions(df):
        shuffled_df = batching.shuffle_rows(
            batching.explode_epochs(df, 2), KEY, ["epoch"]
        )
        return shuffled_df.toPandas().pivot(index="id", columns="epoch", values="place")

    positions = get_shuffled_positions(spark.range(N))
    assert positions.equals(
        get_shuffled_positions(spark.range(N).orderBy(F.desc("id")).repartition(7))
    )
    assert sorted(positions[1]) == sorted(positions[2]) == list(range(N))
    assert (
        max(
            abs_correlation(positions[1], positions[2]),
            abs_correlation(positions[1], range(N)),
        )
        < 5 / N**0.5
    )


def assert_sampled_uniformly(sampled_pdf, key: str, ids: list[int]) -> None:
    n = len(ids)
    batch_size, n_steps = min(64, n), -(-n // 64)
    expected_slots = [
        (e + 1, step + 1, slot) for e, step, slot in np.ndindex(5, n_steps, batch_size)
    ]
    assert (
        sorted(zip(sampled_pdf.epoch, sampled_pdf.step, sampled_pdf.slot))
        == expected_slots
    )
    assert set(sampled_pdf[key]) <= set(ids)
    assert not sampled_pdf.duplicated(["epoch", "step", key]).any()
    for n_distinct in sampled_pdf.groupby("epoch")[key].nunique():
        assert abs(n_distinct / n - (1 - (1 - batch_size / n) ** n_steps)) <= 2 / n**0.5


def test_draw_batches(spark, data_dir):
    ids = [row["annotation_id"] for row in by_hand.valid_annotations(data_dir)]
    assert_sampled_uniformly(
        sampling.draw_batches(spark, data_dir).toPandas(), "annotation_id", ids
    )


@pytest.mark.parametrize("n", [1, 63, 65, N])
def test_sample_batches_handles_any_dataset_size(spark, n):
    sampled_df = batching.sample_batches(spark.range(n), KEY)
    assert_sampled_uniformly(sampled_df.toPandas(), "id", list(range(n)))
    assert sampled_df.exceptAll(
        batching.sample_batches(spark.range(n).repartition(3), KEY)
    ).isEmpty()


def assert_quantiles(
    result_df, source_df, group_cols: list[str], value_col: str
) -> None:
    groups = {
        key: group[value_col].to_numpy()
        for key, group in source_df.toPandas().groupby(group_cols)
    }
    rows = result_df.collect()
    assert sorted(tuple(row[:2]) for row in rows) == sorted(groups)
    for *key, count, p50, p90, p99, max_value in rows:
        values = groups[tuple(key)]
        assert (count, max_value) == (len(values), values.max())
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.002
                <= quantile
                <= (values <= estimate).mean() + 0.002
            )


def test_latency_quantiles(spark, data_dir):
    log_df = read_table(spark, data_dir, "request_log")
    requests_df = monitoring.request_outcomes(log_df, ["instance_name"])
    group_cols = ["instance_name", "status"]
    assert_quantiles(
        service.latency_quantiles(spark, data_dir),
        requests_df,
        group_cols,
        "elapsed_seconds",
    )


def test_error_quantiles(spark, data_dir):
    tables = (
        read_table(spark, data_dir, name)
        for name in ("model_outputs", "face_annotations")
    )
    pairs_df = accuracy.pair_points(accuracy.get_scored_outputs(*tables))
    result_df = logged_outputs.error_quantiles(spark, data_dir)
    assert_quantiles(result_df, pairs_df, ["model_name", "model_version"], "distance")
