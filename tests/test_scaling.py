"""Tests for the utilities that mitigate data skew and avoid single-task bottlenecks."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stipple import cluster
from stipple.operators import ordered, skew, vectors
from stipple.plans import (
    inputs,
    logged_outputs,
    pictures,
    points,
    sampling,
    scoring,
    service,
    tracking,
)
from stipple.sources.tables import read_table

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 5000)
    return spark.range(N_ROWS).select(
        "id", key.alias("key"), (F.xxhash64("id") % 1000).alias("value")
    )


def has_same_rows(left_df, right_df) -> bool:
    right_df = right_df.select(left_df.columns)
    return left_df.exceptAll(right_df).union(right_df.exceptAll(left_df)).isEmpty()


def max_partition_fraction(df, partition_col) -> float:
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0] / df.count()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(4000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined_df = skew.salted_join(skewed, lookup_df, "key", ["id"], how, tasks=16)
    assert has_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.2


def test_coalesced_salted_join_avoids_shuffled_hash_join(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "widest_stage", lambda _: 200)
    joined_df = skew.salted_join(
        skewed, spark.range(4000).toDF("key"), "key", ["id"], tasks=2
    )
    assert "Coalesce" in get_executed_plan(
        joined_df
    ) and "ShuffledHashJoin" not in get_executed_plan(joined_df)


def test_salted_join_includes_keys_beyond_hot_key_limit(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    lookup_df = spark.range(10).toDF("key")
    assert has_same_rows(
        skew.salted_join(skewed, lookup_df, "key", ["id"]),
        skewed.join(lookup_df, "key"),
    )


def test_lookup_is_broadcast_only_when_known_to_fit(spark, skewed):
    for size, strategy in ((100, "BroadcastHashJoin"), (10**9, "SortMergeJoin")):
        joined_df = skew.join_lookup(
            skewed, spark.range(size).toDF("key"), "key", ["id"]
        )
        assert re.search(r"\w+Join", get_executed_plan(joined_df))[0] == strategy
    unknown_size_df = spark.createDataFrame([(1,)], "key long")
    assert not cluster.fits_broadcast(unknown_size_df)


def test_prefilter_avoids_shuffle_and_is_skipped_above_key_limit(spark, skewed):
    keys_df = spark.range(1, 4).toDF("key")
    filtered_df = skew.prefilter_by_keys(skewed, keys_df, ["key"], 3)
    assert has_same_rows(filtered_df, skewed.filter("key BETWEEN 1 AND 3"))
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert (
        skew.prefilter_by_keys(skewed, keys_df, ["key"], skew.MAX_BROADCAST_KEYS + 1)
        is skewed
    )


@pytest.mark.parametrize("partitioned", [False, True])
@pytest.mark.parametrize("include_current, backwards", [(True, False), (False, True)])
def test_blockwise_cumulative_measures_match_single_window(
    skewed, include_current, backwards, partitioned
):
    df = skewed.fillna(-1)
    value = F.when(F.col("value") % 5 != 0, F.col("value"))
    measures = {
        "total": ordered.running_sum(value),
        "lowest": ordered.running_min(value),
    }
    options = {
        "include_current": include_current,
        "backwards": backwards,
        "with_totals": True,
    }
    options["partitioned"] = partitioned
    blocks = ordered.range_blocks(df, "key", "id")
    actual_df = ordered.with_cumulative_measures(
        df, ["key"], ["id"], blocks, measures, **options
    )

    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy(
        F.desc("id") if backwards else "id"
    ).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    expected_cols = {
        "total": F.coalesce(F.sum(value).over(running_window), F.lit(0)),
        "lowest": F.min(value).over(running_window),
        "total_total": F.sum(value).over(key_window),
        "lowest_total": F.min(value).over(key_window),
    }
    assert has_same_rows(actual_df, df.withColumns(expected_cols))


def test_range_blocks_are_balanced_despite_hot_keys_and_gaps(skewed):
    df = skewed.fillna(-1).withColumn("id", F.col("id") * F.col("id") * F.col("id"))
    blocks = ordered.range_blocks(df, F.col("key").cast("string"), "id")
    assert max_partition_fraction(df, blocks) < 0.15


def test_large_vectors_are_summed_with_tree_aggregation(spark):
    cluster.ship_package(spark)
    length, n_tasks = 150_000, 70

    def generate_chunks(batches):
        (task_id,) = (value for batch in batches for value in batch["id"].to_pylist())
        yield from vectors.to_chunks(np.arange(float(length)) * task_id)

    chunks_df = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        generate_chunks, vectors.CHUNK_SCHEMA
    )
    total = vectors.sum_vectors(chunks_df, n_tasks, np.zeros(length))
    assert np.array_equal(total, np.arange(length) * sum(range(n_tasks)))
    with pytest.raises(ValueError, match="too large"):
        vectors.broadcast_model(spark, None, vectors.MAX_BROADCAST_BYTES + 1)


def test_image_partition_count_rounds_up_to_multiple_of_cores(
    spark, odd_dir, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("stipple.operators.samples.task_count", lambda *_: cores + 1)
    assert (
        inputs.read_annotations_with_images(spark, odd_dir).rdd.getNumPartitions()
        == 2 * cores
    )


def test_task_count_scales_with_input_size(spark):
    small_df = spark.range(100)
    terabyte_df = spark.range(2**37)
    assert cluster.task_count(small_df) == spark.sparkContext.defaultParallelism
    assert cluster.task_count(terabyte_df) == 2**40 // cluster.BYTES_PER_TASK
    assert cluster.repartition_small_input(terabyte_df, "id") is terabyte_df


@pytest.mark.parametrize(
    "job, python_stages",
    [
        (points.keypoint_split_summary, 0),
        (logged_outputs.point_errors, 0),
        (tracking.running_loss, 0),
        (service.failure_streaks, 0),
        (service.request_report_lines, 0),
        (pictures.resize_crops, 1),
        (scoring.evaluate_under_rotation, 1),
        (scoring.compare_model_versions, 1),
    ],
)
def test_image_jobs_have_one_python_stage_and_others_have_none(
    spark, sample_dir, job, python_stages
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert len(re.findall("MapInArrow|EvalPython", plan)) == python_stages
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", [tracking.running_loss, tracking.anomalous_steps, service.failure_streaks]
)
def test_blockwise_window_jobs_scan_input_once(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    result_df.collect()
    assert get_executed_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1


def test_running_loss_avoids_hash_aggregate(spark, sample_dir):
    assert "HashAggregate" not in get_executed_plan(
        tracking.running_loss(spark, sample_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(logged_outputs.worst_predictions(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_assign_batches_does_not_rescan_annotations(spark, sample_dir):
    files = sampling.assign_batches(spark, sample_dir).inputFiles()
    assert files and all("valid_ids" in file for file in files)


def test_images_are_scanned_once_and_never_sorted(spark, sample_dir):
    plan = get_executed_plan(inputs.read_annotations_with_images(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*pixels", plan)) == 1
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert (
        cluster.estimate_input_bytes(read_table(spark, sample_dir, "face_images")) > 0
    )
