"""Tests for output tables, idempotent job reruns and the CLI."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stipple import __main__ as command_line
from stipple import cluster
from stipple.plans import sampling, tracking
from stipple.sources import files, outputs
from stipple.sources.outputs import KeyedTable, OutputTable
from stipple.streaming.runner import MicroBatch, TriggerConfig
from tests import odd_tables
from tests.odd_tables import timestamp_at
from tests.support import (
    assert_rows_match,
    append_rows,
    collect_rows,
    count_scanned_rows,
    count_shuffled_rows,
    write_tables,
    read_output_rows,
)


def read_sorted_ids(table: OutputTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    for write in (table.replace, lambda df: table.append(df, "first")):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)
        assert read_sorted_ids(table) == [0, 1, 2]
    assert [table.append(spark.range(7, 8), "first") for _ in range(2)] == [True, False]
    assert read_sorted_ids(table) == [0, 1, 2, 7]


def test_writes_preserve_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = OutputTable(spark, str(tmp_path))
    first_snapshot = table.replace(spark.range(2))
    table.replace(spark.range(5, 6))
    assert (first_snapshot.count(), read_sorted_ids(table)) == (2, [5])
    with pytest.raises(FileExistsError):
        files.write_bytes(spark, str(tmp_path / "notes.txt"), b"")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upserts_remain_correct_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, batch int")
    expected = {}
    assert table.read().count() == 0
    for batch_id in range(20):
        updated_ids = range(batch_id * 7 % 11, 15, 3)
        updates_df = spark.range(updated_ids.start, 15, 3, 1).withColumn(
            "batch", F.lit(batch_id)
        )
        assert table.upsert(updates_df, f"batch{batch_id}")
        assert not table.upsert(
            updates_df.withColumn("batch", F.lit(-1)), f"batch{batch_id}"
        )
        expected.update(dict.fromkeys(updated_ids, batch_id))
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(table.read().inputFiles()) < 16


def test_small_upserts_are_compacted_without_rewriting_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_MERGE_AFTER_PARTS", 3)
    table_args = spark, str(tmp_path), ["id"], "id bigint, value bigint"
    table = KeyedTable(*table_args, buckets=2)
    table.upsert(spark.range(20_000).withColumn("value", F.xxhash64("id")), "first")
    for batch_id in range(7):
        table.upsert(
            spark.range(batch_id, 7).withColumn("value", F.col("id") * batch_id),
            f"b{batch_id}",
        )
    reopened_df = KeyedTable(*table_args).read()
    assert sorted(reopened_df.filter("id < 7").collect()) == [
        (n, n * n) for n in range(7)
    ]
    part_dirs = {file.split("/")[-3] for file in reopened_df.inputFiles()}
    assert (
        reopened_df.count() == 20_000
        and "000000001-whole-first" in part_dirs
        and len(part_dirs) <= 3
    )


def test_small_batch_lookup_limits_scanned_and_shuffled_rows(spark, tmp_path):
    table_args = spark, str(tmp_path), ["id"], "id bigint, value bigint"
    KeyedTable(*table_args, 50).upsert(
        spark.range(10_000).withColumn("value", -F.col("id")), "all"
    )
    table_with_other_bucket_count = KeyedTable(*table_args, buckets=7)
    matched_df = MicroBatch(spark.range(5, 7), 2, "next").matching(
        table_with_other_bucket_count, ["id"]
    )
    assert sorted(matched_df.collect()) == [(5, -5), (6, -6)]
    assert (
        2 <= count_scanned_rows(matched_df, "value") < 600
        and count_shuffled_rows(matched_df, "value") <= 2
    )


def test_job_reruns_are_idempotent(spark, odd_dir, tmp_path):
    table_by_job = {
        tracking.log_run_metrics: "run_metrics",
        tracking.write_checkpoints: "checkpoints",
        tracking.register_models: "model_versions",
        sampling.split_annotations: "annotations",
    }
    for job, table in table_by_job.items():
        counts = [job(spark, odd_dir, str(tmp_path)).count() for _ in range(2)]
        assert counts == [len(read_output_rows(spark, tmp_path / table))] * 2


def test_late_arriving_run_does_not_reuse_model_version(spark, tmp_path):
    data_dir = write_tables(tmp_path, odd_tables.build_tables(spark))
    out_dir = str(tmp_path / "out")
    initial_rows = collect_rows(tracking.register_models(spark, data_dir, out_dir))
    late_run = (
        "late",
        "e",
        None,
        "keypoint_net",
        5,
        "FINISHED",
        timestamp_at(0),
        timestamp_at(1),
    )
    append_rows(data_dir, "training_runs", [late_run])
    append_rows(data_dir, "epoch_weights", [("late", 1, timestamp_at(1), [1.0])])
    new_version = {"model_name": "keypoint_net", "model_version": 8, "run_id": "late"}
    updated_df = tracking.register_models(spark, data_dir, out_dir)
    assert_rows_match(
        updated_df, [*initial_rows, new_version], ["model_name", "model_version"]
    )

    append_rows(
        data_dir,
        "model_versions",
        [("keypoint_net", 8, "another run", timestamp_at(2), None)],
    )
    with pytest.raises(ValueError, match="version 8 of keypoint_net is taken twice"):
        tracking.register_models(spark, data_dir, out_dir)


def test_jobs_write_to_shared_dir_by_default(spark, odd_dir):
    first_file, *_ = tracking.log_run_metrics(spark, odd_dir).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in first_file


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    result_path = str(tmp_path / "result")
    command_line.main(
        ["run_leaderboard", odd_dir, "--places", "1", "--result", result_path]
    )
    assert sorted(row.run_id for row in spark.read.parquet(result_path).collect()) == [
        "Ties",
        "digits",
    ]
    assert "split_annotations" in command_line.build_parser().format_help()


def test_cli_sets_streaming_trigger_config(spark, monkeypatch):
    def job(spark, data_dir: str, pace: TriggerConfig = TriggerConfig()):
        """Assert that the CLI passes the expected trigger config."""
        assert pace == TriggerConfig("1 hour", state_partitions=3)
        return spark.range(0)

    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["job", "x", "--interval", "1 hour", "--state-partitions", "3"], {"job": job}
    )
