"""Experiment tracking jobs: loss reports, checkpoints, run metrics and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import get_output_dir
from stipple.functions.weights import is_loadable, weight_stats
from stipple.operators import losses, registry
from stipple.operators.losses import METRIC_KEY
from stipple.operators.registry import EPOCH_KEY, VERSION_KEY
from stipple.sources.outputs import OutputTable
from stipple.sources.tables import read_table


def _read_runs_and_steps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "training_runs"), read_table(
        spark, data_dir, "step_log"
    )


def running_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean loss for every training and validation curve."""
    return losses.running_loss(read_table(spark, data_dir, "step_log"))


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each epoch's mean training and validation loss as separate columns."""
    return losses.epoch_losses(read_table(spark, data_dir, "step_log"))


def improving_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag epochs with a lower validation loss than all previous epochs in the same run."""
    step_log_df = read_table(spark, data_dir, "step_log")
    return losses.flag_improving_epochs(losses.validation_losses(step_log_df))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch with the lowest validation loss for each logged run."""
    return losses.best_epoch(
        losses.summarize_epochs(read_table(spark, data_dir, "step_log"))
    )


def anomalous_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training steps with a NaN loss, along with the last valid loss before each."""
    return losses.anomalous_steps(read_table(spark, data_dir, "step_log"))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every run's per-epoch report."""
    return losses.report_lines(*_read_runs_and_steps(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run and flag whether its final epoch, which gets registered, was its best."""
    return losses.run_summary(*_read_runs_and_steps(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Rank the top finished runs in each experiment by validation loss."""
    return losses.run_leaderboard(*_read_runs_and_steps(spark, data_dir), places)


def write_checkpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the weights of every improving epoch as ``checkpoints``, and flag each run's latest.

    Files are sorted by run, so Parquet statistics allow data skipping without partitioning by run.
    """
    job_dir = get_output_dir(spark, "write_checkpoints", out_dir)
    tables = (
        read_table(spark, data_dir, name) for name in ("step_log", "epoch_weights")
    )
    checkpoints_df = registry.checkpoints(*tables).sortWithinPartitions(*EPOCH_KEY)
    output_df = OutputTable(spark, f"{job_dir}/checkpoints").replace(checkpoints_df)
    # Drop the weights before the join in mark_current to avoid shuffling them.
    stats_df = output_df.select(
        *EPOCH_KEY, "valid_loss", *weight_stats(F.col("weights"))
    )
    return registry.mark_current(stats_df)


def register_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``model_versions``: the registry plus a new version for each newly finished run.

    Reruns merge in the previously written registry, so version numbers remain stable.
    """
    table = OutputTable(
        spark, f"{get_output_dir(spark, 'register_models', out_dir)}/model_versions"
    )
    input_df = read_table(spark, data_dir, "model_versions")
    existing_df = (
        registry.merge_registries(input_df, table.read())
        if table.exists()
        else input_df
    )
    tables = (
        read_table(spark, data_dir, name) for name in ("training_runs", "epoch_weights")
    )
    output_df = table.replace(
        existing_df.union(registry.new_versions(existing_df, *tables))
    )
    input_keys_df = input_df.select(*VERSION_KEY, F.lit(False).alias("is_new"))
    return (
        output_df.join(input_keys_df, list(VERSION_KEY), "left")
        .fillna({"is_new": True})
        .select(*VERSION_KEY, "run_id", "is_new", *weight_stats(F.col("weights")))
    )


def log_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append each finished run's lowest validation loss to ``run_metrics``."""
    table = OutputTable(
        spark, f"{get_output_dir(spark, 'log_run_metrics', out_dir)}/run_metrics"
    )
    return table.append_new(
        losses.run_metrics(*_read_runs_and_steps(spark, data_dir)), METRIC_KEY
    )


def resolve_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered version's URI and weight stats, preferring its best checkpoint."""
    table_names = ("model_versions", "step_log", "epoch_weights")
    resolved_df = registry.resolve_models(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    weights = F.col("weights")
    stats_df = resolved_df.select(
        "*", is_loadable(weights).alias("loadable"), *weight_stats(weights)
    )
    return stats_df.drop("weights")
