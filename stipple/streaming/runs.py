"""Streaming jobs that track the step losses and saved weights of active training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import get_output_dir
from stipple.constants import VALID
from stipple.functions import means
from stipple.functions.weights import weight_stats
from stipple.operators import losses
from stipple.operators.losses import CURVE_KEY
from stipple.operators.registry import EPOCH_KEY
from stipple.streaming.runner import MicroBatch, TriggerConfig, StreamJob


def stream_epoch_losses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the progress, mean loss and first NaN step of each run's epochs."""
    job = StreamJob(
        spark, data_dir, get_output_dir(spark, "stream_epoch_losses", out_dir), pace
    )
    progress = losses.curve_progress(job.source("step_log"))
    return job.keep_current(progress, "epoch_losses", CURVE_KEY)


def stream_best_checkpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each run's best checkpoint as losses and weights arrive on separate streams.

    A late step can change the best epoch, so every epoch's loss and weights are retained, in tables
    rather than in the state store, and the best epoch is recomputed for each run in a micro-batch.
    A run with no eligible epoch left keeps a row with a null epoch.
    """
    job = StreamJob(
        spark, data_dir, get_output_dir(spark, "stream_best_checkpoints", out_dir), pace
    )
    sums_ddl = f"phase string, scale int, sums {means.SUMS_TYPE}"
    weights_ddl = "weights array<float>"
    loss_sums, epoch_weights, best_checkpoints = (
        job.keyed_table(name, keys, f"run_id string, epoch int, {columns_ddl}")
        for name, keys, columns_ddl in (
            ("loss_sums", [*EPOCH_KEY, "scale"], sums_ddl),
            ("epoch_weights", EPOCH_KEY, weights_ddl),
            ("best_checkpoints", ["run_id"], f"valid_loss double, {weights_ddl}"),
        )
    )

    def update_best_checkpoints(batch: MicroBatch) -> None:
        loss_sums.upsert(batch.rows.filter(F.col("sums").isNotNull()), batch.tag)
        epoch_weights.upsert(batch.rows.filter(F.col("weights").isNotNull()), batch.tag)
        sums, weights = (
            batch.matching(table, ["run_id"]) for table in (loss_sums, epoch_weights)
        )
        validation_losses = losses.aggregate_epochs(sums)
        best = losses.best_epoch(
            validation_losses.join(weights, list(EPOCH_KEY), "left_semi")
        )
        best = best.withColumnsRenamed(
            {"best_epoch": "epoch", "best_loss": "valid_loss"}
        )
        best_checkpoints.upsert(best.join(weights, list(EPOCH_KEY), "left"), batch.tag)

    changes = losses.loss_sums(
        job.source("step_log").filter(F.col("phase") == VALID)
    ).unionByName(
        job.source("epoch_weights").drop("saved_at"), allowMissingColumns=True
    )
    job.for_each_batch(changes, update_best_checkpoints)
    current_best = best_checkpoints.read().filter(F.col("epoch").isNotNull())
    return current_best.select(
        *EPOCH_KEY, "valid_loss", *weight_stats(F.col("weights"))
    )
