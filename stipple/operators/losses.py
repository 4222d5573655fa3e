"""Loss curves and best epochs computed from the training and validation step log.

NaN and infinite losses propagate through every mean, and an epoch with a non-finite mean is never
selected as best. Epoch means are exact, so epochs with equal losses tie regardless of row order.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipple.cluster import ship_package
from stipple.constants import TRAIN, VALID, VALIDATION_METRIC
from stipple.functions import means
from stipple.functions.numbers import if_finite, is_finite, or_zero
from stipple.functions.text import format_fixed_point
from stipple.functions.times import elapsed_seconds
from stipple.operators import ordered
from stipple.operators.ordered import with_cumulative_measures, counter_blocks
from stipple.operators.skew import deduplicate

CURVE_KEY = ("run_id", "epoch", "phase")
METRIC_KEY = ("run_id", "metric_key")


def deduplicate_steps(step_log: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Deduplicate the log to one row per step. Supports streaming.

    In batch mode, ``in_blocks`` co-locates consecutive steps of a curve and adds a ``block``
    column. This costs an extra scan of the keys but avoids reshuffling the steps by curve.
    """
    block_id = or_zero(counter_blocks("step")) if in_blocks else None
    return deduplicate(step_log.drop("logged_at"), [*CURVE_KEY, "step"], block_id)


def finished_runs(training_runs: DataFrame) -> DataFrame:
    """Return the runs with status ``FINISHED``."""
    return training_runs.filter(F.col("status") == "FINISHED")


def running_loss(step_log: DataFrame) -> DataFrame:
    """Compute the cumulative mean loss at each step within its run, epoch and phase."""
    measures = {
        "n_steps": ordered.running_count(),
        "total": ordered.running_sum(F.col("loss")),
    }
    steps = deduplicate_steps(step_log, in_blocks=True)
    mean_loss = (F.col("total") / F.col("n_steps")).alias("running_loss")
    return with_cumulative_measures(
        steps, CURVE_KEY, ["step"], F.col("block"), measures, partitioned=True
    ).select(*CURVE_KEY, "step", "loss", "n_steps", mean_loss)


def curve_progress(step_log: DataFrame) -> DataFrame:
    """Summarize progress and the first NaN step per run, epoch and phase. Supports streaming."""
    return (
        deduplicate_steps(step_log)
        .groupBy(*CURVE_KEY)
        .agg(
            F.count("*").alias("n_steps"),
            F.max("step").alias("last_step"),
            F.max_by("loss", "step").alias("last_loss"),
            F.avg("loss").alias("mean_loss"),
            F.min(F.when(F.isnan("loss"), F.col("step"))).alias("first_nan_step"),
        )
    )


def loss_sums(step_log: DataFrame) -> DataFrame:
    """Compute exact loss ``sums`` per curve and ``scale``. Supports streaming."""
    by_scale = deduplicate_steps(step_log).groupBy(*CURVE_KEY, means.scale_of("loss"))
    return by_scale.agg(means.exact_sums("loss"))


def aggregate_epochs(sums: DataFrame) -> DataFrame:
    """Aggregate ``loss_sums`` by epoch into total steps and per-phase step count and mean loss."""
    ship_package(sums.sparkSession)
    n_steps = F.col("sums.n_values")
    phase_filters = {phase: F.col("phase") == phase for phase in (TRAIN, VALID)}
    return sums.groupBy("run_id", "epoch").agg(
        F.sum(n_steps).alias("n_steps"),
        *(
            or_zero(F.sum(F.when(in_phase, n_steps))).alias(f"{name}_steps")
            for name, in_phase in phase_filters.items()
        ),
        *(
            means.exact_mean(in_phase).alias(f"{name}_loss")
            for name, in_phase in phase_filters.items()
        ),
    )


def summarize_epochs(step_log: DataFrame) -> DataFrame:
    """Return one ``aggregate_epochs`` row per logged epoch."""
    return aggregate_epochs(loss_sums(step_log))


def epoch_losses(step_log: DataFrame) -> DataFrame:
    """Return training and validation loss columns for each epoch that has either."""
    return summarize_epochs(step_log.filter(F.col("phase").isin(TRAIN, VALID))).drop(
        "n_steps"
    )


def validation_losses(step_log: DataFrame) -> DataFrame:
    """Return ``valid_loss`` for each epoch with validation steps."""
    epochs = summarize_epochs(step_log.filter(F.col("phase") == VALID))
    return epochs.select("run_id", "epoch", "valid_loss")


def flag_improving_epochs(epochs: DataFrame) -> DataFrame:
    """Add ``best_before``, the run's lowest previous validation loss, and an ``improved`` flag."""
    loss = F.col("valid_loss")
    measures = {"best_before": ordered.running_min(if_finite(loss))}
    improved = is_finite(loss) & (loss < F.coalesce("best_before", F.lit(math.inf)))
    return with_cumulative_measures(
        epochs,
        ["run_id"],
        ["epoch"],
        counter_blocks("epoch"),
        measures,
        include_current=False,
    ).withColumn("improved", F.coalesce(improved, F.lit(False)))


def best_epoch(epochs: DataFrame) -> DataFrame:
    """Return each run's lowest finite ``valid_loss`` and the first epoch that reached it."""
    loss = F.col("valid_loss")
    candidate = F.when(is_finite(loss), F.struct(loss, "epoch"))
    return epochs.groupBy("run_id").agg(
        F.count(candidate).cast("int").alias("n_candidates"),
        F.min(candidate)["epoch"].alias("best_epoch"),
        F.min(candidate)["valid_loss"].alias("best_loss"),
    )


def anomalous_steps(step_log: DataFrame) -> DataFrame:
    """Return training steps with a NaN loss, each with the run's last preceding finite loss."""
    loss = F.col("loss")
    order_cols = ["epoch", "step"]
    measures = {
        "n_anomalies": ordered.running_count(F.isnan(loss)),
        "last_sound": ordered.running_max(
            F.when(is_finite(loss), F.struct(*order_cols, loss))
        ),
    }
    steps = step_log.filter(F.col("phase") == TRAIN).drop("phase").distinct()
    block_id = counter_blocks("step", within="epoch")
    return (
        with_cumulative_measures(steps, ["run_id"], order_cols, block_id, measures)
        .filter(F.isnan(loss))
        .select(
            "run_id",
            *order_cols,
            "logged_at",
            (F.col("n_anomalies") == 1).alias("is_first"),
            F.col("last_sound.loss").alias("last_finite_loss"),
        )
    )


def report_lines(training_runs: DataFrame, step_log: DataFrame) -> DataFrame:
    """Format the log lines for each completed epoch; ``saved_line`` is null unless it improved."""
    epochs = (
        flag_improving_epochs(epoch_losses(step_log))
        .filter(F.col("train_loss").isNotNull() & F.col("valid_loss").isNotNull())
        .join(training_runs.select("run_id", "num_epochs"), "run_id")
        .withColumns(
            {phase: format_fixed_point(f"{phase}_loss", 4) for phase in (TRAIN, VALID)}
        )
    )
    # Log parsers depend on the exact wording and spacing of these templates.
    epoch_template = "Epoch: %s  Train Loss: %s  Valid Loss: %s"
    saved_template = "Minimum Validation Loss of %s at epoch %s/%s"
    saved_line = F.when(
        F.col("improved"), F.format_string(saved_template, VALID, "epoch", "num_epochs")
    )
    return epochs.select(
        "run_id",
        "epoch",
        F.format_string(epoch_template, "epoch", TRAIN, VALID).alias("epoch_line"),
        saved_line.alias("saved_line"),
    )


def _last_validated(column: str) -> Column:
    return F.max_by(column, F.when(F.col("valid_steps") > 0, F.col("epoch")))


def run_summary(training_runs: DataFrame, step_log: DataFrame) -> DataFrame:
    """Summarize each run's duration, progress and whether its last validated epoch was its best."""
    progress = (
        summarize_epochs(step_log)
        .groupBy("run_id")
        .agg(
            F.sum("n_steps").alias("n_steps"),
            _last_validated("epoch").alias("last_epoch"),
            _last_validated("valid_loss").alias("last_loss"),
            F.min(if_finite(F.col("valid_loss"))).alias("best_loss"),
        )
    )
    return training_runs.join(progress, "run_id", "left").select(
        "run_id",
        "status",
        elapsed_seconds("started_at", "ended_at").alias("elapsed_seconds"),
        or_zero("n_steps").alias("n_steps"),
        "last_epoch",
        "last_loss",
        "best_loss",
        F.coalesce(F.col("last_loss") == F.col("best_loss"), F.lit(False)).alias(
            "last_is_best"
        ),
    )


def run_leaderboard(
    training_runs: DataFrame, step_log: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` finished runs per experiment, ranked by lowest validation loss."""
    best_epochs = best_epoch(validation_losses(step_log)).filter(
        F.col("best_loss").isNotNull()
    )
    runs = finished_runs(training_runs).join(best_epochs, "run_id")
    return ordered.top_n_per_group(
        runs, ["experiment"], ["best_loss", "run_id"], top_n
    ).select("experiment", "place", "run_id", "run_name", "best_epoch", "best_loss")


def run_metrics(training_runs: DataFrame, step_log: DataFrame) -> DataFrame:
    """Return each finished run's best validation loss, or infinity, as a final-epoch metric."""
    best_epochs = best_epoch(validation_losses(step_log))
    return as_run_metrics(
        finished_runs(training_runs).join(best_epochs, "run_id", "left")
    )


def as_run_metrics(runs: DataFrame) -> DataFrame:
    """Project runs and their ``best_loss`` onto the run metrics table schema."""
    return runs.select(
        "run_id",
        "experiment",
        "run_name",
        F.lit(VALIDATION_METRIC).alias("metric_key"),
        F.coalesce("best_loss", F.lit(math.inf)).alias("metric_value"),
        F.col("num_epochs").alias("step"),
    )
