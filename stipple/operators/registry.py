"""Checkpoint selection, model registration and model version lookup."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stipple.functions.numbers import is_finite, or_zero
from stipple.models.base import ModelUnavailable, Scorer
from stipple.models.exported import load_exported_network
from stipple.operators import losses
from stipple.operators.ordered import (
    with_cumulative_measures,
    range_blocks,
    running_count,
)
from stipple.operators.skew import join_lookup

VERSION_KEY = ("model_name", "model_version")
EPOCH_KEY = ("run_id", "epoch")
REGISTRY_COLUMNS = (*VERSION_KEY, "run_id", "registered_at", "weights")

_MAX_LONG = 2**63 - 1


def checkpoints(step_log: DataFrame, epoch_weights: DataFrame) -> DataFrame:
    """Return ``valid_loss`` and ``weights`` for every improving epoch with saved weights."""
    improving_epochs = losses.flag_improving_epochs(
        losses.validation_losses(step_log)
    ).filter("improved")
    checkpoints_df = improving_epochs.join(epoch_weights, list(EPOCH_KEY))
    return checkpoints_df.select(*EPOCH_KEY, "valid_loss", "weights")


def mark_current(checkpoints_df: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag marking the checkpoint with the highest epoch in each run."""
    latest_epochs = checkpoints_df.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    flagged = checkpoints_df.join(
        latest_epochs.withColumn("is_current", F.lit(True)), list(EPOCH_KEY), "left"
    )
    return flagged.fillna({"is_current": False})


def merge_registries(registry: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge an earlier registry snapshot, including its additions, with the versions it lacks.

    Raises ``ValueError`` if the two have since assigned the same version to different runs.
    """
    snapshot_versions = snapshot.select(
        *VERSION_KEY, F.col("run_id").alias("own_run_id")
    )
    run_differs = ~F.col("run_id").eqNullSafe(F.col("own_run_id"))
    conflict = (
        registry.join(snapshot_versions, list(VERSION_KEY))
        .filter(run_differs)
        .select(*VERSION_KEY)
        .first()
    )
    if conflict:
        raise ValueError(
            f"version {conflict.model_version} of {conflict.model_name} is taken twice"
        )
    missing_versions = registry.join(snapshot, list(VERSION_KEY), "left_anti")
    return snapshot.select(*REGISTRY_COLUMNS).unionByName(missing_versions)


def version_for_run(registry: DataFrame, name: str, run_id: str) -> tuple[int, bool]:
    """Return the run's existing or next available model version, and whether it is registered."""
    version = F.col("model_version")
    run_version, max_version = (
        registry.filter(F.col("model_name") == name)
        .agg(F.max(F.when(F.col("run_id") == run_id, version)), or_zero(F.max(version)))
        .first()
    )
    return (max_version + 1, False) if run_version is None else (run_version, True)


def new_versions(
    registry: DataFrame, training_runs: DataFrame, epoch_weights: DataFrame
) -> DataFrame:
    """Build registry entries for unregistered finished runs, using their latest weights.

    Versions continue from each model's highest existing version, in order of run end time.
    """
    ended_micros = F.coalesce(F.unix_micros("ended_at"), F.lit(_MAX_LONG)).alias(
        "ended"
    )
    runs_with_model = losses.finished_runs(training_runs).filter(
        F.col("model_name").isNotNull()
    )
    runs = runs_with_model.select("model_name", ended_micros, "run_id")
    latest_epochs = epoch_weights.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    new_runs = runs.join(registry, ["model_name", "run_id"], "left_anti").join(
        latest_epochs, "run_id"
    )

    order_cols = ["ended", "run_id"]
    block_id = range_blocks(runs, "model_name", *order_cols)
    ranked = with_cumulative_measures(
        new_runs, ["model_name"], order_cols, block_id, {"rank": running_count()}
    )
    max_versions = registry.groupBy("model_name").agg(
        F.max("model_version").alias("highest")
    )
    return (
        join_lookup(ranked, max_versions, "model_name", ["run_id"], "left")
        .join(epoch_weights, list(EPOCH_KEY))
        .withColumn("model_version", (or_zero("highest") + F.col("rank")).cast("int"))
        .withColumn("registered_at", F.current_timestamp())
        .select(*REGISTRY_COLUMNS)
    )


def _find_version_row(df: DataFrame, name: str, version: int) -> Row | None:
    return df.filter(
        (F.col("model_name") == name) & (F.col("model_version") == version)
    ).first()


def find_entry(registry: DataFrame, name: str, version: int) -> Row:
    """Return the registry row for a model version, or raise ``ModelUnavailable`` if not found."""
    if (entry := _find_version_row(registry, name, version)) is None:
        raise ModelUnavailable(f"the registry has no version {version} of {name}")
    return entry


def load_exported(exported_networks: DataFrame, name: str, version: int) -> Scorer:
    """Load a version's exported network, or raise ``ModelUnavailable`` if missing or unusable."""
    if (network_row := _find_version_row(exported_networks, name, version)) is None:
        raise ModelUnavailable(
            f"version {version} of {name} has neither weights nor a network"
        )
    return load_exported_network(bytes(network_row.network_bytes))


def best_weights(
    entry: Row, step_log: DataFrame, epoch_weights: DataFrame
) -> list[float] | None:
    """Return the weights that ``resolve_models`` would select for a registry entry.

    With a known run ID, the joins become filters that are pushed down to the scans of both logs.
    """
    run_filter = F.col("run_id") == F.lit(entry.run_id)
    epochs = losses.validation_losses(step_log.filter(run_filter))
    best_row = (
        epochs.filter(is_finite(F.col("valid_loss")))
        .orderBy("valid_loss", "epoch")
        .first()
    )
    epoch_filter = F.col("epoch") == F.lit(best_row and best_row.epoch)
    checkpoint = (
        epoch_weights.filter(run_filter & epoch_filter).select("weights").first()
    )
    return (checkpoint or entry).weights
