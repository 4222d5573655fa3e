"""Jobs that split, shuffle and batch annotations. Sampling is deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession

from stipple.cluster import get_output_dir
from stipple.constants import NUM_EPOCHS, SEED
from stipple.operators import batching
from stipple.operators.annotations import (
    ANNOTATION_COLUMNS,
    STORED_KEY,
    validate_annotations,
)
from stipple.plans import inputs
from stipple.sources.outputs import OutputTable
from stipple.sources.tables import read_table


def _read_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_valid_annotations(spark, data_dir).select(*STORED_KEY)


def _materialize_ids(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Materialize the valid annotation IDs so that repeated reads do not rerun validation."""
    return OutputTable(spark, f"{folder}/valid_ids").replace(_read_ids(spark, data_dir))


def split_annotations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write valid annotations partitioned by split: about 90% training and 10% validation."""
    job_dir = get_output_dir(spark, "split_annotations", out_dir)
    validated_df = validate_annotations(read_table(spark, data_dir, "face_annotations"))
    valid_df = validated_df.filter("reason IS NULL").select(
        *STORED_KEY, *ANNOTATION_COLUMNS
    )
    output_df = OutputTable(spark, f"{job_dir}/annotations").replace(
        batching.split_rows(valid_df, STORED_KEY, seed=seed), partition_by=["split"]
    )
    return output_df.select(*STORED_KEY, "image_path", "split")


def split_counts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each split's row count and number of batches per epoch."""
    return batching.split_counts(
        batching.split_rows(_read_ids(spark, data_dir), STORED_KEY, seed=seed)
    )


def draw_augmentation(
    spark: SparkSession, data_dir: str, epochs: int = NUM_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Generate a random angle, brightness, contrast and jitter order per sample and epoch."""
    sample_epochs_df = batching.explode_epochs(_read_ids(spark, data_dir), epochs)
    return batching.draw_augmentation(sample_epochs_df, STORED_KEY, seed)


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = NUM_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Reshuffle each split every epoch and assign its rows to numbered batches."""
    ids_df = _materialize_ids(
        spark, data_dir, get_output_dir(spark, "assign_batches", out_dir)
    )
    split_df = batching.split_rows(ids_df, STORED_KEY, seed=seed)
    sample_epochs_df = batching.explode_epochs(split_df, epochs)
    batch_size = batching.batch_size_for_split()
    batched_df = batching.assign_batches(
        sample_epochs_df, STORED_KEY, batch_size, ["epoch", "split"], seed
    )
    return batched_df.select(*STORED_KEY, "epoch", "split", "step", "slot")


def draw_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = NUM_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Sample each step's batch independently, so an epoch may repeat or omit samples."""
    ids_df = _materialize_ids(
        spark, data_dir, get_output_dir(spark, "draw_batches", out_dir)
    )
    return batching.sample_batches(ids_df, STORED_KEY, epochs=epochs, seed=seed)
