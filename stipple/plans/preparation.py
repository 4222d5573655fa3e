"""Preprocessing jobs that write model-ready samples."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import get_output_dir
from stipple.constants import BATCH_SIZES, FRAME_SIZE, IMAGE_ROOT, SEED, TRAIN
from stipple.functions import raster
from stipple.operators import batching, pixels, samples
from stipple.operators.annotations import DELIVERY_KEY, STORED_KEY, with_geometry
from stipple.operators.batching import DRAW_COLUMNS
from stipple.operators.pixels import Output
from stipple.operators.skew import join_lookup
from stipple.plans import inputs
from stipple.plans.ingest import store_annotations, store_pictures
from stipple.sources.outputs import OutputTable, write_report
from stipple.sources.tables import read_table

_N_VALUES = Output("n_values int", np.size)


def _write_samples(samples_df: DataFrame, data_dir: str, job_dir: str) -> DataFrame:
    spark = samples_df.sparkSession
    output_df = OutputTable(spark, f"{job_dir}/samples").replace(samples_df)
    tables = (
        read_table(spark, data_dir, name)
        for name in ("face_annotations", "face_images")
    )
    OutputTable(spark, f"{job_dir}/skipped").replace(
        samples.skipped_annotations(*tables, output_df)
    )
    return output_df


def prepare_plain_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write unaugmented ``samples`` for evaluation, and the ``skipped`` annotations with reasons.

    The returned DataFrame replaces each ``tensor`` with its mean square, computed over the full
    frame and over the top-left corner.
    """

    def compute_mean_squares(frame: np.ndarray) -> tuple[float, float]:
        squares = np.square(raster.standardize(frame))
        return float(squares.mean()), float(
            squares[: FRAME_SIZE // 2, : FRAME_SIZE // 4].mean()
        )

    stats = Output(
        "mean_square double, corner_mean_square double", compute_mean_squares
    )
    samples_df = samples.prepare_samples(
        inputs.read_annotations_with_images(spark, data_dir),
        [pixels.PACKED_TENSOR, _N_VALUES, stats],
    )
    job_dir = get_output_dir(spark, "prepare_plain_samples", out_dir)
    return _write_samples(samples_df, data_dir, job_dir).select(
        *STORED_KEY, "n_values", "mean_square", "corner_mean_square", "target"
    )


def prepare_augmented_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epoch: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Write one epoch of augmented ``samples``, and the ``skipped`` annotations.

    Each sample includes its augmentation parameters.
    """
    input_df = inputs.read_annotations_with_images(spark, data_dir).withColumn(
        "epoch", F.lit(epoch)
    )
    outputs = [pixels.PACKED_TENSOR, _N_VALUES, pixels.MEAN_LEVEL]
    samples_df = samples.prepare_samples(input_df, outputs, augment=True, seed=seed)
    job_dir = get_output_dir(spark, "prepare_augmented_samples", out_dir)
    return _write_samples(samples_df, data_dir, job_dir).select(
        *STORED_KEY, *DRAW_COLUMNS, "n_values", "mean_level", "target"
    )


def batch_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write all samples as shuffled, stacked ``batches``, and return each batch's dimensions."""
    job_dir = get_output_dir(spark, "batch_shapes", out_dir)
    images_df = read_table(spark, data_dir, "face_images")
    # Assign batches before joining images so that batch assignment does not shuffle pixel data.
    usable_df = samples.usable_annotations(
        inputs.read_valid_annotations(spark, data_dir), images_df
    )
    usable_df = OutputTable(spark, f"{job_dir}/usable").replace(usable_df)
    batched_df = batching.assign_batches(
        usable_df, STORED_KEY, BATCH_SIZES[TRAIN], seed=seed
    )
    stacked_df = samples.stack_batches(
        samples.join_images(batched_df, images_df, census=usable_df)
    )
    first_target = F.col("targets")[0]
    return (
        OutputTable(spark, f"{job_dir}/batches")
        .replace(stacked_df)
        .select(
            "step",
            "n_samples",
            "channels",
            "height",
            "width",
            F.array_size(first_target).alias("n_points"),
            F.array_size(first_target[0]).alias("n_axes"),
            F.col("keys.annotation_id").alias("annotation_ids"),
        )
    )


def _report_splits(samples_df: DataFrame, job_dir: str) -> None:
    """Report each split's size and first-batch shape, computed from the written samples."""
    is_first_batch = F.col("step") == 1
    dims = F.col("height"), F.col("width"), F.array_size("target")
    shapes_df = (
        samples_df.filter(is_first_batch)
        .groupBy("split")
        .agg(F.count("*"), *map(F.max, dims))
    )
    shapes = {
        split: {
            "pictures_shape": [count, 1, *image_dims],
            "targets_shape": [count, n_coords // 2, 2],
        }
        for split, count, *image_dims, n_coords in shapes_df.collect()
    }
    split_stats = {
        row.split: {
            "samples": row.n_rows,
            "batches": row.n_steps,
            "last_batch_size": row.last_batch_size,
            **shapes.get(row.split, {}),
        }
        for row in batching.split_counts(samples_df).collect()
    }
    write_report(samples_df.sparkSession, job_dir, **split_stats)


def preprocess_deliveries(
    annotation_files: DataFrame,
    image_files: DataFrame,
    job_dir: str,
    image_root: str = IMAGE_ROOT,
    seed: int = SEED,
) -> DataFrame:
    """Write and return split, augmented and batched ``samples`` built from raw input files.

    An annotation without a readable image falls back to the next usable sample in its split, which
    preserves split sizes. If the split has no usable sample, the row's sample columns are null.
    """
    spark = annotation_files.sparkSession
    key = DELIVERY_KEY
    annotations_df = with_geometry(
        store_annotations(annotation_files, job_dir, image_root)
    )
    images_df, _ = store_pictures(image_files, job_dir)

    readable_df = images_df.select("image_path", F.lit(True).alias("readable"))
    flagged_df = join_lookup(
        annotations_df.select(*key, "image_path"),
        readable_df,
        "image_path",
        key,
        "left",
    )
    split_df = batching.split_rows(
        flagged_df.fillna({"readable": False}), key, seed=seed
    )
    substituted_df = samples.substitute_unreadable(
        split_df, F.col("readable"), key, ["image_path"], ["split"]
    )
    base_cols = (*key, "image_path", "readable", "split")
    mapping_df = OutputTable(spark, f"{job_dir}/chosen").replace(
        substituted_df.select(*base_cols, "source")
    )

    # Run substitution and batch assignment on keys only, then join the geometry columns.
    has_source = F.col("source").isNotNull()
    matched_df = mapping_df.filter(has_source).withColumnRenamed(
        "image_path", "own_path"
    )
    batched_df = batching.assign_batches(
        matched_df, key, batching.batch_size_for_split(), ["split"], seed
    )
    source_key = F.struct(*key, "image_path").alias("source")
    geometry_df = annotations_df.select(source_key, "image_path", "box", "coordinates")
    with_geometry_df = join_lookup(batched_df, geometry_df, "source", key).drop(
        "source"
    )
    outputs = [pixels.SIZE, pixels.PIXELS, pixels.MEAN_LEVEL]
    join_keys_df = matched_df.select("source.image_path")
    with_images_df = samples.join_images(
        with_geometry_df, images_df, key, census=join_keys_df
    )
    samples_df = samples.prepare_samples(
        with_images_df, outputs, augment=True, key=key, seed=seed
    )
    samples_df = samples_df.withColumnsRenamed(
        {"image_path": "sample_path", "own_path": "image_path"}
    )
    output_df = OutputTable(spark, f"{job_dir}/samples").replace(
        samples_df, partition_by=["split"]
    )
    _report_splits(output_df, job_dir)
    return output_df.unionByName(
        mapping_df.filter(~has_source).select(*base_cols), allowMissingColumns=True
    )


def preprocess_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Convert raw XML and image files into split, augmented and batched training samples."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("annotation_files", "image_files")
    )
    job_dir = get_output_dir(spark, "preprocess_dataset", out_dir)
    return preprocess_deliveries(*tables, job_dir, seed=seed).select(
        *DELIVERY_KEY,
        "image_path",
        "readable",
        "split",
        "sample_path",
        "step",
        *DRAW_COLUMNS,
        "mean_level",
        "target",
    )
