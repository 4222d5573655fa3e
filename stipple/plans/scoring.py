"""Jobs that run inference on images. ``name`` and ``version`` select the registered model."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import get_output_dir, repartition_small_input
from stipple.constants import (
    BATCH_SIZES,
    CANDIDATE_NAME,
    CANDIDATE_VERSION,
    MAX_ANGLE,
    SEED,
    SERVED_NAME,
    SERVED_VERSION,
    VALID,
)
from stipple.functions import points
from stipple.functions.numbers import or_zero
from stipple.models.base import Scorer
from stipple.models.exported import load_exported_network
from stipple.operators import accuracy, batching, monitoring, pixels, samples, scoring
from stipple.operators.annotations import STORED_KEY
from stipple.operators.geometry import explode_angles
from stipple.operators.skew import prefilter_by_keys
from stipple.plans import inputs
from stipple.sources import files
from stipple.sources.literals import create_dataframe
from stipple.sources.outputs import OutputTable, write_report
from stipple.sources.tables import read_table


def _score_and_report(
    spark: SparkSession, data_dir: str, model: Scorer, folder: str
) -> DataFrame:
    """Write ``predictions`` for all samples and a report; return predicted and true landmarks."""
    start_time = time.monotonic()
    scored_df = scoring.score_samples(
        inputs.read_annotations_with_images(spark, data_dir), model
    )
    predictions_df = OutputTable(spark, f"{folder}/predictions").replace(scored_df)
    n_scored = predictions_df.count()
    write_report(
        spark,
        folder,
        scored=n_scored,
        skipped=read_table(spark, data_dir, "face_annotations").count() - n_scored,
        elapsed_seconds=time.monotonic() - start_time,
    )
    return accuracy.pair_points(predictions_df).select(
        "annotation_id", "point_no", "pred_x", "pred_y", "true_x", "true_y"
    )


def score_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
) -> DataFrame:
    """Score every sample with a model's best checkpoint and return predicted and true landmarks."""
    model = inputs.best_model(spark, data_dir, name, version)
    return _score_and_report(
        spark, data_dir, model, get_output_dir(spark, "score_samples", out_dir)
    )


def score_deep_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = CANDIDATE_NAME,
    version: int = CANDIDATE_VERSION,
    network_file: str | None = None,
) -> DataFrame:
    """Score every sample with an ONNX model and return predicted and true landmarks.

    Loads the model from ``network_file`` if provided, otherwise from the registry.
    """
    if network_file:
        model = load_exported_network(files.read_bytes(spark, network_file))
    else:
        model = inputs.registered_model(spark, data_dir, name, version)
    job_dir = get_output_dir(spark, "score_deep_network", out_dir)
    return _score_and_report(spark, data_dir, model, job_dir)


def score_monitored(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
) -> DataFrame:
    """Score pending requests, writing a ``request_log`` row for each and aggregate ``metrics``."""
    job_dir = get_output_dir(spark, "score_monitored", out_dir)
    model = inputs.load_if_available(inputs.best_model, spark, data_dir, name, version)
    table_names = ("scoring_requests", "face_annotations", "face_images")
    outcomes_df = scoring.score_requests(
        *(read_table(spark, data_dir, t) for t in table_names), model
    )
    serving_metadata = {
        "instance_name": F.lit(spark.sparkContext.applicationId),
        "model_name": F.lit(name),
        "model_version": F.lit(version),
    }
    log_df = OutputTable(spark, f"{job_dir}/request_log").replace(
        outcomes_df.withColumns(serving_metadata)
    )
    OutputTable(spark, f"{job_dir}/metrics").replace(monitoring.service_metrics(log_df))
    return log_df.select(
        "request_id",
        "status",
        "num_images",
        "input_tokens",
        "output_tokens",
        "mean_distance",
        "error_message",
        "elapsed_seconds",
        "throughput",
    )


def score_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
) -> DataFrame:
    """Write one JSON response per upload and return one row per predicted landmark.

    A failed upload produces a single row with ``point_no`` set to -1.
    """
    job_dir = get_output_dir(spark, "score_uploads", out_dir)
    model = inputs.load_if_available(
        inputs.registered_model, spark, data_dir, name, version
    )
    uploads_df = repartition_small_input(
        read_table(spark, data_dir, "uploads"), "upload_id"
    )
    table = OutputTable(spark, f"{job_dir}/responses", "json")
    responses_df = table.replace(
        scoring.deduplicate_uploads(scoring.score_uploads(uploads_df, model))
    )
    point = points.point_at(F.col("point"))
    return responses_df.select(
        "*", F.posexplode_outer("landmarks").alias("point_no", "point")
    ).select(
        "upload_id",
        F.coalesce("point_no", F.lit(-1)).alias("point_no"),
        "filename",
        monitoring.request_status(F.col("error").isNull()).alias("status"),
        point.x.alias("x"),
        point.y.alias("y"),
    )


def apply_model(
    spark: SparkSession,
    data_dir: str,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
) -> DataFrame:
    """Apply a registered model to every uncropped image and return its raw outputs."""
    model = inputs.registered_model(spark, data_dir, name, version)
    raw_output = F.col("raw_output")
    sum_of_squares = F.aggregate(raw_output, F.lit(0.0), lambda acc, x: acc + x * x)
    return scoring.apply_model(inputs.load_images(spark, data_dir), model).select(
        "image_path",
        raw_output.cast("array<float>"),
        F.sqrt(sum_of_squares).alias("output_norm"),
        *points.to_frame_pixels(points.point_at(raw_output)).named("first"),
    )


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
) -> DataFrame:
    """Run a validation pass over all samples and return the per-batch loss and its running mean."""
    model = inputs.registered_model(spark, data_dir, name, version)
    scored_df = scoring.score_samples(
        inputs.read_annotations_with_images(spark, data_dir), model
    )
    errors_df = accuracy.with_sample_errors(scored_df).select(
        "annotation_id", accuracy.mse()
    )
    table = OutputTable(
        spark, f"{get_output_dir(spark, 'evaluate_model', out_dir)}/sample_errors"
    )
    return accuracy.validation_curve(table.replace(errors_df), "annotation_id")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every loadable registry version on the same samples, to choose which to serve."""
    registry_df = read_table(spark, data_dir, "model_versions")
    return scoring.compare_models(
        inputs.read_annotations_with_images(spark, data_dir), registry_df
    )


def evaluate_under_rotation(
    spark: SparkSession,
    data_dir: str,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
) -> DataFrame:
    """Compare a registered model's error at zero rotation and at the maximum training angles."""
    model = inputs.registered_model(spark, data_dir, name, version)
    angles = (-MAX_ANGLE, 0, MAX_ANGLE)
    exploded_df = explode_angles(
        inputs.read_annotations_with_images(spark, data_dir), angles
    )
    error_sums_df = accuracy.error_sums(
        scoring.score_samples(exploded_df, model, [pixels.ROTATE]), ["angle"]
    )
    angles_df = create_dataframe(spark, [(angle,) for angle in angles], "angle int")
    return angles_df.join(error_sums_df, "angle", "left").select(
        "angle",
        or_zero("n_samples").alias("n_samples"),
        accuracy.mse(),
        accuracy.mean_distance(),
    )


def render_overlays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
) -> DataFrame:
    """Write ``overlays`` of every face, with predictions in red and ground truth in green."""
    model = inputs.best_model(spark, data_dir, name, version)
    overlays_df = scoring.render_overlays(
        inputs.read_annotations_with_images(spark, data_dir), model
    )
    table = OutputTable(
        spark, f"{get_output_dir(spark, 'render_overlays', out_dir)}/overlays"
    )
    count_cols = ("n_true_marks", "n_pred_marks", "n_green", "n_red")
    return table.replace(overlays_df).select(
        "annotation_id", "image_path", *count_cols, "mean_level"
    )


def preview_validation_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
    draw: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Spot-check a model on one random, augmented batch of validation samples.

    Writes the batch's ``overlays`` and returns each sample's error. Change ``draw`` to sample a
    different batch. The batch is sampled before the image join to avoid shuffling pixel data.
    """
    model = inputs.best_model(spark, data_dir, name, version)
    job_dir = get_output_dir(spark, "preview_validation_batch", out_dir)
    images_df = read_table(spark, data_dir, "face_images")
    split_df = batching.split_rows(
        inputs.read_valid_annotations(spark, data_dir), STORED_KEY, seed=seed
    )
    validation_df = split_df.filter(F.col("split") == VALID).withColumn(
        "epoch", F.lit(draw)
    )
    usable_df = samples.usable_annotations(validation_df, images_df)
    sampled_df = batching.first_batch(usable_df, STORED_KEY, BATCH_SIZES[VALID], seed)
    with_images_df = samples.readable_images(images_df).join(
        F.broadcast(sampled_df), "image_path"
    )
    batch_df = OutputTable(spark, f"{job_dir}/batch").replace(
        batching.draw_augmentation(with_images_df, STORED_KEY, seed)
    )
    overlays_df = scoring.render_overlays(batch_df, model, pixels.AUGMENT)
    OutputTable(spark, f"{job_dir}/overlays").replace(overlays_df)
    sample_cols = (*STORED_KEY, "image_path", *batching.DRAW_COLUMNS)
    errors_df = accuracy.with_sample_errors(
        scoring.score_samples(batch_df, model, pixels.AUGMENT)
    )
    return errors_df.select(*sample_cols, accuracy.mse(), accuracy.mean_distance())


def review_validation_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate a model on the full validation split, using augmented, shuffled batches.

    Writes the ``overlays`` with their step and slot. Returns every sample with its split.
    Validation rows also include augmentation parameters and the true and predicted landmarks in
    frame pixel coordinates.
    """
    model = inputs.best_model(spark, data_dir, name, version)
    job_dir = get_output_dir(spark, "review_validation_split", out_dir)
    start_time = time.monotonic()
    images_df = read_table(spark, data_dir, "face_images")
    usable_df = samples.usable_annotations(
        inputs.read_valid_annotations(spark, data_dir), images_df
    )
    split_df = batching.split_rows(usable_df, STORED_KEY, seed=seed)
    split_df = OutputTable(spark, f"{job_dir}/usable").replace(
        split_df, partition_by=["split"]
    )
    validation_df = split_df.filter(F.col("split") == VALID)
    n_samples = validation_df.count()

    batched_df = batching.assign_batches(
        validation_df, STORED_KEY, BATCH_SIZES[VALID], seed=seed
    )
    filtered_images_df = prefilter_by_keys(
        images_df, validation_df, ["image_path"], n_samples
    )
    with_images_df = samples.join_images(
        batched_df, filtered_images_df, census=validation_df
    )
    with_aug_params_df = batching.draw_augmentation(with_images_df, STORED_KEY, seed)
    overlays_df = scoring.render_overlays(with_aug_params_df, model, pixels.AUGMENT)
    overlays_df = OutputTable(spark, f"{job_dir}/overlays").replace(overlays_df)
    write_report(
        spark,
        job_dir,
        validation_samples=n_samples,
        elapsed_seconds=time.monotonic() - start_time,
    )

    point_cols = {
        f"{prefix}_points": points.unflatten_points(
            F.col(source_col), points.to_frame_pixels
        )
        for prefix, source_col in (("true", "target"), ("pred", "raw_output"))
    }
    sample_cols = (*STORED_KEY, "image_path", "split")
    distance = points.mean_point_distance(*map(F.col, point_cols)).alias(
        "mean_distance"
    )
    evaluated_df = overlays_df.withColumns(point_cols).select(
        *sample_cols,
        "step",
        "slot",
        *batching.DRAW_COLUMNS,
        *point_cols,
        distance,
        "n_green",
        "n_red",
    )
    train_df = split_df.filter(F.col("split") != VALID).select(*sample_cols)
    return evaluated_df.unionByName(train_df, allowMissingColumns=True)
