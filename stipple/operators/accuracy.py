"""Error metrics comparing predicted points with ground-truth annotations.

A *scored* row has a ``raw_output``, an annotation's ``box`` and ``coordinates``, and an ``angle``
if the sample was rotated. It may come from the model output log or from a scoring job.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipple.constants import BATCH_SIZES, FRAME_SIZE, NUM_OUTPUTS, NUM_POINTS, VALID
from stipple.functions import points
from stipple.functions.numbers import or_zero
from stipple.functions.paths import folder_of
from stipple.functions.points import PointColumns
from stipple.functions.quantiles import tail_quantiles
from stipple.operators import ordered
from stipple.operators.annotations import valid_annotations
from stipple.operators.batching import assign_ordered_batches
from stipple.operators.geometry import (
    explode_points,
    to_target_point,
    target_point,
    with_rotation,
)
from stipple.operators.registry import VERSION_KEY
from stipple.operators.skew import deduplicate, join_lookup

OUTPUT_KEY = ("batch_id", "slot")
PREVIEW_SIZE = 8


def deduplicate_outputs(model_outputs: DataFrame) -> DataFrame:
    """Deduplicate logged outputs that were delivered more than once. Supports streaming."""
    return deduplicate(model_outputs, OUTPUT_KEY)


def get_complete_outputs(model_outputs: DataFrame) -> DataFrame:
    """Return the deduplicated outputs that contain every point."""
    return deduplicate_outputs(
        model_outputs.filter(points.is_complete(F.col("raw_output")))
    )


def get_scored_outputs(model_outputs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Join complete outputs to valid annotations to produce scored rows."""
    valid_df = valid_annotations(annotations)
    return join_lookup(
        get_complete_outputs(model_outputs), valid_df, "annotation_id", OUTPUT_KEY
    )


@cache
def predicted_point() -> PointColumns:
    """Return the predicted point at ``point_no``, in centred coordinates."""
    return points.point_at(F.col("raw_output"), F.col("point_no"))


@cache
def _squared_error() -> Column:
    return points.squared_distance(predicted_point(), target_point())


@cache
def _pair_columns() -> tuple[Column, ...]:
    return (
        *points.to_frame_pixels(predicted_point()).named("pred"),
        *points.to_frame_pixels(target_point()).named("true"),
        (F.sqrt(_squared_error()) * FRAME_SIZE).alias("distance"),
    )


def pair_points(scored_df: DataFrame) -> DataFrame:
    """Explode to one row per point, with prediction, target and their distance in frame pixels."""
    paired_df = explode_points(scored_df).select("*", *_pair_columns())
    return paired_df.drop("raw_output", "coordinates", "box", "turn")


def to_source_points(scored_df: DataFrame) -> DataFrame:
    """Explode to one row per point, with the prediction in source image pixels."""
    points_df = explode_points(scored_df.withColumn("angle", -F.col("angle")))
    unrotated = points.rotate(predicted_point(), F.col("turn"))
    return points_df.select(
        "*", *points.to_source_pixels(unrotated, F.col("box")).named("source")
    )


def error_sums(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``n_samples`` and the total point ``squared_error`` and ``distance`` per group.

    Rows that lack an output or an annotation are counted in ``n_skipped`` instead.
    """
    is_first_point = F.col("point_no") == 0
    is_scored = F.col("_error").isNotNull()
    return (
        explode_points(scored_df)
        .withColumn("_error", _squared_error())
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_first_point & is_scored).alias("n_samples"),
            F.count_if(is_first_point & ~is_scored).alias("n_skipped"),
            F.sum("_error").alias("squared_error"),
            (F.sum(F.sqrt("_error")) * FRAME_SIZE).alias("distance"),
        )
    )


@cache
def _squared_errors() -> Column:
    def squared_error_at(point_no: Column) -> Column:
        target = to_target_point(points.point_at(F.col("coordinates"), point_no))
        return points.squared_distance(
            points.point_at(F.col("raw_output"), point_no), target
        )

    return F.transform(points.point_numbers(), squared_error_at)


def with_sample_errors(scored_df: DataFrame) -> DataFrame:
    """Add per-row ``error_sums`` metrics without an explode or a shuffle."""
    squared_error = F.aggregate(_squared_errors(), F.lit(0.0), lambda acc, x: acc + x)
    distance = F.aggregate(
        _squared_errors(), F.lit(0.0), lambda acc, x: acc + F.sqrt(x)
    )
    sums = {"squared_error": squared_error, "distance": distance * FRAME_SIZE}
    return (
        with_rotation(scored_df)
        .withColumns({"n_samples": F.lit(1), **sums})
        .drop("turn")
    )


def mse() -> Column:
    """Compute the mean squared error per centred coordinate from ``error_sums`` columns."""
    return F.try_divide("squared_error", F.col("n_samples") * NUM_OUTPUTS).alias("mse")


def mean_distance() -> Column:
    """Compute the mean distance per point, in frame pixels, from ``error_sums`` columns."""
    return F.try_divide("distance", F.col("n_samples") * NUM_POINTS).alias(
        "mean_distance"
    )


def logged_error_sums(
    outputs: DataFrame, annotations: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``error_sums`` for logged outputs that are already deduplicated.

    Outputs that are incomplete or have no valid annotation are counted as skipped.
    """
    raw_output = F.col("raw_output")
    masked_df = outputs.withColumn(
        "raw_output", F.when(points.is_complete(raw_output), raw_output)
    )
    valid_df = valid_annotations(annotations)
    return error_sums(
        join_lookup(masked_df, valid_df, "annotation_id", OUTPUT_KEY, "left"),
        group_cols,
    )


def validation_curve(
    sample_errors: DataFrame, key_col: str, batch_size: int = BATCH_SIZES[VALID]
) -> DataFrame:
    """Batch per-sample ``mse`` in key order; return each batch's ``loss`` and the running mean."""
    batches_df = (
        assign_ordered_batches(sample_errors, [key_col], batch_size)
        .groupBy("step")
        .agg(
            F.count("*").cast("int").alias("n_samples"),
            F.min(key_col).alias("first_id"),
            F.avg("mse").alias("loss"),
        )
    )
    measures = {"total": ordered.running_sum(F.col("loss"))}
    return (
        ordered.with_cumulative_measures(
            batches_df, (), ["step"], ordered.counter_blocks("step"), measures
        )
        .withColumn("running_loss", F.col("total") / F.col("step"))
        .drop("total")
    )


def point_errors(scored_df: DataFrame) -> DataFrame:
    """Compute the mean, RMS and maximum distance per model version and point."""
    distance = F.col("distance")
    return (
        pair_points(scored_df)
        .groupBy(*VERSION_KEY, "point_no")
        .agg(
            F.count("*").alias("n_points"),
            F.avg(distance).alias("mean_distance"),
            F.sqrt(F.avg(distance * distance)).alias("rms_distance"),
            F.max(distance).alias("max_distance"),
        )
    )


def error_quantiles(scored_df: DataFrame) -> DataFrame:
    """Compute the median, tail quantiles and maximum of point distances per model version."""
    return (
        pair_points(scored_df)
        .groupBy(*VERSION_KEY)
        .agg(
            F.count("*").alias("n_points"),
            *tail_quantiles("distance"),
            F.max("distance").alias("max_distance"),
        )
    )


def _error_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_samples", "squared_error")]


def folder_error_sums(scored_df: DataFrame) -> DataFrame:
    """Count samples and distinct images, and sum squared error, per model version and folder."""
    return (
        error_sums(scored_df, [*VERSION_KEY, "image_path"])
        .groupBy(*VERSION_KEY, folder_of(F.col("image_path")).alias("folder"))
        .agg(*_error_totals(), F.count("*").alias("n_pictures"))
    )


def errors_by_folder(folder_sums: DataFrame) -> DataFrame:
    """Compute folder MSE from ``folder_error_sums``, and its ratio to the version's overall MSE."""
    version_totals_df = folder_sums.groupBy(*VERSION_KEY).agg(*_error_totals())
    overall_df = version_totals_df.select(*VERSION_KEY, mse().alias("overall"))
    ratio = F.try_divide(mse(), "overall").alias("mse_ratio")
    return folder_sums.join(overall_df, list(VERSION_KEY)).select(
        *VERSION_KEY, "folder", "n_samples", "n_pictures", mse(), ratio
    )


def worst_predictions(scored_df: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return the ``limit`` logged samples with the highest MSE for each model version."""
    sample_cols = (*OUTPUT_KEY, "annotation_id", "image_path")
    errors_df = with_sample_errors(scored_df).select(*VERSION_KEY, *sample_cols, mse())
    worst_df = ordered.top_n_per_group(
        errors_df, VERSION_KEY, [F.desc("mse"), *OUTPUT_KEY], limit
    )
    return worst_df.select(*VERSION_KEY, "place", *sample_cols, "mse")


def preview_batches(
    model_outputs: DataFrame, annotations: DataFrame, limit: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the first slots of each model version's latest batch, including incomplete outputs."""
    latest_df = model_outputs.groupBy(*VERSION_KEY).agg(
        F.max(F.struct("scored_at", "batch_id"))["batch_id"].alias("batch_id")
    )
    slot_cols = (*VERSION_KEY, "slot", "batch_id", "annotation_id")
    slots_df = (
        model_outputs.select(
            *slot_cols, points.is_complete(F.col("raw_output")).alias("is_complete")
        )
        .distinct()
        .join(latest_df, latest_df.columns, "left_semi")
    )
    preview_df = ordered.top_n_per_group(slots_df, VERSION_KEY, ["slot"], limit)
    joined_df = preview_df.join(
        annotations.select("annotation_id", "image_path"), "annotation_id", "left"
    )
    return joined_df.select(*slot_cols, "image_path", "is_complete")


def sample_coverage(model_outputs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Compute each model version's sample count and the fraction of annotations covered.

    Samples are pre-aggregated per annotation before the join, which avoids skew from hot keys
    and gives an exact distinct count at no extra cost.
    """
    sample_counts_df = (
        model_outputs.select(*OUTPUT_KEY, *VERSION_KEY, "annotation_id")
        .distinct()
        .groupBy(*VERSION_KEY, "annotation_id")
        .count()
    )
    known_ids_df = annotations.select("annotation_id", F.lit(True).alias("known"))
    return (
        sample_counts_df.join(known_ids_df, "annotation_id", "left")
        .groupBy(*VERSION_KEY)
        .agg(
            or_zero(F.sum(F.when(F.col("known"), F.col("count")))).alias("n_draws"),
            F.count("known").alias("n_seen"),
        )
        .withColumn("n_annotations", annotations.agg(F.count("*")).scalar())
        .withColumn("coverage", F.try_divide("n_seen", "n_annotations"))
        .select(*VERSION_KEY, "n_draws", "n_annotations", "n_seen", "coverage")
    )
