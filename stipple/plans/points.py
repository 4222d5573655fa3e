"""Jobs that process annotated landmarks without reading any images."""

from pyspark.sql import DataFrame, SparkSession

from stipple.constants import MAX_ANGLE
from stipple.functions.points import center
from stipple.operators import batching, geometry
from stipple.operators.annotations import STORED_KEY
from stipple.plans import inputs


def normalize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each landmark to its bounding box, in both unit and centred coordinates."""
    unit_point = geometry.unit_point()
    return geometry.explode_points(
        inputs.read_valid_annotations(spark, data_dir)
    ).select(
        "annotation_id",
        "point_no",
        *unit_point.named("unit"),
        *center(unit_point).named("centred")
    )


def rotate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate landmarks by the minimum and maximum augmentation angles to match their crops."""
    with_angles = geometry.explode_angles(
        inputs.read_valid_annotations(spark, data_dir), (-MAX_ANGLE, MAX_ANGLE)
    )
    return geometry.explode_points(with_angles).select(
        "annotation_id", "angle", "point_no", *geometry.target_point().named("target")
    )


def keypoint_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's samples, landmarks, and landmarks rotated out of frame in epoch 1."""
    with_splits = batching.split_rows(
        inputs.read_valid_annotations(spark, data_dir), STORED_KEY
    )
    return geometry.summarize_splits(
        batching.draw_augmentation(with_splits, STORED_KEY)
    )


def points_out_of_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landmarks most often out of frame due to tight boxes and extreme rotations."""
    angles = (-MAX_ANGLE, 0, MAX_ANGLE)
    return geometry.points_out_of_frame(
        inputs.read_valid_annotations(spark, data_dir), angles
    )


def mean_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landmark's mean position and spread, as a baseline for model evaluation."""
    return geometry.mean_shape(inputs.read_valid_annotations(spark, data_dir))
