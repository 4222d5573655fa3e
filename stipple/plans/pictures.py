"""Jobs that apply one image transform to a whole table and add statistics for validation."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.constants import MAX_ANGLE
from stipple.functions import raster
from stipple.functions.boxes import count_padding_pixels
from stipple.functions.pictures import tensor_rows
from stipple.operators import pixels
from stipple.operators.geometry import explode_angles
from stipple.operators.pixels import Output
from stipple.plans import inputs

# Setting 1 brightens and then lowers contrast; setting 2 raises contrast and then darkens.
JITTER_SETTINGS = (
    {"setting": 1, "brightness": 1.25, "contrast": 0.75, "brightness_first": True},
    {"setting": 2, "brightness": 0.75, "contrast": 1.25, "brightness_first": False},
)


def crop_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each annotation's bounding box from its image, zero-padding out-of-bounds pixels."""
    n_padded = count_padding_pixels(F.col("box"), F.col("height"), F.col("width"))
    annotated_images = inputs.read_annotations_with_images(spark, data_dir).select(
        "annotation_id", "box", *pixels.IMAGE_COLUMNS, n_padded.alias("n_padded")
    )
    return pixels.crop_images(annotated_images, pixels.PIXEL_SUM).select(
        "annotation_id", *pixels.IMAGE_COLUMNS, "pixel_sum", "n_padded"
    )


def resize_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each face crop to the model's square input frame, ignoring aspect ratio."""
    annotated_images = inputs.read_annotations_with_images(spark, data_dir).drop(
        "image_path", "coordinates"
    )
    level_spread = Output("level_spread double", raster.level_spread)
    outputs = [pixels.PIXELS, pixels.MEAN_LEVEL, level_spread]
    return pixels.map_faces(annotated_images, (), outputs).drop("box")


def jitter_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each image's brightness and contrast once per entry in ``JITTER_SETTINGS``."""
    settings = [
        F.struct(*(F.lit(value).alias(name) for name, value in setting.items()))
        for setting in JITTER_SETTINGS
    ]
    images = inputs.load_images(spark, data_dir).select(
        "*", F.inline(F.array(*settings))
    )
    n_white = Output("n_white bigint", lambda image: np.count_nonzero(image == 255))
    return pixels.jitter_images(images, pixels.PIXEL_SUM, n_white).select(
        "image_path", "setting", "pixels", "pixel_sum", "n_white"
    )


def rotate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate each image by the minimum and maximum augmentation angles, preserving its size."""

    def compute_top_left_mean(image: np.ndarray) -> float | None:
        height, width = image.shape
        return raster.mean_level(image[: height // 2, : width // 2])

    images = explode_angles(
        inputs.load_images(spark, data_dir), (-MAX_ANGLE, MAX_ANGLE)
    )
    stats = (pixels.MEAN_LEVEL, Output("corner_level double", compute_top_left_mean))
    return pixels.rotate_images(images, *stats).drop("height", "width")


def standardize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each image to floats in [-1, 1], returning one output row per pixel row."""
    rows = tensor_rows(F.col("values"), F.col("height"), F.col("width"))
    return (
        pixels.to_tensor(inputs.load_images(spark, data_dir))
        .select("image_path", F.posexplode(rows).alias("row_no", "row_values"))
        .withColumn("min_value", F.array_min("row_values"))
        .withColumn("max_value", F.array_max("row_values"))
    )
