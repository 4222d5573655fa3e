"""Join annotations with images and build samples and batches from the result."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from stipple.cluster import repartition_small_input, task_count, round_up_to_cores
from stipple.constants import SEED
from stipple.functions import raster
from stipple.functions.boxes import count_padding_pixels
from stipple.functions.numbers import or_zero
from stipple.functions.paths import folder_of
from stipple.functions.pictures import is_readable
from stipple.operators import pixels
from stipple.operators.annotations import STORED_KEY, validate_annotations
from stipple.operators.batching import draw_augmentation, regroup_by_step
from stipple.operators.geometry import with_target
from stipple.operators.ordered import (
    with_cumulative_measures,
    range_blocks,
    running_min,
)
from stipple.operators.pixels import Output
from stipple.operators.skew import join_lookup, salted_join
from stipple.sources.picture_files import decode_pictures

_BATCH_SCHEMA = """
    step int, n_samples int, channels int, height int, width int,
    pixels binary, targets array<array<array<float>>>
"""


def readable_images(images: DataFrame) -> DataFrame:
    """Filter an image table to rows that contain a complete image."""
    return images.where(is_readable()).select("image_path", *pixels.IMAGE_COLUMNS)


def usable_annotations(
    annotations: DataFrame, images: DataFrame, key: Sequence[str] = STORED_KEY
) -> DataFrame:
    """Return the annotations that have a readable image, without shuffling pixel data."""
    return join_lookup(
        annotations, readable_images(images).select("image_path"), "image_path", key
    )


def join_images(
    annotations: DataFrame,
    images: DataFrame,
    key: Sequence[str] = STORED_KEY,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each annotation to its image, dropping annotations without a readable one.

    The result is evenly partitioned for image processing, even when many annotations share one
    image. See ``salted_join`` for ``census``.
    """
    valid_images = readable_images(images)
    num_tasks = round_up_to_cores(images.sparkSession, task_count(annotations, images))
    return salted_join(
        annotations, valid_images, "image_path", key, tasks=num_tasks, census=census
    )


def measure_images(images: DataFrame, *outputs: Output) -> DataFrame:
    """Replace each image with a ``readable`` flag and, if readable, its size and ``outputs``."""
    flagged = images.withColumns(
        {"readable": is_readable(), "pixels": F.when(is_readable(), F.col("pixels"))}
    )
    return pixels.map_images(
        repartition_small_input(flagged, "image_path"), (), [pixels.SIZE, *outputs]
    )


def _image_status() -> Column:
    readable = F.col("readable")
    return (
        F.when(readable, "readable").when(~readable, "unreadable").otherwise("missing")
    )


def with_image_stats(
    annotations: DataFrame, images: DataFrame, key: Sequence[str] = STORED_KEY
) -> DataFrame:
    """Add the ``status`` of each annotation's image and, if readable, its size and pixel sum.

    Statistics are computed once per image before the join, so the join carries no pixel data.
    """
    stats = measure_images(
        images.select("image_path", *pixels.IMAGE_COLUMNS), pixels.PIXEL_SUM
    )
    joined = join_lookup(annotations, stats, "image_path", key, "left")
    return joined.withColumn("status", _image_status()).drop("readable")


def substitute_unreadable(
    df: DataFrame,
    readable: Column,
    key: Sequence[str],
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``source``, a struct of the ``key`` and ``value_cols`` columns of the row to use.

    A readable row is its own source. An unreadable row uses the next readable row of its group in
    key order, wrapping around at the end. ``source`` is null if the group has no readable row.
    """
    next_readable = running_min(F.when(readable, F.struct(*key, *value_cols)))
    blocks = range_blocks(df, *key)
    filled = with_cumulative_measures(
        df,
        group_cols,
        key,
        blocks,
        {"source": next_readable},
        backwards=True,
        with_totals=True,
    )
    return filled.withColumn("source", F.coalesce("source", "source_total")).drop(
        "source_total"
    )


def dataset_summary(annotations: DataFrame, images: DataFrame) -> DataFrame:
    """Count annotations and images per folder, breaking unusable ones down by reason."""
    image_info = images.select(
        "image_path", "height", "width", is_readable().alias("readable")
    )
    validated = validate_annotations(annotations).select(
        *STORED_KEY, "image_path", "box", "reason"
    )
    status = F.when(F.col("reason").isNotNull(), "invalid").otherwise(_image_status())
    is_out_of_bounds = (
        count_padding_pixels(F.col("box"), F.col("height"), F.col("width")) > 0
    )
    conditions = {
        "n_annotations": F.lit(True),
        "n_invalid": status == "invalid",
        "n_missing": status == "missing",
        "n_unreadable": status == "unreadable",
        "n_usable": status == "readable",
        "n_overhanging": (status == "readable") & is_out_of_bounds,
    }
    per_annotation = join_lookup(
        validated, image_info, "image_path", STORED_KEY, "left"
    ).select(
        "image_path",
        *(condition.cast("int").alias(name) for name, condition in conditions.items())
    )
    per_image = images.select("image_path", F.lit(1).alias("n_pictures"))
    totals = [or_zero(F.sum(name)).alias(name) for name in (*conditions, "n_pictures")]
    return (
        per_annotation.unionByName(per_image, allowMissingColumns=True)
        .groupBy("image_path")
        .agg(*totals)
        .groupBy(folder_of(F.col("image_path")).alias("folder"))
        .agg(*totals, F.count_if(F.col("n_annotations") == 0).alias("n_unannotated"))
    )


def skipped_annotations(
    annotations: DataFrame, images: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the annotations that produced no sample, with a ``reason``. Reads no pixel data."""
    validated = validate_annotations(annotations).select(
        *STORED_KEY, "image_path", "reason"
    )
    skipped = validated.join(samples.select(*STORED_KEY), list(STORED_KEY), "left_anti")
    stored_images = images.select(
        "image_path", F.lit("unreadable_picture").alias("_fault")
    )
    reason = F.coalesce("reason", "_fault", F.lit("missing_picture"))
    return join_lookup(skipped, stored_images, "image_path", STORED_KEY, "left").select(
        *STORED_KEY, "image_path", reason.alias("reason")
    )


def prepare_samples(
    annotated_images: DataFrame,
    outputs: Sequence[Output] = (pixels.TENSOR,),
    augment: bool = False,
    key: Sequence[str] = STORED_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Convert ``join_images`` rows to samples with the frame's ``outputs`` and a ``target``.

    With ``augment``, the frame is jittered and rotated, and the target is rotated to match. The
    sampled augmentation parameters are kept as columns.
    """
    if augment:
        annotated_images = draw_augmentation(annotated_images, key, seed)
    frames = pixels.map_faces(
        with_target(annotated_images), pixels.AUGMENT if augment else (), outputs
    )
    return frames.drop("box")


def prepare_uploads(
    uploads: DataFrame, outputs: Sequence[Output] = (pixels.TENSOR,)
) -> DataFrame:
    """Replace ``file_bytes`` with ``outputs`` of the full image as a frame; null if unreadable."""
    return pixels.map_images(
        decode_pictures(uploads), pixels.FULL_IMAGE_TRANSFORMS, outputs
    )


def _stack_batch(step: int, batch: pa.Table) -> dict[str, pa.Array]:
    """Collate a batch of faces into the columns of a single row."""
    faces = batch.select(["pixels", "height", "width"]).to_pylist()
    frames = np.stack([raster.resize(raster.from_bytes(**face)) for face in faces])[
        :, None
    ]
    xy_pairs = pa.FixedSizeListArray.from_arrays(
        batch["target"].combine_chunks().flatten(), 2
    )
    lists = {
        "targets": pa.FixedSizeListArray.from_arrays(
            xy_pairs, len(xy_pairs) // len(batch)
        ),
        "keys": batch["key"].combine_chunks(),
    }
    dims = dict(zip(("n_samples", "channels", "height", "width"), frames.shape))
    scalars = {"step": step, **dims, "pixels": frames.tobytes()}
    return {
        **{name: pa.array([value]) for name, value in scalars.items()},
        **{
            name: pa.ListArray.from_arrays([0, len(batch)], items)
            for name, items in lists.items()
        },
    }


def stack_batches(
    annotated_images: DataFrame, key: Sequence[str] = STORED_KEY
) -> DataFrame:
    """Collate samples into one row per ``step``, with keys, frames and targets in ``slot`` order.

    ``pixels`` has NCHW layout (sample, channel, row, column). It holds 8-bit intensities, which
    take a quarter of the space of the floats produced by ``raster.standardize``.
    """
    faces = (
        pixels.compact_faces(with_target(annotated_images))
        .select(
            "step", "slot", F.struct(*key).alias("key"), "target", *pixels.IMAGE_COLUMNS
        )
        .repartitionById(task_count(annotated_images), "step")
        .sortWithinPartitions("step", "slot")
    )
    schema = StructType.fromDDL(_BATCH_SCHEMA).add(
        "keys", ArrayType(faces.schema["key"].dataType)
    )
    arrow_schema = to_arrow_schema(schema)

    def collate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for step, batch in regroup_by_step(batches):
            yield pa.record_batch(_stack_batch(step, batch)).cast(arrow_schema)

    return faces.mapInArrow(collate_partition, schema)
