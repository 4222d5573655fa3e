"""Model inference on images, labelled samples, uploads and requests."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import MAX_TASKS, get_output_dir, task_count
from stipple.constants import FRAME_SIZE, NUM_POINTS
from stipple.functions import points, raster
from stipple.functions.numbers import or_zero
from stipple.functions.weights import is_loadable
from stipple.models.base import Model, Scorer
from stipple.models.linear import linear_model
from stipple.operators import accuracy, monitoring, pixels
from stipple.operators.annotations import valid_annotations
from stipple.operators.geometry import with_target
from stipple.operators.pixels import Output, Prediction, ImageTransform
from stipple.operators.registry import VERSION_KEY
from stipple.operators.samples import readable_images
from stipple.operators.skew import (
    deduplicate,
    join_lookup,
    prefilter_by_keys,
    salted_join,
)
from stipple.operators.vectors import broadcast_model
from stipple.sources.literals import create_dataframe
from stipple.sources.outputs import OutputTable
from stipple.sources.picture_files import decode_pictures

RED, GREEN = (255, 0, 0), (0, 255, 0)

# Size limit for the weights evaluated in one pass over the samples. Larger registries need more.
MAX_BYTES_PER_PASS = 128 << 20

_SLOT_KEY = ("request_id", "slot")
_SLOTS_PER_TASK = 20_000
_MODEL_UNAVAILABLE_MESSAGE = "the model is not available"


def _raw_output(
    spark: SparkSession, model: Scorer, name: str = "raw_output"
) -> Prediction:
    bc_model = broadcast_model(spark, model, model.nbytes)
    return Prediction(name, lambda frames: bc_model.value(frames))


def apply_model(images: DataFrame, model: Scorer, timed: bool = False) -> DataFrame:
    """Replace each full image, greyscale or colour, with the model's ``raw_output``."""
    outputs = [_raw_output(images.sparkSession, model)]
    return pixels.map_images(images, pixels.FULL_IMAGE_TRANSFORMS, outputs, timed)


def score_samples(
    samples: DataFrame,
    model: Scorer,
    transforms: Sequence[ImageTransform] = (),
    timed: bool = False,
) -> DataFrame:
    """Apply ``transforms`` to each annotated face and score it, returning rows for ``accuracy``."""
    return pixels.map_faces(
        samples, transforms, [_raw_output(samples.sparkSession, model)], timed
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate redelivered uploads by ``upload_id``. Supports streaming DataFrames.

    Batch jobs apply this to their results, which are much smaller than the uploaded files.
    """
    return deduplicate(uploads.drop("received_at"), ["upload_id"])


def score_uploads_per_model(
    uploads: DataFrame, models: dict[str, Scorer | None]
) -> DataFrame:
    """Replace ``file_bytes`` with one response column per model, named after the model.

    A response holds either ``landmarks`` in frame pixels and ``elapsed_time_seconds`` (including
    decoding), or an ``error``. If a model is None, every upload gets an error so that clients still
    receive a response. Each file is decoded and preprocessed once for all models. Supports
    streaming DataFrames.
    """
    spark, scored = uploads.sparkSession, uploads
    outputs = [
        _raw_output(spark, model, name) for name, model in models.items() if model
    ]
    if outputs:
        decoded = decode_pictures(uploads, "decode_seconds")
        scored = pixels.map_images(
            decoded, pixels.FULL_IMAGE_TRANSFORMS, outputs, timed=True
        )

    def build_response(name: str) -> Column:
        if models[name] is None:
            output = F.lit(None).cast("array<double>")
            seconds = F.lit(0.0)
            error = _MODEL_UNAVAILABLE_MESSAGE
        else:
            output = F.col(name)
            seconds = F.col("decode_seconds") + F.col("elapsed_seconds")
            error = "the file is not a readable PNG or JPEG picture"
        return F.struct(
            points.unflatten_points(output, points.to_frame_pixels).alias("landmarks"),
            F.when(output.isNotNull(), seconds).alias("elapsed_time_seconds"),
            F.when(output.isNull(), error).alias("error"),
        ).alias(name)

    return scored.select(
        *uploads.drop("file_bytes").columns, *map(build_response, models)
    )


def score_uploads(uploads: DataFrame, model: Scorer | None) -> DataFrame:
    """Run ``score_uploads_per_model`` for a single model and flatten its response into columns."""
    scored = score_uploads_per_model(uploads, {"response": model})
    return scored.select("*", "response.*").drop("response")


def score_requests(
    requests: DataFrame, annotations: DataFrame, images: DataFrame, model: Scorer | None
) -> DataFrame:
    """Score requests and return one outcome for each.

    A request fails if there is no model or any of its slots cannot be scored. Only annotations and
    images referenced by the requests are shuffled. A request is never collected into one task:
    each slot is scored and timed in the partition that holds its image, and the request's
    ``elapsed_seconds`` is the sum of those times.
    """
    slots = requests.select(*_SLOT_KEY, "annotation_id", "received_at").distinct()
    if model is None:
        null_double = F.lit(None).cast("double")
        scored = slots.withColumns(
            {"distance": null_double, "elapsed_seconds": null_double}
        )
        error_message = F.lit(_MODEL_UNAVAILABLE_MESSAGE)
    else:
        num_rows = requests.count()
        requested_annotations = prefilter_by_keys(
            annotations, requests, ["annotation_id"], num_rows
        )
        requested_images = readable_images(
            prefilter_by_keys(images, requested_annotations, ["image_path"], num_rows)
        )
        slots = join_lookup(
            slots,
            valid_annotations(requested_annotations),
            "annotation_id",
            _SLOT_KEY,
            "left",
        )
        num_tasks = max(
            min(num_rows // _SLOTS_PER_TASK, MAX_TASKS), task_count(requests)
        )
        samples = salted_join(
            slots, requested_images, "image_path", _SLOT_KEY, "left", num_tasks
        )
        scored = accuracy.with_sample_errors(score_samples(samples, model, timed=True))
        error_message = F.format_string(
            "slot %s has no valid annotation with a readable picture", "first_bad_slot"
        )

    per_request = scored.groupBy("request_id").agg(
        F.count("*").alias("n_samples"),
        F.min(F.when(F.col("distance").isNull(), F.col("slot"))).alias(
            "first_bad_slot"
        ),
        F.sum("distance").alias("distance"),
        or_zero(F.sum("elapsed_seconds")).alias("elapsed_seconds"),
        F.max("received_at").alias("started_at"),
    )
    succeeded = F.col("first_bad_slot").isNull()
    end_micros = F.unix_micros("started_at") + (F.col("elapsed_seconds") * 1e6).cast(
        "long"
    )
    outcomes = per_request.select(
        "request_id",
        "started_at",
        F.timestamp_micros(end_micros).alias("ended_at"),
        "elapsed_seconds",
        succeeded.alias("succeeded"),
        F.when(succeeded, F.col("n_samples").cast("int")).alias("num_images"),
        F.when(succeeded, accuracy.mean_distance()).alias("mean_distance"),
        F.when(~succeeded, error_message).alias("error_message"),
    )
    return monitoring.with_outcome(outcomes)


def render_overlays(
    samples: DataFrame, model: Scorer, transforms: Sequence[ImageTransform] = ()
) -> DataFrame:
    """Apply ``transforms`` to each face and render it in RGB with its landmarks overlaid.

    Predictions are drawn in red, with the ground truth on top in green. Their centred coordinates
    are kept as ``raw_output`` and ``target``.
    """

    def draw_overlay(
        frame: np.ndarray, raw_output: np.ndarray, target: list[float]
    ) -> tuple:
        canvas = np.stack([frame] * 3, axis=-1)
        predicted_points, true_points = (
            (np.reshape(centred, (-1, 2)) + 0.5) * FRAME_SIZE
            for centred in (raw_output, target)
        )
        n_predicted = raster.draw_markers(canvas, predicted_points, RED)
        n_true = raster.draw_markers(canvas, true_points, GREEN)
        # Unmarked pixels are grey, so their red and green channels are equal.
        red, green = canvas[:, :, 0], canvas[:, :, 1]
        n_red = np.count_nonzero(red > green)
        n_green = np.count_nonzero(green > red)
        return *canvas.shape, canvas.tobytes(), n_true, n_predicted, n_green, n_red

    overlay = Output(
        "height int, width int, channels int, pixels binary, "
        "n_true_marks int, n_pred_marks int, n_green int, n_red int",
        draw_overlay,
        ("raw_output", "target"),
    )
    outputs = [_raw_output(samples.sparkSession, model), overlay, pixels.MEAN_LEVEL]
    return pixels.map_faces(with_target(samples, "double"), transforms, outputs).drop(
        "box"
    )


def _iter_model_groups(
    registry: DataFrame, max_bytes: int
) -> Iterator[dict[tuple[str, int], Model]]:
    """Yield loadable model versions in size-bounded groups: at least one, possibly empty."""
    models, group_bytes = {}, 0
    loadable = registry.filter(is_loadable(F.col("weights"))).select(
        *VERSION_KEY, "weights"
    )
    for name, version, weights in loadable.toLocalIterator():
        if group_bytes >= max_bytes:
            yield models
            models, group_bytes = {}, 0
        models[name, version] = linear_model(weights)
        group_bytes += models[name, version].nbytes
    yield models


def _evaluate_model_group(
    samples: DataFrame, models: dict[tuple[str, int], Model]
) -> tuple[DataFrame, Broadcast]:
    spark = samples.sparkSession
    model_list = list(models.values())
    bc_models = broadcast_model(
        spark, model_list, sum(model.nbytes for model in model_list)
    )

    def compute_errors(
        frame: np.ndarray, target: list[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = {
            network: network.encode(frame)
            for network in {m.network for m in bc_models.value}
        }
        outputs = [
            m.network.predict(m.weights, inputs[m.network]) for m in bc_models.value
        ]
        residuals = np.reshape(outputs, (-1, NUM_POINTS, 2)) - np.reshape(
            target, (NUM_POINTS, 2)
        )
        squared_distances = np.einsum("mpa,mpa->mp", residuals, residuals)
        return (
            squared_distances.sum(axis=1),
            np.sqrt(squared_distances).sum(axis=1) * FRAME_SIZE,
        )

    errors = Output(
        "squared_error array<double>, distance array<double>",
        compute_errors,
        ("target",),
    )
    error_sums = (
        pixels.map_faces(with_target(samples, "double"), (), [errors])
        .select(
            F.posexplode(F.arrays_zip("squared_error", "distance")).alias(
                "model_no", "of"
            )
        )
        .groupBy("model_no")
        .agg(
            F.count("*").alias("n_samples"),
            *(
                F.sum(f"of.{name}").alias(name)
                for name in ("squared_error", "distance")
            ),
        )
    )
    versions = create_dataframe(
        spark,
        [
            (i, *key, model.network.grid)
            for i, (key, model) in enumerate(models.items())
        ],
        "model_no int, model_name string, model_version int, grid_size int",
    )
    metrics = versions.join(error_sums, "model_no", "left").select(
        *VERSION_KEY,
        "grid_size",
        or_zero("n_samples").alias("n_samples"),
        accuracy.mse(),
        accuracy.mean_distance(),
    )
    return metrics, bc_models


def compare_models(
    samples: DataFrame,
    registry: DataFrame,
    max_bytes_per_pass: int = MAX_BYTES_PER_PASS,
) -> DataFrame:
    """Compute error metrics for every loadable model version in the registry.

    Each pass preprocesses every face once for a group of models. Its results are written and its
    broadcast is destroyed before the next group is broadcast.
    """
    spark, saved_metrics = samples.sparkSession, []
    model_groups = _iter_model_groups(registry, max_bytes_per_pass)
    metrics, bc_models = _evaluate_model_group(samples, next(model_groups))
    for models in model_groups:
        saved_metrics.append(
            OutputTable(spark, get_output_dir(spark, "compared")).replace(metrics)
        )
        bc_models.destroy()
        metrics, bc_models = _evaluate_model_group(samples, models)
    return reduce(DataFrame.union, saved_metrics, metrics)
