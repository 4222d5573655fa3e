"""Image processing on DataFrames.

An image is stored in the ``height``, ``width`` and ``pixels`` columns. ``map_images`` applies a
chain of transforms and computes the requested outputs in a single Arrow stage, so pixels are sent
to Python once and returned to the JVM only if requested.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from stipple.cluster import ship_package
from stipple.constants import FRAME_SIZE
from stipple.functions import raster
from stipple.functions.boxes import visible_span
from stipple.sources.packed_tensors import PACKED_COLUMN, pack
from stipple.sources.picture_files import decode_pictures

IMAGE_COLUMNS = ("height", "width", "pixels")
# Approximate size limit of a single binary value.
MAX_VALUE_BYTES = 2_147_000_000

# A small image can expand to 200 KB of floats and Python workers cannot spill, so each output
# batch is sized from the previous batch's bytes per row.
_BYTES_PER_BATCH = 2 << 20
_FIRST_BATCH_ROWS, _MAX_BATCH_ROWS = 8, 256
_FRAMES_PER_CALL = 32


class ImageTransform(NamedTuple):
    """``apply(image, *inputs)`` returns a new image; ``inputs`` are SQL expressions."""

    apply: Callable[..., np.ndarray]
    inputs: tuple[str, ...] = ()


class Output(NamedTuple):
    """``compute(image, *inputs)`` returns one value, or a tuple for a multi-column ``schema``."""

    schema: str
    compute: Callable[..., object]
    inputs: tuple[str, ...] = ()


class Prediction(NamedTuple):
    """``predict(frames)`` returns one row of the ``name`` column for each frame in a batch.

    An ``Output`` can reference that column in its inputs.
    """

    name: str
    predict: Callable[[np.ndarray], np.ndarray]


GREY = ImageTransform(raster.to_grey)
RESIZE = ImageTransform(raster.resize)
JITTER = ImageTransform(raster.jitter, ("brightness", "contrast", "brightness_first"))
ROTATE = ImageTransform(raster.rotate, ("angle",))
AUGMENT = (JITTER, ROTATE)
# Without a bounding box, the full image is resized to the model's input size.
FULL_IMAGE_TRANSFORMS = (GREY, RESIZE)

SIZE = Output("height int, width int", lambda image: image.shape[:2])
PIXELS = Output("pixels binary", lambda image: image.tobytes())
PIXEL_SUM = Output("pixel_sum bigint", raster.level_sum)
MEAN_LEVEL = Output("mean_level double", raster.mean_level)
# Standardized values as packed little-endian 32-bit floats. Parquet writes them several times
# faster than an array, and ``numpy.frombuffer`` reads them without a copy.
TENSOR = Output("tensor binary", lambda image: raster.standardize(image).tobytes())
# Compact encoding of a frame's ``TENSOR``, which ``OutputTable`` decodes on read.
PACKED_TENSOR = Output(f"{PACKED_COLUMN} binary", pack)

# Bounding box coordinates after ``_trim_to_box_rows`` has dropped the pixel rows above the box.
_TRIMMED_BOX = ("box.left", "least(box.top, 0)", "box.width", "box.height")


def _as_list_column(matrix: np.ndarray, indices: list[int], length: int) -> pa.Array:
    """Build a zero-copy list array with the matrix rows at ``indices`` and nulls elsewhere."""
    sizes = np.zeros(length + 1, np.int32)
    sizes[1:][indices] = matrix.shape[1]
    offsets = sizes.cumsum(dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=pa.array(sizes[1:] == 0)
    )


class _ImageBatchMapper:
    """Arrow mapper for ``map_images``. Expects passthrough columns followed by ``inputs``."""

    def __init__(
        self,
        transforms: Sequence[ImageTransform],
        outputs: Sequence[Output | Prediction],
        timed: bool,
    ):
        load = ImageTransform(
            lambda _, *args: raster.from_bytes(*args), ("pixels", "height", "width")
        )
        self._steps = [load, *transforms]
        self._predictions = [
            output for output in outputs if isinstance(output, Prediction)
        ]
        row_outputs = [output for output in outputs if isinstance(output, Output)]
        self._outputs = [
            (output, StructType.fromDDL(output.schema)) for output in row_outputs
        ]
        self._timed = timed
        self._trail: list[tuple[list, np.ndarray]] = []

        prediction_cols = [prediction.name for prediction in self._predictions]
        input_exprs = (
            expr
            for operation in (*self._steps, *row_outputs)
            for expr in operation.inputs
        )
        self.inputs = [expr for expr in input_exprs if expr not in prediction_cols]
        fields = [
            StructField(name, ArrayType(DoubleType())) for name in prediction_cols
        ]
        self.added = StructType(
            fields + [field for _, schema in self._outputs for field in schema]
        )
        if timed:
            self.added.add("elapsed_seconds", "double")

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self.added)
        batch_size = _FIRST_BATCH_ROWS
        max_batch_size = _FRAMES_PER_CALL if self._predictions else _MAX_BATCH_ROWS
        for batch in batches:
            n_passthrough = batch.num_columns - len(self.inputs)
            names = batch.column_names[:n_passthrough] + self.added.names
            while batch.num_rows:
                columns, batch = batch[:batch_size].columns, batch[batch_size:]
                values = zip(
                    *(column.to_pylist() for column in columns[n_passthrough:])
                )
                results = self._results([dict(zip(self.inputs, row)) for row in values])
                result_batch = pa.record_batch(results, schema=arrow_schema)
                yield pa.record_batch(
                    columns[:n_passthrough] + result_batch.columns, names=names
                )
                batch_size = min(
                    _BYTES_PER_BATCH * len(result_batch) // result_batch.nbytes + 1,
                    max_batch_size,
                )

    def _results(self, rows: list[dict[str, object]]) -> dict[str, Sequence]:
        """Compute the output columns, buffering images only when needed for batch inference."""
        elapsed_seconds = np.zeros(len(rows))
        results = {name: [None] * len(rows) for name in self.added.names}
        images = self._prepared(rows, elapsed_seconds)
        if self._predictions and (images := list(images)):
            start_time = time.perf_counter()
            indices, frames = map(list, zip(*images))
            frame_batch = np.stack(frames)
            for name, predict in self._predictions:
                predictions = np.asarray(predict(frame_batch), np.float64)
                results[name] = _as_list_column(predictions, indices, len(rows))
                for index, prediction in zip(indices, predictions):
                    rows[index][name] = prediction
            elapsed_seconds[indices] += (time.perf_counter() - start_time) / len(
                indices
            )
        for index, image in images:
            for output, schema in self._outputs:
                value = output.compute(
                    image, *(rows[index][expr] for expr in output.inputs)
                )
                for name, field_value in zip(
                    schema.names, value if len(schema) > 1 else [value]
                ):
                    results[name][index] = field_value
        return (
            {**results, "elapsed_seconds": elapsed_seconds} if self._timed else results
        )

    def _prepared(
        self, rows: list[dict[str, object]], elapsed_seconds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for index, row in enumerate(rows):
            start_time = time.perf_counter()
            image = None if row["pixels"] is None else self._after_steps(row)
            elapsed_seconds[index] = time.perf_counter() - start_time
            if image is not None:
                yield index, image

    def _after_steps(self, row: dict[str, object]) -> np.ndarray:
        """Apply the transforms, reusing cached results for the prefix shared with the previous row.

        A face exploded into several epochs or angles is therefore cropped and resized only once.
        """
        image = None
        for index, transform in enumerate(self._steps):
            args = [row[expr] for expr in transform.inputs]
            if index == len(self._trail) or self._trail[index][0] != args:
                self._trail[index:] = [(args, transform.apply(image, *args))]
            image = self._trail[index][1]
        return image


def map_images(
    pictures: DataFrame,
    transforms: Sequence[ImageTransform],
    outputs: Sequence[Output | Prediction],
    timed: bool = False,
) -> DataFrame:
    """Apply ``transforms`` to each image and replace the image columns with ``outputs``.

    Other columns pass through, and rows with null pixels get null outputs. ``timed`` adds
    ``elapsed_seconds``: the row's transform time plus its share of the batch inference time.
    Supports streaming.
    """
    ship_package(pictures.sparkSession)
    mapper = _ImageBatchMapper(transforms, outputs, timed)
    passthrough_fields = [
        field for field in pictures.schema if field.name not in IMAGE_COLUMNS
    ]
    input_exprs = (
        f"{expr} AS _input{index}" for index, expr in enumerate(mapper.inputs)
    )
    input_df = pictures.selectExpr("*", *input_exprs).drop(*IMAGE_COLUMNS)
    return input_df.mapInArrow(
        mapper, StructType(passthrough_fields + mapper.added.fields)
    )


@cache
def _trim_to_box_rows() -> dict[str, Column]:
    """Return expressions that drop pixel rows outside ``box`` to avoid sending them to Python."""
    first_row, n_rows = visible_span(
        F.col("box.top"), F.col("box.height"), F.col("height")
    )
    width, n_rows = F.col("width"), n_rows.cast("int")
    return {
        "pixels": F.substring("pixels", first_row * width + 1, n_rows * width),
        "height": n_rows,
    }


def map_faces(
    pictures: DataFrame,
    transforms: Sequence[ImageTransform],
    outputs: Sequence[Output | Prediction],
    timed: bool = False,
    size: int = FRAME_SIZE,
) -> DataFrame:
    """Run ``map_images`` on each row's ``box``, cropped and resized to the model's input size."""
    crop_and_resize = ImageTransform(
        partial(raster.resize_box, size=size), _TRIMMED_BOX
    )
    return map_images(
        pictures.withColumns(_trim_to_box_rows()),
        [crop_and_resize, *transforms],
        outputs,
        timed,
    )


def compact_faces(pictures: DataFrame) -> DataFrame:
    """Shrink each image before a shuffle to its face crop or resized frame, whichever is smaller.

    Resizing the result produces the same frame in both cases.
    """

    def crop_or_resize(
        image: np.ndarray, left: int, top: int, width: int, height: int
    ) -> np.ndarray:
        crop_fn = raster.crop if width * height <= FRAME_SIZE**2 else raster.resize_box
        return crop_fn(image, left, top, width, height)

    transform = ImageTransform(crop_or_resize, _TRIMMED_BOX)
    return map_images(
        pictures.withColumns(_trim_to_box_rows()), [transform], [SIZE, PIXELS]
    )


def crop_images(pictures: DataFrame, *extra: Output) -> DataFrame:
    """Crop each image to its ``box``, padding out-of-bounds areas with black.

    A crop larger than ``MAX_VALUE_BYTES`` keeps its row and dimensions but has null ``pixels``.
    Its ``extra`` outputs are computed from the in-bounds region only.
    """

    def crop_to_box(
        image: np.ndarray, left: int, top: int, width: int, height: int
    ) -> np.ndarray:
        crop_fn = (
            raster.crop if width * height <= MAX_VALUE_BYTES else raster.visible_part
        )
        return crop_fn(image, left, top, width, height)

    trimmed = pictures.withColumns(_trim_to_box_rows())
    crops = map_images(
        trimmed, [ImageTransform(crop_to_box, _TRIMMED_BOX)], [SIZE, PIXELS, *extra]
    )
    height = F.col("box.height")
    width = F.col("box.width")
    pixels_or_null = F.when(
        height.cast("long") * width <= MAX_VALUE_BYTES, F.col("pixels")
    )
    return crops.withColumns(
        {"height": height, "width": width, "pixels": pixels_or_null}
    )


def resize_images(
    pictures: DataFrame, *extra: Output, size: int = FRAME_SIZE
) -> DataFrame:
    """Resize each full image to a square, ignoring its aspect ratio."""
    return map_images(
        pictures,
        [ImageTransform(partial(raster.resize, size=size))],
        [SIZE, PIXELS, *extra],
    )


def jitter_images(pictures: DataFrame, *extra: Output) -> DataFrame:
    """Apply each row's ``brightness`` and ``contrast`` in the order set by ``brightness_first``."""
    return map_images(pictures, [JITTER], [SIZE, PIXELS, *extra])


def rotate_images(pictures: DataFrame, *extra: Output) -> DataFrame:
    """Rotate each image counterclockwise by its ``angle``, preserving its dimensions."""
    return map_images(pictures, [ROTATE], [SIZE, PIXELS, *extra])


def to_tensor(pictures: DataFrame, standardize: bool = True) -> DataFrame:
    """Replace ``pixels`` with flat float ``values`` in [-1, 1] if standardized, else [0, 1]."""
    scale_fn = raster.standardize if standardize else raster.to_unit
    values = Output("values array<float>", lambda image: scale_fn(image).ravel())
    return map_images(pictures, (), [SIZE, values])


def decode_images(image_files: DataFrame, *extra: Output) -> DataFrame:
    """Replace ``file_bytes`` with a greyscale image, or nulls and a ``fault`` for invalid files."""
    return map_images(
        decode_pictures(image_files, "fault"), [GREY], [SIZE, PIXELS, *extra]
    )


def as_image_rejects(invalid_files: DataFrame) -> DataFrame:
    """Project files with a ``fault`` onto the quarantine table schema."""
    return invalid_files.select(
        "image_path", "modified_at", F.col("fault").alias("reason")
    )
