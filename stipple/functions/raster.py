"""NumPy operations on a single 8-bit image, for use inside Spark tasks.

A greyscale image is a ``uint8`` array of shape (height, width). Every step quantizes back to
integers, so a chain of steps gives the same pixels whether fused in one task or run as separate
jobs.
"""

import math
from functools import lru_cache

import numpy as np

from stipple.constants import FRAME_SIZE

# ITU-R BT.601 luma weights of red, green and blue, in thousandths.
LUMA = np.array([299, 587, 114], np.int32)

_LEVELS = np.arange(256, dtype=np.float64)

# Rotate in strips so that intermediate arrays fit in the CPU cache.
_PIXELS_PER_STRIP = 10_240


def from_bytes(pixels: bytes, height: int, width: int) -> np.ndarray:
    """View row-major bytes as an image array; colour images get a third axis for channels."""
    values = np.frombuffer(pixels, np.uint8)
    return values.reshape(
        (height, width) if values.size == height * width else (height, width, 3)
    )


def level_sum(picture: np.ndarray) -> int:
    """Return the exact sum of all pixel values."""
    fits_32_bits = picture.size <= 1 << 24
    return int(picture.sum(dtype=np.uint32 if fits_32_bits else np.uint64))


def mean_level(picture: np.ndarray) -> float | None:
    """Return the mean pixel value, or None for an empty image."""
    return level_sum(picture) / picture.size if picture.size else None


def level_spread(picture: np.ndarray) -> float:
    """Return the population standard deviation of pixel values; exactly 0 for a constant image."""
    sum_of_squares = int(np.square(picture, dtype=np.uint16).sum(dtype=np.uint64))
    return (
        math.sqrt(picture.size * sum_of_squares - level_sum(picture) ** 2)
        / picture.size
    )


def channel_means(picture: np.ndarray) -> tuple[float, float, float]:
    """Return the mean of each RGB channel; a greyscale image's mean is used for all three."""
    if picture.ndim == 2:
        return (mean_level(picture),) * 3
    return tuple(mean_level(picture[:, :, channel]) for channel in range(3))


def to_grey(picture: np.ndarray) -> np.ndarray:
    """Convert a colour image to greyscale using rounded luma; greyscale input is unchanged."""
    if picture.ndim == 2:
        return picture
    luma = sum(picture[:, :, channel] * weight for channel, weight in enumerate(LUMA))
    return ((luma + 500) // 1000).astype(np.uint8)


def overlap_slices(start: int, length: int, limit: int) -> tuple[slice, slice]:
    """Intersect ``[start, start + length)`` with an image axis of ``limit`` pixels.

    The first slice is in image coordinates and the second in box coordinates.
    """
    clipped_start = max(start, 0)
    clipped_end = min(start + length, limit)
    if clipped_start >= clipped_end:
        return slice(0, 0), slice(0, 0)
    return slice(clipped_start, clipped_end), slice(
        clipped_start - start, clipped_end - start
    )


def visible_part(
    picture: np.ndarray, left: int, top: int, width: int, height: int
) -> np.ndarray:
    """Return the region of an image inside a box, without padding."""
    rows, _ = overlap_slices(top, height, picture.shape[0])
    columns, _ = overlap_slices(left, width, picture.shape[1])
    return picture[rows, columns]


def crop(
    picture: np.ndarray, left: int, top: int, width: int, height: int
) -> np.ndarray:
    """Crop an image to a box, padding out-of-bounds pixels with black."""
    rows, box_rows = overlap_slices(top, height, picture.shape[0])
    columns, box_columns = overlap_slices(left, width, picture.shape[1])
    cropped = np.zeros((height, width), np.uint8)
    cropped[box_rows, box_columns] = picture[rows, columns]
    return cropped


@lru_cache(maxsize=128)
def _triangle_filter(
    length: int, visible: range, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``visible`` pixels' weights and a normalizer for each of ``size`` outputs.

    Positions are scaled by ``2 * size``, which makes every weight an integer and keeps rounding
    ties exact. Each normalizer includes the zero padding and is computed as two arithmetic
    series, so a box far larger than its image costs no more than the image itself.
    """
    step, radius = 2 * size, 2 * max(length, size)
    centres = (2 * np.arange(size) + 1) * length - size

    def sum_weights(first, last):
        endpoint_sum = (
            2 * radius - abs(step * first - centres) - abs(step * last - centres)
        )
        return np.maximum(last - first + 1, 0) * (endpoint_sum / 2)

    peak = centres // step
    left_sum = sum_weights(np.maximum((centres - radius) // step + 1, 0), peak)
    right_sum = sum_weights(
        peak + 1, np.minimum((centres + radius) // step, length - 1)
    )
    positions = step * np.arange(visible.start, visible.stop)
    weights = np.maximum(radius - abs(positions - centres[:, None]), 0)
    weight_sums = (left_sum + right_sum)[:, None]
    exact_dtype = np.float32 if weight_sums.max() < 1 << 14 else np.float64
    return weights.astype(exact_dtype), weight_sums.astype(exact_dtype)


def _resample_rows(
    values: np.ndarray, length: int, visible: slice, size: int
) -> np.ndarray:
    weights, weight_sums = _triangle_filter(
        length, range(visible.start, visible.stop), size
    )
    means = weights @ values.astype(weights.dtype)
    means /= weight_sums
    means += 0.5
    return means.astype(np.uint8)


def resize_box(
    picture: np.ndarray,
    left: int,
    top: int,
    width: int,
    height: int,
    size: int = FRAME_SIZE,
) -> np.ndarray:
    """Crop and resize to a square: bilinear, antialiased when downsampling, width first."""
    rows, box_rows = overlap_slices(top, height, picture.shape[0])
    columns, box_columns = overlap_slices(left, width, picture.shape[1])
    horizontal_pass = _resample_rows(
        picture[rows, columns].T, width, box_columns, size
    ).T
    return _resample_rows(horizontal_pass, height, box_rows, size)


def resize(picture: np.ndarray, size: int = FRAME_SIZE) -> np.ndarray:
    """Resize a whole image to a square, ignoring its aspect ratio."""
    height, width = picture.shape
    return resize_box(picture, 0, 0, width, height, size)


def _scale_intensity(picture: np.ndarray, pivot: int, factor: float) -> np.ndarray:
    if factor == 1:
        return picture
    lookup_table = np.clip(pivot + factor * (_LEVELS - pivot), 0, 255).astype(np.uint8)
    return from_bytes(
        picture.tobytes().translate(lookup_table.tobytes()), *picture.shape
    )


def adjust_brightness(picture: np.ndarray, factor: float) -> np.ndarray:
    """Multiply pixel values by ``factor``; results are clipped and truncated."""
    return _scale_intensity(picture, 0, factor)


def adjust_contrast(picture: np.ndarray, factor: float) -> np.ndarray:
    """Scale pixel values around the image's rounded mean; results are clipped and truncated."""
    rounded_mean = (2 * level_sum(picture) + picture.size) // (2 * picture.size)
    return _scale_intensity(picture, rounded_mean, factor)


def jitter(
    picture: np.ndarray, brightness: float, contrast: float, brightness_first: bool
) -> np.ndarray:
    """Adjust brightness and contrast in the given order."""
    if brightness_first:
        return adjust_contrast(adjust_brightness(picture, brightness), contrast)
    return adjust_brightness(adjust_contrast(picture, contrast), brightness)


def _lerp(low: np.ndarray, high: np.ndarray, weight: np.ndarray) -> np.ndarray:
    high -= low
    high *= weight
    high += low
    return high


def _interpolate(padded: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Bilinearly sample a zero-padded image; modifies ``x`` and ``y`` in place."""
    rows, stride = padded.shape
    flat = padded.ravel()
    column = np.floor(x.clip(0, stride - 2, out=x))
    row = np.floor(y.clip(0, rows - 2, out=y))
    x -= column
    y -= row
    top_left_index = (row * stride + column).astype(np.intp)
    top_left, top_right, bottom_left, bottom_right = (
        flat[offset:].take(top_left_index, mode="clip")
        for offset in (0, 1, stride, stride + 1)
    )
    return _lerp(_lerp(top_left, top_right, x), _lerp(bottom_left, bottom_right, x), y)


def rotate(picture: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate an image anticlockwise about its centre pixel; bilinear, with black fill."""
    if not degrees:
        return picture
    height, width = picture.shape
    dtype = np.float32 if (height + 3) * (width + 3) < 1 << 24 else np.float64
    padded = np.zeros((height + 3, width + 3), dtype)
    padded[1:-2, 1:-2] = picture

    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    dx = np.arange(width) - width // 2
    dy = np.arange(height, dtype=dtype)[:, None] - height // 2
    x = (dx * cos + width // 2 + 1).astype(dtype)
    y = (dx * sin + height // 2 + 1).astype(dtype)
    rotated = np.empty_like(picture)
    rows_per_strip = max(_PIXELS_PER_STRIP // width, 1)
    for strip in (
        slice(top, top + rows_per_strip) for top in range(0, height, rows_per_strip)
    ):
        rotated[strip] = (
            _interpolate(padded, x - dy[strip] * sin, y + dy[strip] * cos) + 0.5
        )
    return rotated


def to_unit(picture: np.ndarray) -> np.ndarray:
    """Scale pixel values to float32 in [0, 1]."""
    return picture.astype(np.float32) / np.float32(255)


def standardize(picture: np.ndarray) -> np.ndarray:
    """Scale pixel values to float32 in [-1, 1], the range that models expect."""
    return (to_unit(picture) - np.float32(0.5)) / np.float32(0.5)


def cell_means(frames: np.ndarray, grid: int) -> np.ndarray:
    """Average-pool a frame or batch over a square grid; output is standardized and row-major."""
    *batch_dims, _, size = frames.shape
    side = size // grid
    strips = frames.reshape(-1, side, size).sum(
        axis=1, dtype=np.uint16 if side <= 257 else None
    )
    return (
        strips.reshape(*batch_dims, grid * grid, side).sum(axis=-1)
        / (side * side * 127.5)
        - 1
    )


def draw_markers(
    canvas: np.ndarray, points: np.ndarray, colour: tuple[int, int, int]
) -> int:
    """Draw a 3x3 marker on a colour image at each in-bounds (x, y); return the number drawn."""
    height, width, _ = canvas.shape
    visible_points = points[((points >= 0) & (points < (width, height))).all(axis=1)]
    x, y = np.floor(visible_points + 0.5).astype(np.intp).T
    offsets = np.arange(-1, 2)
    rows = (y[:, None, None] + offsets[:, None]).clip(0, height - 1)
    columns = (x[:, None, None] + offsets).clip(0, width - 1)
    canvas[rows, columns] = colour
    return len(visible_points)
