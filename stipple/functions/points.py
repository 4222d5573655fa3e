"""Keypoint geometry. ``x`` increases rightwards and ``y`` downwards; values are never clipped.

Points use one of four coordinate spaces:

* source: pixels of the original image;
* unit: relative to the bounding box, from 0 to 1 inside it;
* centred: unit minus 0.5, used for model targets and predictions;
* frame: pixels of the resized crop.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stipple.constants import FRAME_SIZE, NUM_OUTPUTS, NUM_POINTS
from stipple.functions.numbers import all_finite


class PointColumns(NamedTuple):
    """A point's x and y coordinates as double columns."""

    x: Column
    y: Column

    def named(self, prefix: str) -> tuple[Column, Column]:
        """Alias the coordinates as ``<prefix>_x`` and ``<prefix>_y``."""
        return self.x.alias(f"{prefix}_x"), self.y.alias(f"{prefix}_y")


def point_at(coordinates: Column, point_no: Column | int = 0) -> PointColumns:
    """Extract one point from a flat [x0, y0, x1, y1, ...] array, cast to double."""
    x = F.get(coordinates, 2 * point_no)
    y = F.get(coordinates, 2 * point_no + 1)
    return PointColumns(x.cast("double"), y.cast("double"))


def normalize(point: PointColumns, box: Column) -> PointColumns:
    """Convert a point from source space to unit space."""
    return PointColumns(
        (point.x - box["left"]) / box["width"], (point.y - box["top"]) / box["height"]
    )


def center(point: PointColumns) -> PointColumns:
    """Convert a point from unit space to centred space."""
    return PointColumns(point.x - 0.5, point.y - 0.5)


def to_frame_pixels(point: PointColumns, size: int = FRAME_SIZE) -> PointColumns:
    """Convert a point from centred space to frame space."""
    return PointColumns((point.x + 0.5) * size, (point.y + 0.5) * size)


def to_source_pixels(point: PointColumns, box: Column) -> PointColumns:
    """Convert a point from centred space back to source space."""
    return PointColumns(
        box["left"] + box["width"] * (point.x + 0.5),
        box["top"] + box["height"] * (point.y + 0.5),
    )


def rotation_from_degrees(degrees: Column) -> Column:
    """Convert an angle to a struct of ``cos`` and ``sin``; null means no rotation.

    Add it as a column before exploding points so that it is computed once per row.
    """
    radians = F.radians(F.coalesce(degrees.cast("double"), F.lit(0.0)))
    return F.struct(F.cos(radians).alias("cos"), F.sin(radians).alias("sin"))


def rotate(point: PointColumns, rotation: Column) -> PointColumns:
    """Rotate a centred point anticlockwise on screen, matching ``raster.rotate``."""
    cos, sin = rotation["cos"], rotation["sin"]
    return PointColumns(point.x * cos + point.y * sin, point.y * cos - point.x * sin)


def squared_distance(a: PointColumns, b: PointColumns) -> Column:
    """Return the squared Euclidean distance between two points."""
    dx, dy = a.x - b.x, a.y - b.y
    return dx * dx + dy * dy


def chebyshev_norm(point: PointColumns) -> Column:
    """Return ``max(|x|, |y|)`` of a centred point; above 0.5 it is outside the frame."""
    return F.greatest(F.abs(point.x), F.abs(point.y))


def flatten_points(points: Column) -> Column:
    """Flatten an array of [x, y] pairs to [x0, y0, x1, y1, ...]."""
    return F.flatten(points)


def unflatten_points(
    coordinates: Column,
    transform: Callable[[PointColumns], PointColumns] = PointColumns._make,
    num_points: int = NUM_POINTS,
) -> Column:
    """Reshape a flat array into [x, y] pairs, applying ``transform`` to each; null stays null."""
    indices = F.when(coordinates.isNotNull(), point_numbers(num_points))
    return F.transform(
        indices, lambda index: F.array(*transform(point_at(coordinates, index)))
    )


@cache
def point_numbers(num_points: int = NUM_POINTS) -> Column:
    """Return a constant array of zero-based point indices."""
    return F.sequence(F.lit(0), F.lit(num_points - 1))


def explode_points(num_points: int = NUM_POINTS) -> Column:
    """Generate one row per ``point_no``, for use with ``point_at``.

    Exploding a constant keeps Catalyst from copying the expression behind a computed array
    into an inferred filter, and keeps the per-point arithmetic within whole-stage codegen.
    """
    return F.explode(point_numbers(num_points)).alias("point_no")


def is_complete(coordinates: Column) -> Column:
    """Check whether a flat array has exactly one finite x and y for every point; never null."""
    return F.array_size(coordinates).eqNullSafe(NUM_OUTPUTS) & all_finite(coordinates)


def first_point(coordinates: Column) -> tuple[Column, Column]:
    """Extract point 0 of a flat array as ``first_x`` and ``first_y``, without casting."""
    return PointColumns(F.get(coordinates, 0), F.get(coordinates, 1)).named("first")


def centroid(points: Column) -> PointColumns:
    """Return the centroid of an array of [x, y] pairs."""

    def mean_along(axis: int) -> Column:
        total = F.aggregate(points, F.lit(0.0), lambda acc, point: acc + point[axis])
        return F.try_divide(total, F.array_size(points))

    return PointColumns(mean_along(0), mean_along(1))


def mean_point_distance(points: Column, other_points: Column) -> Column:
    """Return the mean Euclidean distance between corresponding points of two [x, y] arrays."""
    dists = F.zip_with(
        points, other_points, lambda a, b: F.hypot(a[0] - b[0], a[1] - b[1])
    )
    return F.try_divide(
        F.aggregate(dists, F.lit(0.0), lambda a, b: a + b), F.array_size(points)
    )
