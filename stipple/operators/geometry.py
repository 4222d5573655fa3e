"""Transformations and position statistics for annotated points. No pixel data is required."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipple.constants import NUM_POINTS
from stipple.functions import points
from stipple.functions.numbers import or_zero
from stipple.functions.points import PointColumns
from stipple.operators.batching import fill_missing_splits


def explode_angles(df: DataFrame, angles: Sequence[float]) -> DataFrame:
    """Repeat every row once per ``angle``."""
    return df.withColumn("angle", F.explode(F.lit(list(angles))))


@cache
def _rotation(has_angle: bool) -> Column:
    return points.rotation_from_degrees(F.col("angle") if has_angle else F.lit(0))


def with_rotation(df: DataFrame) -> DataFrame:
    """Add ``turn``, the cosine and sine of ``angle``; no rotation if that column is absent."""
    return df.withColumn("turn", _rotation("angle" in df.columns))


def explode_points(annotations: DataFrame) -> DataFrame:
    """Explode annotations to one row per ``point_no``, for ``unit_point`` and ``target_point``."""
    return with_rotation(annotations).select("*", points.explode_points())


@cache
def unit_point() -> PointColumns:
    """Return the annotated point at ``point_no``, normalised to its bounding box."""
    return points.normalize(
        points.point_at(F.col("coordinates"), F.col("point_no")), F.col("box")
    )


def to_target_point(point: PointColumns) -> PointColumns:
    """Convert an annotated point to a model target: normalise, centre, then rotate by ``turn``."""
    return points.rotate(
        points.center(points.normalize(point, F.col("box"))), F.col("turn")
    )


@cache
def target_point() -> PointColumns:
    """Apply ``to_target_point`` to the annotated point at ``point_no``."""
    return to_target_point(points.point_at(F.col("coordinates"), F.col("point_no")))


@cache
def _target_array(has_angle: bool) -> Column:
    def transform_point(point: PointColumns) -> PointColumns:
        centred = points.center(points.normalize(point, F.col("box")))
        return points.rotate(centred, F.col("turn")) if has_angle else centred

    return points.flatten_points(
        points.unflatten_points(F.col("coordinates"), transform_point)
    )


def with_target(annotations: DataFrame, element_type: str = "float") -> DataFrame:
    """Replace ``coordinates`` with ``target``, a flat array of the row's target points."""
    target = _target_array("angle" in annotations.columns).cast(
        f"array<{element_type}>"
    )
    return (
        with_rotation(annotations)
        .withColumn("target", target)
        .drop("coordinates", "turn")
    )


def with_target_axes(annotations: DataFrame) -> DataFrame:
    """Replace ``coordinates`` with the target at 0 degrees (``upright``) and 90 (``sideways``).

    Any rotation is a linear combination of the two. For rows repeated over many angles, most of
    ``with_target`` is precomputed once here, and only ``rotate_target`` runs per angle.
    """
    rotated_90 = points.unflatten_points(
        F.col("upright"), lambda point: PointColumns(point.y, -point.x)
    )
    centred_df = annotations.withColumn("upright", _target_array(False)).drop(
        "coordinates"
    )
    return centred_df.withColumn("sideways", points.flatten_points(rotated_90))


def rotate_target(df: DataFrame) -> DataFrame:
    """Replace the ``with_target_axes`` columns with ``target``, rotated by each row's ``angle``."""
    cos, sin = F.col("turn.cos"), F.col("turn.sin")
    rotated = F.zip_with("upright", "sideways", lambda u, v: u * cos + v * sin)
    targets_df = with_rotation(df).withColumn("target", rotated.cast("array<float>"))
    return targets_df.drop("upright", "sideways", "turn")


def _is_out_of_frame(point: PointColumns) -> Column:
    return points.chebyshev_norm(point) > 0.5


def mean_shape(annotations: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each point's frame position."""
    position = points.to_frame_pixels(points.center(unit_point()))
    return (
        explode_points(annotations)
        .groupBy("point_no")
        .agg(
            F.count("*").alias("n_points"),
            *PointColumns(F.avg(position.x), F.avg(position.y)).named("mean"),
            *PointColumns(F.stddev_pop(position.x), F.stddev_pop(position.y)).named(
                "spread"
            ),
        )
    )


def points_out_of_frame(annotations: DataFrame, angles: Sequence[float]) -> DataFrame:
    """Compute the out-of-frame count and maximum Chebyshev norm per rotation angle and point."""
    return (
        explode_points(explode_angles(annotations, angles))
        .groupBy("angle", "point_no")
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(_is_out_of_frame(target_point())).alias("n_outside"),
            F.max(points.chebyshev_norm(target_point())).alias("max_reach"),
        )
    )


def summarize_splits(annotations: DataFrame) -> DataFrame:
    """Compute the size, mean target point and out-of-frame point count of each ``split``."""
    target = target_point()
    per_split_df = (
        explode_points(annotations)
        .groupBy("split")
        .agg(
            F.count_if(F.col("point_no") == 0).alias("n_rows"),
            F.count_if(_is_out_of_frame(target)).alias("n_outside"),
            *PointColumns(F.avg(target.x), F.avg(target.y)).named("mean"),
        )
    )
    return fill_missing_splits(per_split_df).select(
        "split",
        "n_total",
        F.col("n_rows").alias("n_images"),
        (F.col("n_rows") * NUM_POINTS).alias("n_points"),
        or_zero("n_outside").alias("n_outside"),
        "mean_x",
        "mean_y",
    )
