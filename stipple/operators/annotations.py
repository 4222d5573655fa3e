"""Validation of annotations from the annotation table or from incoming XML files.

Validated annotations have two columns used by downstream operators: ``box``, a struct of four
integers, and ``coordinates``, the points as a flat array (x0, y0, x1, y1, ...).
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipple.constants import NUM_POINTS, IMAGE_ROOT
from stipple.functions import boxes
from stipple.functions.numbers import all_finite, or_zero
from stipple.functions.paths import resolve_path
from stipple.functions.points import flatten_points
from stipple.operators.skew import join_lookup
from stipple.sources.annotation_xml import read_elements

# Unique keys of an annotation in the annotation table and in incoming XML files, respectively.
STORED_KEY = ("annotation_id",)
DELIVERY_KEY = ("file_path", "element_no")

ANNOTATION_COLUMNS = ("image_path", "crops", "landmarks")
_DELIVERY_COLUMNS = (*DELIVERY_KEY, "modified_at", *ANNOTATION_COLUMNS)

_ID_BUCKETS = 4096


def _pushdown_barrier(*columns: Column) -> Column:
    """Wrap columns in a generator so predicate pushdown cannot duplicate their expressions."""
    return F.inline(F.array(F.struct(*columns)))


@cache
def _geometry_columns() -> tuple[Column, Column]:
    box = boxes.parse_box(F.col("crops"))
    coordinates = flatten_points(F.col("landmarks"))
    return box.alias("box"), coordinates.alias("coordinates")


@cache
def _row_reject_reason() -> Column:
    box = F.col("box")
    landmarks = F.col("landmarks")
    all_pairs = F.forall(landmarks, lambda point: F.array_size(point).eqNullSafe(2))
    return (
        F.when(boxes.has_null_field(box), "bad_box_field")
        .when(boxes.is_empty(box), "empty_box")
        .when(~F.array_size(landmarks).eqNullSafe(NUM_POINTS), "point_count")
        .when(~(all_pairs & all_finite(F.col("coordinates"))), "bad_point")
    )


def with_geometry(annotations: DataFrame) -> DataFrame:
    """Add ``box`` and ``coordinates``, parsed from ``crops`` and ``landmarks``."""
    return annotations.select("*", *_geometry_columns())


def validate_annotations(annotations: DataFrame) -> DataFrame:
    """Add the geometry columns and ``reason``: the first validation error, or null if valid."""
    return annotations.select("*", _pushdown_barrier(*_geometry_columns())).withColumn(
        "reason", _row_reject_reason()
    )


def valid_annotations(annotations: DataFrame) -> DataFrame:
    """Return the valid rows, with geometry columns in place of ``crops`` and ``landmarks``."""
    validated_df = validate_annotations(annotations)
    return validated_df.filter(F.col("reason").isNull()).drop(
        "reason", "crops", "landmarks"
    )


def as_annotations(df: DataFrame) -> DataFrame:
    """Cast rows to the annotation schema. An invalid row fails the query when it is evaluated."""
    typed_df = df.withColumns(
        {
            "image_path": F.col("image_path").cast("string"),
            "crops": F.col("crops").cast("map<string,string>"),
            "landmarks": F.col("landmarks").cast("array<array<float>>"),
        }
    )
    reason = F.when(F.col("image_path").isNull(), "no_path").otherwise(F.col("reason"))
    return (
        validate_annotations(typed_df)
        .filter(_assert_no_error(reason, "image_path"))
        .select(*df.columns)
    )


def _assert_no_error(reason: Column, *context_cols: str) -> Column:
    """Return true if ``reason`` is null; otherwise fail the query, reporting ``context_cols``."""
    message = F.concat_ws(" ", F.lit("invalid annotation:"), reason, *context_cols)
    return F.assert_true(reason.isNull(), message).isNull()


@cache
def _element_values() -> Column:
    xml_box = boxes.first_box(F.col("boxes"))
    return _pushdown_barrier(
        xml_box["attributes"].alias("crops"),
        boxes.parse_box(xml_box["attributes"]).alias("box"),
        boxes.box_points(xml_box).alias("landmarks"),
    )


@cache
def _element_reject_reason() -> Column:
    box = F.col("box")
    return (
        F.when(F.col("element_no") == 0, F.when(~F.col("well_formed"), "malformed"))
        .when(F.col("image_file").isNull(), "no_file")
        .when(F.array_size("boxes") == 0, "no_box")
        .when(boxes.has_null_field(box) | boxes.is_empty(box), "bad_box")
        .when(F.array_size("landmarks") < NUM_POINTS, "few_points")
        .when(F.exists(flatten_points(F.col("landmarks")), F.isnull), "bad_point")
    )


def validate_elements(annotation_files: DataFrame, root: str = IMAGE_ROOT) -> DataFrame:
    """Parse XML files and validate every element. Supports streaming.

    Extends the output of ``read_elements`` with the annotation columns and ``reason``: the first
    validation error, or null if valid.
    """
    derived_cols = {
        "image_path": resolve_path(F.col("image_file"), root),
        "reason": _element_reject_reason(),
    }
    return (
        read_elements(annotation_files)
        .select("*", _element_values())
        .withColumns(derived_cols)
    )


def _is_accepted() -> Column:
    return (F.col("element_no") > 0) & F.col("reason").isNull()


def accepted_elements(elements: DataFrame) -> DataFrame:
    """Return the valid elements as annotations with source file metadata."""
    return elements.filter(_is_accepted()).select(*_DELIVERY_COLUMNS)


def rejected_elements(elements: DataFrame) -> DataFrame:
    """Return the rejected files (as element 0) and elements, each with its rejection reason."""
    rejected_df = elements.filter(F.col("reason").isNotNull())
    return rejected_df.select(*DELIVERY_KEY, "image_file", "reason")


def read_annotations(
    annotation_files: DataFrame, root: str = IMAGE_ROOT, strict: bool = False
) -> DataFrame:
    """Read XML annotations, dropping invalid files and elements, or failing if ``strict``."""
    elements = validate_elements(annotation_files, root)
    if not strict:
        return accepted_elements(elements)
    # Use a single predicate so the file-level row cannot be filtered out before it is validated.
    is_element = F.when(
        _assert_no_error(F.col("reason"), *DELIVERY_KEY), F.col("element_no") > 0
    )
    return elements.filter(is_element).select(*_DELIVERY_COLUMNS)


def summarize_files(elements: DataFrame) -> DataFrame:
    """Count total and accepted elements per file.

    Also counts what positional parsing ignores: extra boxes, extra points and elements with
    unexpected point names.
    """
    is_accepted = _is_accepted()
    xml_box = boxes.first_box(F.col("boxes"))
    expected_names = F.split(
        F.lit(" ".join(f"{i:02d}" for i in range(NUM_POINTS))), " "
    )
    is_misnamed = boxes.box_parts(xml_box)["name"] != expected_names

    def count_extra(items: Column, expected_size: int) -> Column:
        return or_zero(F.sum(F.when(is_accepted, F.array_size(items) - expected_size)))

    return elements.groupBy("file_path", "well_formed").agg(
        F.count_if(F.col("element_no") > 0).alias("n_elements"),
        F.count_if(is_accepted).alias("n_accepted"),
        count_extra(F.col("boxes"), 1).alias("n_extra_boxes"),
        count_extra(xml_box["parts"], NUM_POINTS).alias("n_extra_points"),
        F.count_if(is_accepted & is_misnamed).alias("n_misnamed"),
    )


def latest_per_image(incoming_df: DataFrame) -> DataFrame:
    """Return the latest annotation per image, with the image's annotation count in ``n_elements``.

    An existing ``n_elements`` column is used as the row weight, so results can be re-aggregated.
    """
    order_cols = ("modified_at", *DELIVERY_KEY)
    weight = F.col("n_elements") if "n_elements" in incoming_df.columns else F.lit(1)
    latest = F.max_by(
        F.struct(*order_cols, "crops", "landmarks"), F.struct(*order_cols)
    )
    return (
        incoming_df.groupBy("image_path")
        .agg(F.sum(weight).alias("n_elements"), latest.alias("newest"))
        .select("image_path", "n_elements", "newest.*")
    )


def upsert_annotations(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the annotation table with ``updates_df`` upserted by ``image_path``.

    An update reuses the lowest ID of the rows it replaces and a new image gets an ID above the
    current maximum, so the upsert is idempotent.
    """
    updated_paths_df = updates_df.select("image_path", F.lit(True).alias("_replaced"))
    unchanged_df = join_lookup(
        existing_df, updated_paths_df, "image_path", STORED_KEY, "left"
    ).filter("_replaced IS NULL")

    # IDs need not be contiguous, so each hash bucket can number its rows independently.
    # Shuffle only the paths into buckets, since the landmarks make up most of a row's size.
    bucket = F.pmod(F.xxhash64("image_path"), F.lit(_ID_BUCKETS))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("image_path")) - 1
    )
    per_path_df = (
        updates_df.select("image_path", index_in_bucket.alias("_place"))
        .unionByName(
            existing_df.select("image_path", "annotation_id"), allowMissingColumns=True
        )
        .groupBy("image_path")
        .agg(
            F.min("_place").alias("_place"),
            F.min("annotation_id").alias("annotation_id"),
        )
        .filter(F.col("_place").isNotNull())
    )
    # Rows with the same path get consecutive indexes. Null paths never match in the join, but they
    # sort first in their bucket, so they start at 0.
    preceding_window = Window.partitionBy("image_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_index = or_zero("_place") + F.count("*").over(preceding_window)
    max_id = existing_df.agg(or_zero(F.max("annotation_id"))).scalar()
    incoming_df = (
        updates_df.join(per_path_df, "image_path", "left")
        .withColumn("_offset", row_index * _ID_BUCKETS + bucket + 1)
        .withColumn(
            "annotation_id", F.coalesce("annotation_id", max_id + F.col("_offset"))
        )
    )
    columns = (*STORED_KEY, *ANNOTATION_COLUMNS)
    return unchanged_df.select(*columns).union(incoming_df.select(*columns))
