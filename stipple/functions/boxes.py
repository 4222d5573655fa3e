"""Face bounding boxes: extraction from XML, parsing, and checks against image bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stipple.constants import NUM_POINTS
from stipple.functions.numbers import parse_float, parse_int

BOX_FIELDS = ("left", "top", "width", "height")


def first_box(boxes: Column) -> Column:
    """Return an XML element's first box, or null if it has none. Other boxes are ignored."""
    return F.get(boxes, 0)


def box_parts(xml_box: Column) -> Column:
    """Return the first 68 parts of an XML box in document order, regardless of their names."""
    return F.slice(xml_box["parts"], 1, NUM_POINTS)


def box_points(xml_box: Column) -> Column:
    """Parse a box's parts as [x, y] floats; missing or non-numeric coordinates become null."""
    return F.transform(
        box_parts(xml_box),
        lambda part: F.array(parse_float(part["x"]), parse_float(part["y"])),
    )


def parse_box(raw_box: Column) -> Column:
    """Parse a box's string attributes into four integer fields, each null if missing or invalid."""
    return F.struct(*(parse_int(raw_box[field]).alias(field) for field in BOX_FIELDS))


def box_columns(box: Column) -> list[Column]:
    """Flatten a parsed box into ``box_left``, ``box_top``, ``box_width`` and ``box_height``."""
    return [box[field].alias(f"box_{field}") for field in BOX_FIELDS]


def has_null_field(box: Column) -> Column:
    """Check whether any of a parsed box's four fields is null."""
    left, top, width, height = (box[field].isNull() for field in BOX_FIELDS)
    return left | top | width | height


def is_empty(box: Column) -> Column:
    """Check whether a parsed box has a non-positive width or height."""
    return (box["width"] <= 0) | (box["height"] <= 0)


def visible_span(start: Column, length: Column, limit: Column) -> tuple[Column, Column]:
    """Clip a box to the image along one axis and return its start and length in pixels."""
    clipped_start = F.least(F.greatest(start, F.lit(0)), limit)
    clipped_end = F.least(start.cast("long") + length, limit)
    return clipped_start, F.greatest(clipped_end - clipped_start, F.lit(0))


def count_padding_pixels(box: Column, height: Column, width: Column) -> Column:
    """Count the pixels of a box that fall outside an image of the given size."""
    _, visible_rows = visible_span(box["top"], box["height"], height)
    _, visible_columns = visible_span(box["left"], box["width"], width)
    return box["width"].cast("long") * box["height"] - visible_rows * visible_columns
