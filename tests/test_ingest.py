"""Tests for ingesting XML annotations and image files."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stipple.operators import annotations, pixels
from stipple.sources import folders
from stipple.sources.literals import create_dataframe
from stipple.sources.tables import SCHEMAS, read_table
from tests.odd_tables import (
    timestamp_at,
    box,
    xml_document,
    xml_element,
    random_pixels,
    random_points,
)
from tests.support import (
    encode_png_chunk,
    encode_png,
    collect_rows,
)


def test_upsert_assigns_ids_by_hash_bucket_for_null_and_duplicate_paths(
    spark, no_broadcasts
):
    existing_rows = [(7, "a"), (3, "a"), (3, "kept"), (None, "no id"), (9, None)]
    paths = ["a", "a", "no id", None, None, "", "0", "0", *map(str, range(500))]
    existing_df = create_dataframe(spark, existing_rows, SCHEMAS["face_annotations"])
    updates_df = create_dataframe(
        spark, [(None, path) for path in paths], existing_df.schema
    )
    buckets_df = updates_df.select(
        "image_path", F.pmod(F.xxhash64("image_path"), F.lit(4096))
    )

    expected = [(3, "kept"), (9, None)]
    bucket_counts = Counter()
    for path, bucket in buckets_df.orderBy("image_path").collect():
        expected.append(
            (3 if path == "a" else 10 + bucket + 4096 * bucket_counts[bucket], path)
        )
        bucket_counts[bucket] += 1
    merged_df = annotations.upsert_annotations(
        existing_df, updates_df.drop("annotation_id")
    )
    assert Counter(row[:2] for row in merged_df.collect()) == Counter(expected)


def make_png_with_fake_size(side: int) -> bytes:
    """Build a synthetic PNG with false header dimensions and enough data to make them plausible."""
    png = encode_png(random_pixels(1, 700, 700))
    return (
        png[:8]
        + encode_png_chunk(b"IHDR", side.to_bytes(4) * 2 + bytes([8, 0, 0, 0, 0]))
        + png[33:]
    )


def test_rejects_external_xml_entities(spark):
    # Synthetic XML external entity (XXE) payloads.
    body = xml_document(xml_element()).replace(
        "<comment/>", "<comment>&outside;</comment>"
    )
    prologs = (
        '<!DOCTYPE dataset [<!ENTITY outside SYSTEM "file:///nowhere/notes.txt">]>',
        '<!DOCTYPE dataset SYSTEM "elsewhere.dtd">',
    )
    rows = [(prolog, timestamp_at(0), prolog + body) for prolog in prologs]
    elements_df = annotations.validate_elements(
        create_dataframe(spark, rows, SCHEMAS["annotation_files"])
    )
    assert [row.reason for row in elements_df.collect()] == ["malformed", "malformed"]


def load_annotations_from_text(spark, text: str) -> list:
    files_df = create_dataframe(
        spark, [("a.xml", timestamp_at(0), text)], SCHEMAS["annotation_files"]
    )
    return annotations.read_annotations(files_df, strict=True).collect()


def test_parses_namespaced_elements(spark):
    text = xml_document(xml_element(attributes=box(**{"t:pose": 1})))
    (row,) = load_annotations_from_text(
        spark, text.replace("<dataset>", "<dataset xmlns='urn:x'>")
    )
    assert row.crops == box(**{"t:pose": 1})


def test_accepts_finite_coordinate_that_overflows_float32(spark):
    (row,) = load_annotations_from_text(
        spark, xml_document(xml_element(marks=[["1e99", 1], *random_points(1, 67)]))
    )
    assert row.landmarks[0] == [float("inf"), 1]


def test_strict_read_raises_on_first_validation_error(spark, odd_dir):
    files_df = read_table(spark, odd_dir, "annotation_files")
    valid_df = files_df.filter(F.col("file_path").startswith("y/"))
    assert annotations.read_annotations(valid_df, strict=True).count() == 152
    for path, reason in (("x/rejected.xml", "no_file"), ("bad/cut.xml", "malformed")):
        invalid_df = files_df.filter(F.col("file_path") == path)
        with pytest.raises(Exception, match=f"invalid annotation: {reason} {path}"):
            annotations.read_annotations(invalid_df, strict=True).count()


def test_as_annotations_casts_and_validates_rows(spark):
    schema = (
        "image_path string, crops map<string,string>, landmarks array<array<double>>"
    )
    valid_df = annotations.as_annotations(
        create_dataframe(spark, [("a", box(), random_points(1))], schema)
    )
    assert valid_df.dtypes[-1] == ("landmarks", "array<array<float>>")
    assert collect_rows(valid_df) == [
        {"image_path": "a", "crops": box(), "landmarks": random_points(1)}
    ]
    for row, reason in (
        ((None, box(), random_points(1)), "no_path"),
        (("a", box(), None), "point_count"),
    ):
        with pytest.raises(Exception, match=f"invalid annotation: {reason}"):
            annotations.as_annotations(create_dataframe(spark, [row], schema)).count()


def test_reads_raw_file_directory_as_input_tables(spark, tmp_path):
    input_dir = tmp_path / "data set"
    image = random_pixels(1, 9, 8)
    (input_dir / "r&d 100%").mkdir(parents=True)
    (input_dir / "r&d 100%" / "a+b.png").write_bytes(encode_png(image))
    text = xml_document(xml_element("r&amp;d 100%/a+b.png", box(label="côté")))
    for encoding in ("utf-8", "iso-8859-1"):
        (input_dir / f"{encoding}.xml").write_bytes(text.encode(encoding))

    annotations_df = annotations.read_annotations(
        folders.annotation_files(spark, str(input_dir)), strict=True
    )
    images_df = pixels.decode_images(folders.image_files(spark, str(input_dir)))
    joined_df = annotations_df.join(images_df, "image_path").select(
        "file_path", "crops.label", "pixels"
    )
    assert sorted(joined_df.collect()) == [
        (name, "côté", image.tobytes()) for name in ("iso-8859-1.xml", "utf-8.xml")
    ]
    uploads_df = folders.read_uploads(spark, str(input_dir / "r&d 100%"))
    assert [row.filename for row in uploads_df.collect()] == ["a+b.png"]
