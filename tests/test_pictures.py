"""Tests for pixel operations, sample preparation and batching."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stipple.functions import raster
from stipple.operators import pixels, samples
from stipple.operators.annotations import DELIVERY_KEY
from stipple.plans import inputs, pictures, preparation
from stipple.sources.literals import create_dataframe
from stipple.sources.outputs import OutputTable, read_report
from stipple.sources.tables import read_table
from tests import by_hand, odd_tables
from tests.odd_tables import timestamp_at, box, xml_document, xml_element, random_pixels
from tests.support import (
    assert_rows_match,
    select_fields,
    collect_rows,
    count_scanned_rows,
    read_table_rows,
    write_tables,
    read_output_rows,
    read_output_arrow,
)


def make_grey_image(*rows: list[int]) -> np.ndarray:
    return np.array(rows, np.uint8)


def test_raster_operations_match_known_values():
    assert raster.crop(make_grey_image([1, 2], [3, 4]), -1, 0, 2, 2).tolist() == [
        [0, 1],
        [0, 3],
    ]
    assert raster.resize(make_grey_image([0, 100]), 4)[0].tolist() == [0, 25, 75, 100]
    assert raster.adjust_brightness(make_grey_image([100, 220]), 1.25).tolist() == [
        [125, 255]
    ]
    assert raster.adjust_contrast(make_grey_image([100, 220]), 0.75).tolist() == [
        [115, 205]
    ]
    assert raster.rotate(make_grey_image([0, 0, 0], [0, 0, 9], [0, 0, 0]), 90)[
        0
    ].tolist() == [0, 9, 0]
    assert raster.standardize(make_grey_image([0, 255])).tolist() == [[-1, 1]]


SIDE_LENGTHS = st.integers(1, 40) | st.integers(200, 1500)
CORNER_COORDINATES = st.integers(-50, 50)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.tuples(SIDE_LENGTHS, SIDE_LENGTHS),
    st.tuples(CORNER_COORDINATES, CORNER_COORDINATES, SIDE_LENGTHS, SIDE_LENGTHS),
)
def test_resize_box_matches_crop_then_resize(shape, bbox):
    image = random_pixels(0, *shape)
    expected = by_hand.resize(by_hand.crop(image, bbox))
    assert np.array_equal(raster.resize_box(image, *bbox), expected)


def test_resize_box_handles_oversized_box():
    white_image = np.full((50, 50), 255, np.uint8)
    assert not raster.resize_box(white_image, -5, -5, 2**31 - 1, 2**31 - 1).any()


def test_crop_images(spark, data_dir):
    expected = []
    for sample in by_hand.samples(data_dir):
        cropped = by_hand.crop(sample.picture, sample.box)
        n_in_bounds = by_hand.crop(np.ones_like(sample.picture), sample.box).sum()
        values = (
            sample.id,
            *cropped.shape,
            cropped.tobytes(),
            cropped.sum(),
            cropped.size - n_in_bounds,
        )
        columns = (
            "annotation_id",
            "height",
            "width",
            "pixels",
            "pixel_sum",
            "n_padded",
        )
        expected.append(dict(zip(columns, values)))
    assert_rows_match(
        pictures.crop_images(spark, data_dir), expected, ["annotation_id"]
    )


def test_resize_crops(spark, data_dir):
    expected = [
        {
            "annotation_id": sample.id,
            "pixels": sample.frame.tobytes(),
            "mean_level": sample.frame.mean(),
            "level_spread": sample.frame.std(),
        }
        for sample in by_hand.samples(data_dir)
    ]
    assert_rows_match(
        pictures.resize_crops(spark, data_dir), expected, ["annotation_id"]
    )


def test_jitter_images(spark, data_dir):
    expected = []
    for path, image in by_hand.pictures(data_dir).items():
        for setting, jitter_params in {
            1: (1.25, 0.75, True),
            2: (0.75, 1.25, False),
        }.items():
            jittered = by_hand.jitter(image, *jitter_params)
            values = (
                path,
                setting,
                jittered.tobytes(),
                jittered.sum(),
                (jittered == 255).sum(),
            )
            columns = ("image_path", "setting", "pixels", "pixel_sum", "n_white")
            expected.append(dict(zip(columns, values)))
    assert_rows_match(
        pictures.jitter_images(spark, data_dir), expected, ["image_path", "setting"]
    )


def test_rotate_images(spark, data_dir):
    images_by_path = by_hand.pictures(data_dir)
    rows = collect_rows(pictures.rotate_images(spark, data_dir))
    keys = sorted((row["image_path"], row["angle"]) for row in rows)
    assert keys == [
        (path, angle) for path in sorted(images_by_path) for angle in (-10, 10)
    ]
    for row in rows:
        expected = by_hand.rotate(images_by_path[row["image_path"]], row["angle"])
        actual = np.frombuffer(row["pixels"], np.uint8).reshape(expected.shape)
        corner = expected[: expected.shape[0] // 2, : expected.shape[1] // 2].ravel()
        assert abs(actual.astype(int) - expected).max() <= 1
        assert row["mean_level"] == pytest.approx(expected.mean(), rel=1e-4)
        assert row["corner_level"] == (
            pytest.approx(corner.mean(), 1e-3) if corner.size else None
        )


def test_chained_operators_match_fused_pipeline(spark):
    image = random_pixels(1, 30, 40)
    augment_params = (1.2, 0.8, False, -7.0)
    schema = (
        "height int, width int, pixels binary, box struct<left:int,top:int,width:int,height:int>, "
        "brightness double, contrast double, brightness_first boolean, angle double"
    )
    input_df = create_dataframe(
        spark, [(30, 40, image.tobytes(), (-3, 5, 25, 33), *augment_params)], schema
    )
    operators = (
        pixels.crop_images,
        pixels.resize_images,
        pixels.jitter_images,
        pixels.rotate_images,
    )
    chained_df = input_df
    for operator in operators:
        chained_df = operator(chained_df)
    fused_pixels = (
        pixels.map_faces(input_df, pixels.AUGMENT, [pixels.PIXELS]).first().pixels
    )
    normalized = pixels.to_tensor(chained_df, standardize=False).first()["values"]
    assert np.array_equal(
        np.rint(np.array(normalized) * 255), np.frombuffer(fused_pixels, np.uint8)
    )


def test_augmentation_keeps_landmarks_aligned_with_image(spark, tmp_path):
    image = np.zeros((300, 400), np.uint8)
    image[88:92, 248:252] = 255
    bbox = box(60, 40, 250, 200)
    tables = {
        "face_images": [("dot", 300, 400, image.tobytes())],
        "face_annotations": [(n, "dot", bbox, [[250, 90]] * 68) for n in range(20)],
    }
    joined_df = inputs.read_annotations_with_images(
        spark, write_tables(tmp_path, tables)
    )
    for row in samples.prepare_samples(
        joined_df, [pixels.PIXELS], augment=True
    ).collect():
        y, x = np.nonzero(np.frombuffer(row.pixels, np.uint8).reshape(224, 224) > 60)
        landmark = (np.array(row.target[:2]) + 0.5) * 224
        assert [x.mean() + 0.5, y.mean() + 0.5] == pytest.approx(landmark, abs=0.6)


def read_stored_values(spark, out_dir) -> dict[int, np.ndarray]:
    table = read_output_arrow(spark, out_dir / "samples")
    tensors = (
        np.frombuffer(buffer, "<f4").reshape(224, 224)
        for buffer in table["tensor"].to_pylist()
    )
    return dict(zip(table["annotation_id"].to_pylist(), tensors))


def test_prepare_plain_samples(spark, data_dir, tmp_path):
    result_df = preparation.prepare_plain_samples(spark, data_dir, str(tmp_path))
    expected = []
    stored_tensors = read_stored_values(spark, tmp_path)
    for sample in by_hand.samples(data_dir):
        tensor = (sample.frame / 255 - 0.5) / 0.5
        assert np.allclose(stored_tensors[sample.id], tensor, atol=1e-6)
        expected.append(
            {
                "annotation_id": sample.id,
                "n_values": 50_176,
                "mean_square": np.mean(tensor**2),
                "corner_mean_square": np.mean(tensor[:112, :56] ** 2),
                "target": sample.target.astype(np.float32),
            }
        )
    assert_rows_match(result_df, expected, ["annotation_id"], 1e-5)
    skipped = read_output_rows(spark, tmp_path / "skipped")
    assert len(skipped) + len(expected) == len(
        read_table_rows(data_dir, "face_annotations")
    )


def test_skipped_annotations_include_reason(spark, odd_dir, tmp_path):
    preparation.prepare_plain_samples(spark, odd_dir, str(tmp_path))
    assert Counter(
        row["reason"] for row in read_output_rows(spark, tmp_path / "skipped")
    ) == {
        "bad_box_field": 8,
        "empty_box": 2,
        "point_count": 3,
        "bad_point": 6,
        "missing_picture": 2,
        "unreadable_picture": 4,
    }


def assert_augmented(row: dict, sample: by_hand.Sample) -> None:
    assert row["mean_level"] == pytest.approx(
        by_hand.augment(sample.frame, row).mean(), abs=0.01
    )
    assert np.allclose(
        row["target"], by_hand.rotate_target(sample.target, row["angle"]), 1e-7, 1e-7
    )


def test_prepare_augmented_samples(spark, data_dir, tmp_path):
    result_df = preparation.prepare_augmented_samples(spark, data_dir, str(tmp_path))
    rows = collect_rows(result_df.orderBy("annotation_id"))
    stored_tensors = read_stored_values(spark, tmp_path)
    for row, sample in zip(rows, by_hand.samples(data_dir), strict=True):
        assert (row["annotation_id"], row["n_values"]) == (sample.id, 50_176)
        assert (stored_tensors[sample.id].mean() + 1) * 127.5 == pytest.approx(
            row["mean_level"], abs=0.01
        )
        assert_augmented(row, sample)


@pytest.mark.parametrize(
    "job, augment",
    [
        (preparation.prepare_plain_samples, False),
        (preparation.prepare_augmented_samples, True),
    ],
)
def test_packed_samples_are_lossless_and_smaller_than_floats(
    spark, tmp_path, job, augment
):
    noise = np.random.default_rng(0).integers(90, 160, (24, 40, 40), np.uint8)
    bbox = box(0, 0, 40, 40)
    landmarks = odd_tables.random_points(0)
    tables = {
        "face_images": [
            (str(i), 40, 40, image.tobytes()) for i, image in enumerate(noise)
        ],
        "face_annotations": [(i, str(i), bbox, landmarks) for i in range(len(noise))],
    }
    data_dir = write_tables(tmp_path / "input", tables)
    result_df = job(spark, data_dir, str(tmp_path))
    assert len(result_df.collect()) == len(noise)
    assert count_scanned_rows(result_df, "packed_tensor") == 0

    floats_df = samples.prepare_samples(
        inputs.read_annotations_with_images(spark, data_dir), augment=augment
    )
    OutputTable(spark, str(tmp_path / "floats")).replace(floats_df)
    table_paths = tmp_path / "samples", tmp_path / "floats"
    actual, expected = (
        {row["annotation_id"]: row["tensor"] for row in read_output_rows(spark, path)}
        for path in table_paths
    )
    assert actual == expected
    sizes = [
        sum(file.stat().st_size for file in path.rglob("*.parquet"))
        for path in table_paths
    ]
    assert sizes[0] < 0.6 * sizes[1]


def test_packed_tensors_round_trip_extreme_values_and_nulls(spark, tmp_path):
    images = np.random.default_rng(0).integers(0, 256, (40, 224, 224), np.uint8)
    images[0, ::2], images[0, 1::2] = 255, 0
    rows = [(i, 224, 224, image.tobytes()) for i, image in enumerate(images)]
    schema = "id int, height int, width int, pixels binary"
    images_df = create_dataframe(
        spark, [*rows, (40, None, None, None)], schema
    ).coalesce(1)
    table = OutputTable(spark, str(tmp_path))
    table.replace(pixels.map_images(images_df, (), [pixels.PACKED_TENSOR]))
    expected = [*(raster.standardize(image).tobytes() for image in images), None]
    assert table.read().columns == ["id", "tensor"]
    assert sorted(table.read().collect()) == list(enumerate(expected))


def test_prepare_uploads(spark, odd_dir):
    decoded = by_hand.grey_images(spark, odd_dir, "uploads")
    for row in samples.prepare_uploads(read_table(spark, odd_dir, "uploads")).collect():
        if row.upload_id in decoded:
            expected = by_hand.resize(decoded[row.upload_id]).ravel() / 127.5 - 1
            assert np.allclose(np.frombuffer(row.tensor, "<f4"), expected, atol=1e-6)
        else:
            assert row.tensor is None


def assert_full_batches(steps: list[int], size: int) -> None:
    assert sorted(steps) == [i // size + 1 for i in range(len(steps))]


def test_batch_shapes(spark, data_dir, tmp_path):
    rows = collect_rows(preparation.batch_shapes(spark, data_dir, str(tmp_path)))
    samples_by_id = {sample.id: sample for sample in by_hand.samples(data_dir)}
    assert sorted(
        sample_id for row in rows for sample_id in row["annotation_ids"]
    ) == list(samples_by_id)
    assert_full_batches(
        [row["step"] for row in rows for _ in row["annotation_ids"]], 64
    )
    stored_batches = {
        row["step"]: row for row in read_output_rows(spark, tmp_path / "batches")
    }
    for row in rows:
        step, *shape, sample_ids = row.values()
        batch = [samples_by_id[sample_id] for sample_id in sample_ids]
        assert shape == [len(sample_ids), 1, 224, 224, 68, 2]
        assert stored_batches[step]["pixels"] == b"".join(
            sample.frame.tobytes() for sample in batch
        )
        assert np.allclose(
            stored_batches[step]["targets"], [s.target.reshape(68, 2) for s in batch]
        )


def test_preprocess_dataset(spark, data_dir, tmp_path):
    result_df = preparation.preprocess_dataset(spark, data_dir, str(tmp_path))
    rows = {
        (row["file_path"], row["element_no"]): row for row in collect_rows(result_df)
    }
    readable = by_hand.delivered_samples(spark, data_dir)
    expected = [
        select_fields(row, *DELIVERY_KEY, "image_path")
        for row in by_hand.accepted_elements(data_dir)
    ]
    assert_rows_match(result_df, expected, DELIVERY_KEY)
    for split, batch_size in (("train", 64), ("valid", 8)):
        keys = sorted(key for key, row in rows.items() if row["split"] == split)
        assert_full_batches([rows[key]["step"] for key in keys], batch_size)
        assert read_report(spark, str(tmp_path))[split]["samples"] == len(keys)
        for i, key in enumerate(keys):
            source = next(
                readable[candidate]
                for candidate in keys[i:] + keys
                if candidate in readable
            )
            assert (rows[key]["readable"], rows[key]["sample_path"]) == (
                key in readable,
                source.path,
            )
            assert_augmented(rows[key], source)


def test_preprocess_dataset_preserves_rows_when_split_has_no_images(spark, tmp_path):
    tables = {
        "annotation_files": [
            ("a.xml", timestamp_at(0), xml_document(xml_element(), xml_element()))
        ]
    }
    rows = collect_rows(
        preparation.preprocess_dataset(spark, write_tables(tmp_path, tables))
    )
    assert [row["readable"] for row in rows] == [False, False]
    assert {value for row in rows for value in list(row.values())[5:]} == {None}


def test_crop_images_returns_null_pixels_for_oversized_box(spark, tmp_path):
    side = 2_000_000_000
    boxes = [odd_tables.box(-5, 10, side, side), odd_tables.box(0, 0, 2, 3)]
    tables = {
        "face_annotations": [
            (n, "white", boxes[n], odd_tables.random_points(0)) for n in (0, 1)
        ],
        "face_images": odd_tables.face_images(),
    }
    assert sorted(
        pictures.crop_images(spark, write_tables(tmp_path, tables)).collect()
    ) == [
        (0, side, side, None, 600 * 255, side * side - 600),
        (1, 3, 2, b"\xff" * 6, 6 * 255, 0),
    ]
