"""Tests for training against a single-process reference, on held-out samples and across restarts."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from stipple.operators.batching import split_rows
from stipple.operators.geometry import (
    explode_angles,
    rotate_target,
    with_target,
    with_target_axes,
)
from stipple.plans import inputs
from stipple.sources.literals import create_dataframe
from stipple.sources.tables import read_table
from tests import by_hand, odd_tables
from tests.odd_tables import timestamp_at, box, xml_document, xml_element
from tests.support import (
    assert_rows_match,
    encode_png,
    collect_rows,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@pytest.fixture(scope="module")
def learnable_dir(spark, tmp_path_factory) -> str:
    """Write 1,200 images of a bright square with aligned landmarks, in both parsed and raw form."""
    template = np.array(odd_tables.random_points(0)) / 3
    corners = np.random.default_rng(0).integers(4, 16, (1200, 2))
    tables = {"face_images": [], "face_annotations": [], "image_files": []}
    bbox, elements = box(0, 0, 28, 28), []
    for sample_id, (x, y) in enumerate(corners):
        path = f"faces/{sample_id}"
        landmarks = (template + (x, y)).round(2).tolist()
        image = np.full((28, 28), 120, np.uint8)
        image[y : y + 9, x : x + 9] = 255
        tables["face_images"].append((path, 28, 28, image.tobytes()))
        tables["face_annotations"].append((sample_id, path, bbox, landmarks))
        tables["image_files"].append((path, timestamp_at(0), encode_png(image)))
        elements.append(xml_element(str(sample_id), bbox, landmarks))
    tables["annotation_files"] = [("all.xml", timestamp_at(0), xml_document(*elements))]
    tables["model_versions"] = odd_tables.model_versions()
    return write_tables(tmp_path_factory.mktemp("learnable"), tables)


def load_features_and_targets(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    samples = by_hand.samples(data_dir)
    return np.array([by_hand.features(s.frame) for s in samples]), np.array(
        [s.target for s in samples]
    )


def make_noise_samples(spark, n_samples: int, epochs: int):
    """Build samples scheduled in every epoch, using random noise to expose pixel indexing errors."""
    noise = np.random.default_rng(0).integers(0, 256, (n_samples, 224, 224), np.uint8)
    rows = [
        (sample_id, 224, 224, image.tobytes()) for sample_id, image in enumerate(noise)
    ]
    column_exprs = {
        "image_path": "string(id)",
        "split": "'train'",
        "box": "named_struct('left', -9 * id, 'top', id, 'width', 224, 'height', 224 - id)",
        "coordinates": "transform(sequence(1, 136), n -> float(n * 1.7 + id))",
        "visits": f"transform(sequence(0, {epochs}), n -> struct(n epoch, 1 step, id slot))",
    }
    images_df = create_dataframe(
        spark, rows, "id int, height int, width int, pixels binary"
    )
    return images_df.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def test_target_rotated_from_axes_matches_direct_computation(spark):
    points_df = make_noise_samples(spark, 4, 0).select("id", "box", "coordinates")
    angles = [-9.7, 0.0, 3.1]
    rotated_df = rotate_target(explode_angles(with_target_axes(points_df), angles))
    assert_rows_match(
        rotated_df,
        collect_rows(with_target(explode_angles(points_df, angles))),
        ["id", "angle"],
        0,
        0,
    )
