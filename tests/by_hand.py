"""Naive reference implementations of the jobs. They share no code with the library."""

import math
import re
import tempfile
from collections import Counter
from functools import cache
from pathlib import Path
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np

from tests.support import read_table_rows

BOX_FIELDS = ("left", "top", "width", "height")


class Sample(NamedTuple):
    id: int
    path: str
    picture: np.ndarray
    box: tuple[int, int, int, int]
    frame: np.ndarray
    target: np.ndarray


def parse_int(text: str | None) -> int | None:
    if text is None or not re.fullmatch(" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def parse_float(text: str | None) -> float | None:
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    with np.errstate(over="ignore"):
        return float(np.float32(value)) if math.isfinite(value) else None


def parse_box(attributes: dict) -> tuple | None:
    box = tuple(parse_int(attributes.get(name)) for name in BOX_FIELDS)
    return None if None in box or min(box[2:]) <= 0 else box


def crop(image: np.ndarray, box: tuple) -> np.ndarray:
    left, top, width, height = box
    return _pixels_at(image, *np.mgrid[top : top + height, left : left + width])


def _pixels_at(image: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    height, width = image.shape
    in_bounds = (y >= 0) & (y < height) & (x >= 0) & (x < width)
    return image[y % height, x % width] * in_bounds


def resize(image: np.ndarray) -> np.ndarray:
    for _ in ("width", "height"):
        n, i = image.shape[1], np.arange(224)[:, None]
        scale = n / 224
        weights = np.maximum(
            0, 1 - abs(np.arange(n) + 0.5 - (i + 0.5) * scale) / max(1, scale)
        )
        image = np.floor(weights @ image.T / weights.sum(axis=1)[:, None] + 0.5 + 1e-9)
    return image.astype(np.uint8)


def jitter(
    image: np.ndarray, brightness: float, contrast: float, brightness_first: bool
):
    for is_brightness_step in (brightness_first, not brightness_first):
        pixels = image.astype(float)
        mean_level = math.floor(image.mean() + 0.5)
        adjusted = (
            brightness * pixels
            if is_brightness_step
            else mean_level + contrast * (pixels - mean_level)
        )
        image = adjusted.clip(0, 255).astype(np.uint8)
    return image


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    cy, cx = np.array(image.shape) // 2
    theta = math.radians(degrees)
    y, x = np.indices(image.shape)
    src_x = cx + (x - cx) * math.cos(theta) - (y - cy) * math.sin(theta)
    src_y = cy + (x - cx) * math.sin(theta) + (y - cy) * math.cos(theta)
    top, left = np.floor([src_y, src_x]).astype(int)
    interpolated = sum(
        _pixels_at(image, r, c) * (1 - abs(r - src_y)) * (1 - abs(c - src_x))
        for r in (top, top + 1)
        for c in (left, left + 1)
    )
    return np.floor(interpolated + 0.5).astype(np.uint8)


def augment(image: np.ndarray, params: dict) -> np.ndarray:
    jitter_args = (
        params[name] for name in ("brightness", "contrast", "brightness_first")
    )
    return rotate(jitter(image, *jitter_args), params["angle"])


def centre_points(points: list, box: tuple) -> np.ndarray:
    return ((np.array(points) - box[:2]) / box[2:] - 0.5).ravel()


def rotate_target(target: np.ndarray, degrees: float) -> np.ndarray:
    points = (target[0::2] + 1j * target[1::2]) * np.exp(-1j * math.radians(degrees))
    return np.column_stack([points.real, points.imag]).ravel()


def features(image: np.ndarray, grid: int = 14) -> np.ndarray:
    normalised = (image / 255 - 0.5) / 0.5
    return np.append(
        normalised.reshape(grid, 224 // grid, grid, -1).mean(axis=(1, 3)), 1
    )


def grid_size(weights: np.ndarray) -> int:
    return math.isqrt(len(weights) // 136 - 1)


def predict(weights: np.ndarray, image: np.ndarray) -> np.ndarray:
    return features(image, grid_size(weights)) @ weights.reshape(-1, 136)


def distances(predictions: np.ndarray, target: np.ndarray) -> np.ndarray:
    return 224 * np.linalg.norm((predictions - target).reshape(-1, 2), axis=1)


def mean(values: list) -> float | None:
    return float(np.mean(values)) if len(values) else None


def registered_weights(data_dir: str) -> np.ndarray:
    (model_row,) = (
        row
        for row in read_table_rows(data_dir, "model_versions")
        if (row["model_name"], row["model_version"]) == ("keypoint_net", 1)
    )
    return np.array(model_row["weights"])


def best_weights(data_dir: str) -> np.ndarray:
    (run_id,) = (
        row["run_id"]
        for row in read_table_rows(data_dir, "model_versions")
        if (row["model_name"], row["model_version"]) == ("keypoint_net", 1)
    )
    losses_by_epoch = {}
    for row in read_table_rows(data_dir, "step_log"):
        if (row["run_id"], row["phase"]) == (run_id, "valid"):
            losses_by_epoch.setdefault(row["epoch"], {})[row["step"]] = row["loss"]
    mean_losses = [
        (mean(list(step_losses.values())), epoch)
        for epoch, step_losses in losses_by_epoch.items()
    ]
    _, best_epoch = min(
        (pair for pair in mean_losses if math.isfinite(pair[0])), default=(None, None)
    )
    for row in read_table_rows(data_dir, "epoch_weights"):
        if (row["run_id"], row["epoch"]) == (run_id, best_epoch):
            return np.array(row["weights"])
    return registered_weights(data_dir)


@cache
def pictures(data_dir: str) -> dict[str, np.ndarray]:
    """Return the readable images in ``face_images``, keyed by path."""
    return {
        row["image_path"]: np.frombuffer(row["pixels"], np.uint8).reshape(
            row["height"], -1
        )
        for row in read_table_rows(data_dir, "face_images")
        if None not in row.values()
        and min(row["height"], row["width"]) > 0
        and len(row["pixels"]) == row["height"] * row["width"]
    }


def _make_sample(
    sample_id, path: str, image: np.ndarray, box: tuple, points: list
) -> Sample:
    return Sample(
        sample_id,
        path,
        image,
        box,
        resize(crop(image, box)),
        centre_points(points, box),
    )


@cache
def valid_annotations(data_dir: str) -> list[dict]:
    def is_valid_point(point: list | None) -> bool:
        return len(point or ()) == 2 and None not in point and np.isfinite(point).all()

    rows = read_table_rows(data_dir, "face_annotations")
    return [
        row
        for row in sorted(rows, key=lambda row: row["annotation_id"])
        if parse_box(row["crops"])
        and list(map(is_valid_point, row["landmarks"])) == [True] * 68
    ]


@cache
def samples(data_dir: str) -> list[Sample]:
    """Return a sample for each valid annotation with a readable image, ordered by ID."""
    images = pictures(data_dir)
    return [
        _make_sample(
            row["annotation_id"],
            path,
            images[path],
            parse_box(row["crops"]),
            row["landmarks"],
        )
        for row in valid_annotations(data_dir)
        if (path := row["image_path"]) in images
    ]


def _validate_element(element: ElementTree.Element) -> dict:
    image_file = element.get("file")
    boxes = element.findall("box")
    parts = boxes[0].findall("part") if boxes else []
    points = [
        [parse_float(part.get("x")), parse_float(part.get("y"))] for part in parts[:68]
    ]
    rejection_checks = {
        "no_file": image_file is None,
        "no_box": not boxes,
        "bad_box": boxes and not parse_box(boxes[0].attrib),
        "few_points": len(parts) < 68,
        "bad_point": any(None in point for point in points),
    }
    return {
        "reason": next(
            (reason for reason, failed in rejection_checks.items() if failed), None
        ),
        "image_file": image_file,
        "image_path": (
            image_file if (image_file or "").startswith("/") else f"faces/{image_file}"
        ),
        "boxes": boxes,
        "parts": parts,
        "landmarks": points,
    }


@cache
def elements(data_dir: str) -> list[dict]:
    """Return one record per XML image element. A malformed file is reported as element 0."""
    records = []
    for file in read_table_rows(data_dir, "annotation_files"):
        try:
            images = ElementTree.fromstring(file.pop("xml_text") or "").findall(
                "images/image"
            )
        except ElementTree.ParseError:
            records.append(
                {**file, "element_no": 0, "reason": "malformed", "image_file": None}
            )
        else:
            records += [
                {**file, "element_no": n, **_validate_element(e)}
                for n, e in enumerate(images, 1)
            ]
    return sorted(records, key=lambda row: (row["file_path"], row["element_no"]))


def accepted_elements(data_dir: str) -> list[dict]:
    return [row for row in elements(data_dir) if row["reason"] is None]


def latest_per_image(data_dir: str) -> dict[str, dict]:
    """Return the latest accepted element for each image path."""
    oldest_first = sorted(
        accepted_elements(data_dir), key=lambda row: row["modified_at"]
    )
    return {row["image_path"]: row for row in oldest_first}


def box_columns(element: dict) -> dict:
    return {f"box_{name}": int(element["boxes"][0].get(name)) for name in BOX_FIELDS}


def _is_complete_file(content: bytes | None) -> bool:
    trailers = {b"\x89P": b"IEND\xaeB`\x82", b"\xff\xd8": b"\xff\xd9"}
    return (
        bool(content)
        and content[:2] in trailers
        and content.endswith(trailers[content[:2]])
    )


@cache
def colour_pictures(spark, data_dir: str, table: str) -> dict:
    """Load a table's decodable files as RGB via Spark's image source, keyed by the first column."""
    contents = {
        next(iter(row.values())): row["file_bytes"]
        for row in read_table_rows(data_dir, table)
    }
    keys = [key for key, content in contents.items() if _is_complete_file(content)]
    decoded = {}
    with tempfile.TemporaryDirectory() as tmp_dir:
        for index, key in enumerate(keys):
            Path(tmp_dir, str(index)).write_bytes(contents[key])
        for (image,) in spark.read.format("image").load(tmp_dir).collect():
            pixels = np.frombuffer(image.data, np.uint8).reshape(
                image.height, image.width, -1
            )
            channels = [0, 0, 0] if image.nChannels == 1 else [2, 1, 0]
            decoded[keys[int(Path(image.origin).name)]] = pixels[:, :, channels]
    return decoded


def grey_images(spark, data_dir: str, table: str) -> dict:
    return {
        key: np.floor(image @ [0.299, 0.587, 0.114] + 0.5 + 1e-9).astype(np.uint8)
        for key, image in colour_pictures(spark, data_dir, table).items()
    }


def delivered_samples(spark, data_dir: str) -> dict[tuple, Sample]:
    """Return samples for accepted elements whose image decodes, keyed by file and element number."""
    images = grey_images(spark, data_dir, "image_files")
    samples_by_key = {}
    for row in accepted_elements(data_dir):
        key = (row["file_path"], row["element_no"])
        path = row["image_path"]
        if path in images:
            box = parse_box(row["boxes"][0].attrib)
            samples_by_key[key] = _make_sample(
                key, path, images[path], box, row["landmarks"]
            )
    return samples_by_key


def merged_annotations(spark, data_dir: str) -> list[dict]:
    """Return stored annotations with deliveries upserted. Usable rows include a ``sample``."""
    delivered_images = grey_images(spark, data_dir, "image_files")
    updates = latest_per_image(data_dir)
    readable_images = pictures(data_dir) | delivered_images
    image_sources = {
        row["image_path"]: "stored" for row in read_table_rows(data_dir, "face_images")
    }
    image_sources |= dict.fromkeys(delivered_images, "delivered")
    valid_ids = {row["annotation_id"] for row in valid_annotations(data_dir)}
    stored_rows = sorted(
        read_table_rows(data_dir, "face_annotations"),
        key=lambda row: row["annotation_id"],
    )
    rows = [row for row in stored_rows if row["image_path"] not in updates]
    rows += [{**row, "crops": row["boxes"][0].attrib} for row in updates.values()]
    merged, path_counts = [], Counter()
    for row in rows:
        path, sample = row["image_path"], None
        path_counts[path] += 1
        status = (
            "usable"
            if path in readable_images
            else "unreadable" if path in image_sources else "missing"
        )
        if path not in updates and row["annotation_id"] not in valid_ids:
            status = "invalid"
        if status == "usable":
            sample = _make_sample(
                0,
                path,
                readable_images[path],
                parse_box(row["crops"]),
                row["landmarks"],
            )
        source = "delivered" if path in updates else "stored"
        metadata = {
            "annotation_from": source,
            "picture_from": image_sources.get(path),
            "status": status,
        }
        merged.append(
            {
                "image_path": path,
                "row_no": path_counts[path],
                **metadata,
                "sample": sample,
            }
        )
    return merged


def adam_steps(weights: np.ndarray, batches: list[tuple[np.ndarray, np.ndarray]]):
    """Yield the weights, loss and gradient before each Adam update of a linear model."""
    first_moment = second_moment = 0
    for step, (inputs, targets) in enumerate(batches, start=1):
        errors = inputs @ weights - targets
        gradient = 2 * inputs.T @ errors / errors.size
        yield weights, np.mean(errors**2), gradient
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights = weights - 0.0001 * first_moment / (1 - 0.9**step) / denominator
