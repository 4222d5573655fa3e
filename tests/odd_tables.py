"""Builders for small input tables that cover edge cases.

All names, messages, files and errors are synthetic test data.
"""

import math
from datetime import UTC, datetime, timedelta

import numpy as np

from tests import tiny_network
from tests.support import convert_png, encode_png

START = datetime(2025, 3, 30, 22, 30, tzinfo=UTC)
NAN, INF = math.nan, math.inf


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=float(seconds))


def _shuffle_with_duplicates(rows: list, seed: int) -> list:
    rows = rows + rows[::7] + rows[:1] * (len(rows) // 2)
    return [rows[i] for i in np.random.default_rng(seed).permutation(len(rows))]


def random_pixels(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, shape, dtype=np.uint8)


def gradient_image(height: int, width: int) -> np.ndarray:
    """Return an RGB gradient, which JPEG compresses with very little loss."""
    y, x = np.mgrid[:height, :width]
    return np.stack([60 + 3 * x, 200 - 2 * y, 90 + x + y], axis=-1).astype(np.uint8)


def random_points(seed: int, count: int = 68) -> list[list[float]]:
    return (np.random.default_rng(seed).integers(0, 100, (count, 2)) / 4).tolist()


def box(left=2, top=3, width=20, height=16, **extra_fields) -> dict:
    fields = {
        "left": left,
        "top": top,
        "width": width,
        "height": height,
        **extra_fields,
    }
    return {
        name: None if value is None else str(value) for name, value in fields.items()
    }


def xml_element(
    file="a/1.png", attributes=None, marks=None, more="", names=None
) -> str:
    """Build an XML image element with one bounding box followed by the raw XML in ``more``."""
    marks = random_points(len(file or "")) if marks is None else marks
    names = names or [f"{index:02d}" for index in range(len(marks))]
    parts = "".join(
        f"<part name='{n}' x='{x}' y='{y}'/>" for n, (x, y) in zip(names, marks)
    )
    box_attrs = " ".join(
        f'{name}="{value}"' for name, value in (attributes or box()).items()
    )
    start_tag = "<image>" if file is None else f'<image file="{file}">'
    return f"{start_tag}\r\n<box {box_attrs}>{parts}</box>{more}</image>"


def xml_document(*elements: str, prolog: str = "") -> str:
    body = "".join(elements)
    return f"{prolog}<dataset><name>n</name><comment/><images>{body}</images></dataset>"


def annotation_files() -> list[tuple]:
    valid_xml = xml_document(xml_element())
    tail_points = random_points(1, 67)
    accepted_xml = xml_document(
        xml_element(),
        xml_element(),
        f"<!-- {xml_element('hidden.png')} -->",
        xml_element("r&amp;d/ é .png", box(" +2 ", "-03", label="côté", Width="x")),
        "<note><image file='nested.png'/></note>",
        xml_element(
            "/abs/2.png",
            marks=[[" 1e1 ", "-.5"], *tail_points, ["oops", 1]],
            more="<box top='x'/>",
        ),
        xml_element("", names=[str(index) for index in range(68)]),
        xml_element("b/broken.png"),
        xml_element("A/1.png"),
        prolog="<?xml version='1.0' encoding='ISO-8859-1'?><?xml-stylesheet href='v.xsl'?>",
    )
    rejected_xml = xml_document(
        xml_element(None),
        "<image file='empty.png'/>",
        xml_element(attributes={"left": 1, "top": 1, "Width": 5, "height": 5}),
        *(
            xml_element(attributes=box(width=invalid))
            for invalid in (0, -4, "7.0", "", 2**31, "٣")
        ),
        xml_element(marks=tail_points),
        *(
            xml_element(marks=[[invalid, 1], *tail_points])
            for invalid in ("", "NaN", "inf", "1,5", "1d", "1e999")
        ),
    )
    paths = [row[0].removeprefix("faces/") for row in _image_files(b"", b"")]
    bulk_xml = xml_document(
        *(
            xml_element(paths[n % 14], box(n % 5, -1), random_points(n))
            for n in range(150)
        )
    )
    return [
        ("x/accepted.xml", timestamp_at(5), accepted_xml),
        ("x/again.xml", timestamp_at(5), accepted_xml),
        ("x/rejected.xml", timestamp_at(9), rejected_xml),
        ("y/bulk.xml", timestamp_at(1), bulk_xml),
        (
            "y/stored.xml",
            timestamp_at(1),
            xml_document(xml_element("a/big.png"), xml_element("hot.png")),
        ),
        ("z/no_images.xml", timestamp_at(0), xml_document()),
        ("z/no_list.xml", timestamp_at(0), "<dataset/>"),
        ("bad/null.xml", timestamp_at(0), None),
        ("bad/empty.xml", timestamp_at(0), ""),
        ("bad/cut.xml", timestamp_at(0), valid_xml[:-5]),
        (
            "bad/ampersand.xml",
            timestamp_at(0),
            valid_xml.replace("<comment/>", "<comment>a & b</comment>"),
        ),
        ("bad/trailing.xml", timestamp_at(0), valid_xml + "junk"),
    ]


def _image_files(jpeg: bytes, gif: bytes) -> list[tuple]:
    grey_png = encode_png(random_pixels(1, 24, 30))
    return [
        ("faces/a/1.png", grey_png),
        ("faces/a/colour.jpg", encode_png(random_pixels(2, 31, 17, 3))),
        ("faces/a/alpha.png", encode_png(random_pixels(3, 20, 20, 4))),
        (
            "faces/a/palette.png",
            encode_png(random_pixels(4, 25, 25), palette=random_pixels(5, 256, 3)),
        ),
        ("faces/b/broken.png", grey_png[:80]),
        ("faces/b/no_end.png", grey_png[:-3]),
        ("faces/a/photo.png", jpeg),
        ("faces/b/cut.jpg", jpeg[:-20]),
        ("faces/b/other.png", gif),
        ("faces/b/text.png", b"not a picture"),
        ("faces/b/empty.png", b""),
        ("faces/hot.png", None),
        ("faces/b/short.png", encode_png(random_pixels(6, 1, 1))),
        ("/abs/2.png", encode_png(random_pixels(7, 12, 40, 2))),
    ]


def face_images() -> list[tuple]:
    sizes = {
        "a/1.png": (24, 30),
        "a/big.png": (300, 460),
        "hot.png": (21, 21),
        "é/dot": (1, 1),
    }
    return [
        *(
            (f"faces/{name}", *size, random_pixels(8, *size).tobytes())
            for name, size in sizes.items()
        ),
        ("white", 30, 30, b"\xff" * 900),
        ("faces/unused/black.png", 2, 9, bytes(18)),
        ("faces/b/short.png", 4, 4, bytes(15)),
        ("faces/b/negative.png", -1, -1, bytes(1)),
        ("faces/b/overflow.png", 65536, 65536, b""),
        ("faces/b/null.png", None, 3, None),
    ]


def face_annotations() -> list[tuple]:
    tail_points = random_points(2, 67)
    boxes = [
        box(" 7 ", "+07"),
        box(-9, -4),
        box(500, 2),
        box(2, -(2**31)),
        box(2**31 - 1, 0, 3, 3),
    ]
    invalid_boxes = [
        box(left=invalid) for invalid in ("7.0", None, "", "7\n", 2**31, "1e1")
    ]
    invalid_boxes += [{}, {"Left": "1", "top": "1"}, box(width=0), box(height=-2)]
    invalid_landmarks = [
        [],
        tail_points,
        random_points(3, 69),
        [[1.0], [1.0, 2.0, 3.0], *tail_points[1:]],
    ]
    invalid_landmarks += [
        [point, *tail_points]
        for point in (None, [NAN, 1.0], [1.0, None], [-INF, 1.0], [INF, 1.0])
    ]
    rows = [
        ("faces/A/1.png", box(), random_points(4)),
        *(
            ("faces/a/1.png", crops, random_points(5))
            for crops in boxes + invalid_boxes
        ),
        *(("faces/a/1.png", box(), landmarks) for landmarks in invalid_landmarks),
        ("faces/a/big.png", box(-20, 10, 450, 230), random_points(6)),
        *(("faces/hot.png", box(n % 3, 0), random_points(n)) for n in range(70)),
        *(
            (path, box(0, 0, 10, 10), random_points(7))
            for path in ("white", "faces/é/dot", "/rooted")
        ),
        *((row[0], box(), random_points(8)) for row in face_images()[6:]),
    ]
    ids = [-5, *range(0, 3 * len(rows) - 6, 3), 2**63 - 2**40]
    return [
        (annotation_id, *row) for annotation_id, row in zip(ids, rows, strict=True)
    ][::-1]


def weights(seed: int, grid_size: int) -> list[float]:
    return (
        np.random.default_rng(seed)
        .normal(0, 0.01, (grid_size * grid_size + 1) * 136)
        .tolist()
    )


def training_runs() -> list[tuple]:
    runs = [
        ("served", "keypoint_net", "FINISHED", timestamp_at(50)),
        ("ties", "keypoint_net", "FINISHED", timestamp_at(70)),
        ("Ties", "keypoint_net", "FINISHED", timestamp_at(70)),
        ("long", "keypoint_net", "FINISHED", None),
        ("many", "Keypoint_Net", "FINISHED", timestamp_at(0.000001)),
        ("diverged", "fresh", "FINISHED", timestamp_at(-3)),
        ("digits", None, "FINISHED", timestamp_at(9)),
        ("silent", "fresh", "FINISHED", timestamp_at(9)),
        ("only_train", "fresh", "finished", timestamp_at(9)),
        ("running", "fresh", "RUNNING", None),
    ]
    return [
        (
            run_id,
            "E" if run_id == "digits" else "e",
            name and run_id.upper(),
            name,
            5,
            status,
            timestamp_at(0),
            ended_at,
        )
        for run_id, name, status, ended_at in runs
    ]


def step_log() -> list[tuple]:
    loss_curves = {
        "served": [0.5, 0.25, 0.375],
        "ties": [NAN, 0.5, 0.25, 0.25, 0.375],
        "Ties": [0.25, INF, 0.25],
        "diverged": [INF, NAN, -INF],
        "digits": [1e23, 0.09375, 0.03125, 0.00015, 0.00005, -0.00001],
        "unknown": [0.125],
    }
    rows = [
        (run_id, epoch, phase, step, loss)
        for run_id, losses in loss_curves.items()
        for epoch, loss in enumerate(losses, start=1)
        for phase in ("train", "valid")
        for step in (1, 3)
    ]
    non_finite_losses = {700: INF, 1023: NAN, 1024: NAN, 2048: NAN}
    rows += [
        ("long", 1, "train", step, non_finite_losses.get(step, step / 64))
        for step in range(1, 2200)
    ]
    rows += [("long", 2, "train", 1, NAN), ("long", 2, "Valid", 1, 0.0)]
    rows += [
        ("long", 3, "valid", step, step % 9 / 8)
        for step in (*range(1, 3000, 2), 2**31 - 1)
    ]
    rows += [
        ("many", epoch, "valid", 1, 9 - epoch % 1200 / 256)
        for epoch in range(1, 2600, 50)
    ]
    rows += [("only_train", 1, "train", 1, NAN), ("running", 1, "test", 1, 0.5)]
    return _shuffle_with_duplicates(
        [(*row, timestamp_at(-n)) for n, row in enumerate(rows)], 1
    )


def epoch_weights() -> list[tuple]:
    rows = [("served", epoch, weights(epoch, 7)) for epoch in (1, 2, 3)]
    rows += [("ties", 2, [1.0, None, -2.0]), ("ties", 4, []), ("ties", 5, [None])]
    rows += [
        ("Ties", 1, [NAN] * 272),
        ("long", 9, weights(4, 1)),
        ("diverged", 2, [-INF]),
    ]
    rows += [("many", epoch, [epoch]) for epoch in (1, 1101, 1151, 2351)]
    rows += [("only_train", 1, [3.0]), ("unknown", 1, [4.0])]
    return [
        (run_id, epoch, timestamp_at(epoch), values) for run_id, epoch, values in rows
    ]


def model_versions() -> list[tuple]:
    rows = [
        ("keypoint_net", 1, "served", weights(9, 14)),
        ("keypoint_net", 4, None, weights(10, 1)),
        ("other", 1, "ties", weights(11, 2)),
        ("other", 2, "Ties", weights(12, 2)),
        ("other", 3, "gone", weights(13, 3)),
        ("other", 5, None, [None, *weights(14, 1)[1:]]),
        ("déep", 1, None, None),
        *(("deep_points", version, None, None) for version in (1, 2, 3, 4)),
    ]
    return [
        (name, version, run_id, timestamp_at(version), values)
        for name, version, run_id, values in rows
    ]


def exported_networks() -> list[tuple]:
    valid_model = tiny_network.build_onnx_model()
    files = {
        1: valid_model,
        2: b"",
        3: valid_model[:-50],
        4: tiny_network.build_onnx_model(outputs=10),
        9: valid_model,
    }
    return [
        ("deep_points", version, timestamp_at(0), content)
        for version, content in files.items()
    ]


def model_outputs() -> list[tuple]:
    rng = np.random.default_rng(2)
    ids = [None, 1, *(row[0] for row in face_annotations())]
    zeros = [0.0] * 135
    invalid_outputs = [
        None,
        [],
        zeros,
        [0.0] * 137,
        *([invalid, *zeros] for invalid in (NAN, -INF, None)),
    ]

    def random_output() -> list[float]:
        return rng.normal(0, 0.3, 136).tolist()

    rows = [
        (
            n // 11,
            n % 11,
            "déep",
            1 + n % 3,
            annotation_id,
            [None, -7.5, 90][n % 3],
            random_output(),
            timestamp_at(n * 99),
        )
        for n, annotation_id in enumerate(ids)
    ]
    rows += [
        (50, n, "Déep", 1, 0, 1.0, output, timestamp_at(0))
        for n, output in enumerate(invalid_outputs)
    ]
    rows += [
        (60 + n % 2, n, "hot", 1, 3, None, [0.5, *zeros], timestamp_at(7))
        for n in range(300)
    ]
    rows += [
        (70, n, "lost", 1, None, None, [0.5, *zeros], timestamp_at(7))
        for n in range(300)
    ]
    return _shuffle_with_duplicates(rows, 3)


def scoring_requests() -> list[tuple]:
    valid_ids = [row[0] for row in face_annotations() if row[1] == "faces/hot.png"]
    requests = [
        valid_ids[:8],
        [0, 0, 3],
        valid_ids * 5,
        [0, None],
        [1],
        [0, -5],
        [0, 15],
        [None],
    ]
    rows = [
        (request_id, slot, annotation_id, timestamp_at(request_id))
        for request_id, annotation_ids in enumerate(requests)
        for slot, annotation_id in enumerate(annotation_ids)
    ]
    return _shuffle_with_duplicates(rows, 4)


def request_log() -> list[tuple]:
    rng, rows = np.random.default_rng(5), []
    for request_id in rng.permutation(900).tolist():
        instance = ["busy", "busy", "Busy", "same instant"][request_id % 4]
        end_time = (
            60 if instance == "same instant" else 900 * int(rng.integers(0, 40) ** 1.5)
        )
        duration = rng.choice([0, -1.5, 0.000001, 0.25, 3, request_id / 8])
        image_count = [None, 0, 8, 2**31 - 1, 1][request_id % 5]
        error = rng.choice([None, None, "", "it broke " * 300])
        model = ("keypoint_net", 1 + request_id % 2)
        rows.append(
            (
                request_id,
                instance,
                *model,
                timestamp_at(end_time - duration),
                timestamp_at(end_time),
                image_count,
                error,
            )
        )
    rows += [
        (
            -n,
            "down",
            "déep",
            1,
            timestamp_at(0),
            timestamp_at(1800 * n),
            None,
            f"error {n}",
        )
        for n in (1, 2, 3)
    ]
    return _shuffle_with_duplicates(rows, 6)


def build_tables(spark) -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    gradient = encode_png(gradient_image(40, 48))
    images = _image_files(
        convert_png(spark, gradient, "jpeg"), convert_png(spark, gradient, "gif")
    )
    filenames = [None, "", 'quo"te\n.png', "同じ.png", "同じ.png"]
    uploads = [
        (n, timestamp_at(n), filenames[n % 5], content)
        for n, (_, content) in enumerate(images * 2)
    ]
    builders = (
        annotation_files,
        face_annotations,
        face_images,
        training_runs,
        step_log,
        epoch_weights,
        model_versions,
        exported_networks,
        model_outputs,
        scoring_requests,
        request_log,
    )
    return {
        **{builder.__name__: builder() for builder in builders},
        "image_files": [(path, timestamp_at(3), content) for path, content in images],
        "uploads": _shuffle_with_duplicates(uploads, 7),
    }
