"""Tests that streaming results are unaffected by row order, batching, duplicates and replays."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from stipple.operators.scoring import score_uploads
from stipple.plans import inputs
from stipple.sources import folders
from stipple.sources.outputs import KeyedTable
from stipple.streaming import deliveries, runs, serving
from stipple.streaming.runner import TriggerConfig
from tests import by_hand, odd_tables
from tests.odd_tables import NAN, timestamp_at
from tests.support import (
    assert_rows_match,
    append_rows,
    encode_png,
    read_table_rows,
    write_tables,
    read_output_rows,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def run_stream_with_restarts(
    spark, job, source_tables: list[str], base_dir, monkeypatch
):
    """Stream the edge-case tables in three chunks, restarting the job from its checkpoint.

    Except for `stream_predictions`, one run is made to fail between an upsert and its commit.
    """
    tables = odd_tables.build_tables(spark)
    out_dir = str(base_dir / "out")
    chunks = {
        name: [tables[name][start::3] for start in range(3)] for name in source_tables
    }
    data_dir = write_tables(
        base_dir, {**tables, **{name: chunks[name][0] for name in source_tables}}
    )
    job(spark, data_dir, out_dir)
    for name in source_tables:
        for rows in chunks[name][1:]:
            append_rows(base_dir, name, rows)

    original_upsert = KeyedTable.upsert

    def upsert_and_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped between the write and the commit")

    if job is not serving.stream_predictions:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped between"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_and_fail)
            job(spark, data_dir, out_dir, ONE_FILE_PER_TRIGGER)
    return job(spark, data_dir, out_dir, ONE_FILE_PER_TRIGGER)


def newest_annotations(spark, data_dir: str) -> list[dict]:
    paths = [row["image_path"] for row in by_hand.accepted_elements(data_dir)]
    return [
        {
            **{name: row[name] for name in ("image_path", "file_path", "element_no")},
            "n_elements": paths.count(path),
            **by_hand.box_columns(row),
            **dict(zip(("first_x", "first_y"), row["landmarks"][0])),
        }
        for path, row in by_hand.latest_per_image(data_dir).items()
    ]


def upserted_pictures(spark, data_dir: str) -> list[dict]:
    existing_paths = {
        row["image_path"] for row in read_table_rows(data_dir, "face_images")
    }
    incoming = by_hand.grey_images(spark, data_dir, "image_files")
    readable = by_hand.pictures(data_dir) | incoming
    expected = []
    for path in existing_paths | set(incoming):
        action = (
            "kept"
            if path not in incoming
            else "replaced" if path in existing_paths else "inserted"
        )
        stats = (
            (*readable[path].shape, readable[path].mean())
            if path in readable
            else [None] * 3
        )
        columns = ("image_path", "action", "readable", "height", "width", "mean_level")
        expected.append(dict(zip(columns, (path, action, path in readable, *stats))))
    return expected


def responses(spark, data_dir: str) -> list[dict]:
    decoded = by_hand.grey_images(spark, data_dir, "uploads")
    expected = {}
    weights = by_hand.registered_weights(data_dir)
    for upload in read_table_rows(data_dir, "uploads"):
        upload_id = upload["upload_id"]
        values = ("failed", 0, None, None, None, None)
        if upload_id in decoded:
            outputs = by_hand.predict(weights, by_hand.resize(decoded[upload_id]))
            points = (outputs.reshape(68, 2) + 0.5) * 224
            values = ("success", 68, *points.mean(axis=0), *points[0])
        columns = (
            "filename",
            "status",
            "n_points",
            "mean_x",
            "mean_y",
            "first_x",
            "first_y",
        )
        expected[upload_id] = {
            "upload_id": upload_id,
            **dict(zip(columns, (upload["filename"], *values))),
        }
    return list(expected.values())


FILE_STREAM_CASES = pytest.mark.parametrize(
    "job, streamed, expected, key",
    [
        (
            deliveries.stream_annotations,
            "annotation_files",
            newest_annotations,
            "image_path",
        ),
        (deliveries.stream_images, "image_files", upserted_pictures, "image_path"),
        (serving.stream_predictions, "uploads", responses, "upload_id"),
    ],
)


@FILE_STREAM_CASES
def test_file_streams_in_single_run(spark, data_dir, job, streamed, expected, key):
    assert_rows_match(job(spark, data_dir), expected(spark, data_dir), [key])


@FILE_STREAM_CASES
def test_file_streams_recover_after_restart(
    spark, odd_dir, tmp_path, monkeypatch, job, streamed, expected, key
):
    result_df = run_stream_with_restarts(spark, job, [streamed], tmp_path, monkeypatch)
    assert_rows_match(result_df, expected(spark, odd_dir), [key])
    if streamed == "annotation_files":
        rejected = [row for row in by_hand.elements(odd_dir) if row["reason"]]
        assert len(read_output_rows(spark, tmp_path / "out/annotation_rejects")) == len(
            rejected
        )
    if streamed == "image_files":
        assert len(read_output_rows(spark, tmp_path / "out/picture_rejects")) == 7


def test_images_added_to_input_directory_are_scored_exactly_once(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "answers")
    input_dir.mkdir()
    model = inputs.registered_model(spark, odd_dir, "keypoint_net", 1)
    scored_df = score_uploads(
        folders.read_uploads(spark, str(input_dir), stream=True), model
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    image = odd_tables.random_pixels(1, 20, 30)
    for name, content in (("face.png", encode_png(image)), ("junk.png", b"junk")):
        (input_dir / name).write_bytes(content)
        writer.trigger(availableNow=True).start(out_dir).awaitTermination()

    valid_row, corrupt_row = spark.read.parquet(out_dir).orderBy("filename").collect()
    expected = (by_hand.predict(model.weights, by_hand.resize(image)) + 0.5) * 224
    assert [value for point in valid_row.landmarks for value in point] == pytest.approx(
        expected
    )
    assert corrupt_row.error and corrupt_row.landmarks is None


def test_late_rows_update_best_checkpoint(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})

    def append_and_get_best_epochs(table: str, *rows: tuple) -> list[int]:
        append_rows(data_dir, table, list(rows))
        result_df = runs.stream_best_checkpoints(spark, data_dir, str(tmp_path / "out"))
        return [row.epoch for row in result_df.collect()]

    def make_step(epoch: int, step: int, loss: float) -> tuple:
        return "run", epoch, "valid", step, loss, timestamp_at(0)

    assert (
        append_and_get_best_epochs("epoch_weights", ("run", 1, timestamp_at(0), [1.0]))
        == []
    )
    assert append_and_get_best_epochs(
        "step_log", make_step(1, 1, 0.5), make_step(2, 1, 0.25)
    ) == [1]
    assert append_and_get_best_epochs(
        "epoch_weights", ("run", 2, timestamp_at(0), [2.0])
    ) == [2]
    assert append_and_get_best_epochs("step_log", make_step(2, 2, 2.0)) == [1]
    assert (
        append_and_get_best_epochs(
            "step_log", make_step(1, 2, NAN), make_step(2, 3, NAN)
        )
        == []
    )


def test_processing_time_trigger_picks_up_appended_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    out_dir = tmp_path / "out"

    def await_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (out_dir / f"checkpoint/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        args = (spark, data_dir, str(out_dir), TriggerConfig("200 milliseconds"))
        future = pool.submit(runs.stream_epoch_losses, *args)
        try:
            for step in (1, 2):
                await_batch(step - 1)
                append_rows(
                    data_dir,
                    "step_log",
                    [("run", 1, "train", step, step / 2, timestamp_at(0))],
                )
            await_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().collect() == [("run", 1, "train", 2, 2, 1.0, 0.75, None)]


def test_stream_preserves_session_config(spark, odd_dir):
    original_conf = spark.conf.getAll
    serving.stream_metrics(spark, odd_dir)
    assert spark.conf.getAll == original_conf


def test_state_partition_count_is_configurable(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    serving.stream_metrics(
        spark, odd_dir, str(tmp_path), TriggerConfig(state_partitions=3)
    )
    partition_ids = {
        path.name for path in (tmp_path / "checkpoint/state/0").glob("[0-9]*")
    }
    assert partition_ids == {"0", "1", "2"} and spark.conf.getAll == original_conf
