"""Batch and streaming readers for the input tables, with explicit schemas.

A table named ``t`` is the Parquet file or directory ``<data_dir>/t.parquet``. Jobs never modify it.
To overlay the outputs of earlier jobs, pass ``with_outputs("/data", "/runs/a")`` as ``data_dir``: a
scoring job then finds the model that run ``a`` registered.
"""

from pyspark.sql import DataFrame, SparkSession

from stipple.sources import files
from stipple.sources.literals import create_dataframe
from stipple.sources.outputs import KeyedTable, OutputTable, read_report, write_report

SCHEMAS = {
    "annotation_files": "file_path string, modified_at timestamp, xml_text string",
    "image_files": "image_path string, modified_at timestamp, file_bytes binary",
    "face_annotations": (
        "annotation_id bigint, image_path string, crops map<string,string>, "
        "landmarks array<array<float>>"
    ),
    "face_images": "image_path string, height int, width int, pixels binary",
    "uploads": "upload_id bigint, received_at timestamp, filename string, file_bytes binary",
    "training_runs": (
        "run_id string, experiment string, run_name string, model_name string, num_epochs int, "
        "status string, started_at timestamp, ended_at timestamp"
    ),
    "step_log": (
        "run_id string, epoch int, phase string, step int, loss double, logged_at timestamp"
    ),
    "epoch_weights": "run_id string, epoch int, saved_at timestamp, weights array<float>",
    "model_versions": (
        "model_name string, model_version int, run_id string, registered_at timestamp, "
        "weights array<float>"
    ),
    "exported_networks": (
        "model_name string, model_version int, exported_at timestamp, network_bytes binary"
    ),
    "model_outputs": (
        "batch_id bigint, slot int, model_name string, model_version int, annotation_id bigint, "
        "angle double, raw_output array<float>, scored_at timestamp"
    ),
    "scoring_requests": "request_id bigint, slot int, annotation_id bigint, received_at timestamp",
    "request_log": (
        "request_id bigint, instance_name string, model_name string, model_version int, "
        "started_at timestamp, ended_at timestamp, num_images int, error_message string"
    ),
}

# Maps an input table to the output tables that overlay it and the key used to upsert their rows.
# Without a key, the output replaces the whole table.
_OUTPUT_OVERLAYS = {
    "face_annotations": (["face_annotations"], None),
    "face_images": (["pictures"], ["image_path"]),
    "model_versions": (["model_versions"], None),
    "training_runs": (["training_runs"], ["run_id"]),
    "step_log": (["step_log"], ["run_id", "epoch", "phase", "step"]),
    "epoch_weights": (["checkpoints", "epoch_weights"], ["run_id", "epoch"]),
}


class _OverlayPath(str):
    """A data directory path that also holds the output directories to overlay on it."""

    out_dirs: tuple[str, ...] = ()


def with_outputs(data_dir: str, *out_dirs: str) -> str:
    """Return ``data_dir`` overlaid with the job outputs in ``out_dirs``, given oldest first."""
    overlay_path = _OverlayPath(data_dir)
    overlay_path.out_dirs = (*getattr(data_dir, "out_dirs", ()), *map(str, out_dirs))
    return overlay_path


def publish(spark: SparkSession, out_dir: str, subfolder: str) -> None:
    """Atomically add all the tables in ``subfolder`` to those of its output directory."""
    write_report(spark, f"{out_dir}/published", subfolder=subfolder)


def get_published_dir(spark: SparkSession, out_dir: str) -> str:
    """Return the most recently published subdirectory, or ``out_dir`` if there is none."""
    report = read_report(spark, f"{out_dir}/published")
    return f"{out_dir}/{report['subfolder']}" if report else out_dir


def _apply_overlay(df: DataFrame, name: str, overlay_dir: str) -> DataFrame:
    spark, (output_names, join_keys) = df.sparkSession, _OUTPUT_OVERLAYS.get(
        name, ((), None)
    )
    for output_name in output_names:
        output_table = OutputTable(spark, f"{overlay_dir}/{output_name}")
        if output_name == "pictures":
            output_table = KeyedTable(spark, output_table.path, join_keys, df.schema)
        if output_table.exists():
            updates = output_table.read()
            unchanged = (
                df.join(updates, join_keys, "left_anti") if join_keys else df.limit(0)
            )
            df = updates.unionByName(unchanged, allowMissingColumns=True).select(
                *df.columns
            )
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame, applying any output overlays."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    for out_dir in getattr(data_dir, "out_dirs", ()):
        for overlay_dir in dict.fromkeys([get_published_dir(spark, out_dir), out_dir]):
            df = _apply_overlay(df, name, overlay_dir)
    return df


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return create_dataframe(spark, [], SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    """Read an input table as a stream; ``options`` are passed to Spark's file source."""
    # The source rejects a plain file path, but accepts a glob that matches a file or a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
