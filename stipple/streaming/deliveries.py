"""Streaming file ingestion. Invalid files are quarantined and never fail the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import get_output_dir
from stipple.functions.boxes import box_columns
from stipple.functions.points import first_point
from stipple.operators import annotations, pixels, samples
from stipple.operators.annotations import DELIVERY_KEY
from stipple.sources.outputs import KeyedTable, OutputTable
from stipple.sources.tables import SCHEMAS, read_table
from stipple.streaming.runner import MicroBatch, TriggerConfig, StreamJob

_PATH_KEY = ("image_path",)
_LATEST_SCHEMA = (
    "image_path string, n_elements bigint, modified_at timestamp, file_path string, "
    "element_no int, crops map<string,string>, landmarks array<array<float>>"
)


def stream_annotations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest XML files as they arrive and upsert the latest annotation for each image."""
    job = StreamJob(
        spark, data_dir, get_output_dir(spark, "stream_annotations", out_dir), pace
    )
    latest_annotations = job.keyed_table("annotations", _PATH_KEY, _LATEST_SCHEMA)
    quarantine = OutputTable(spark, f"{job.folder}/annotation_rejects")

    def upsert_batch(batch: MicroBatch) -> None:
        quarantine.append(annotations.rejected_elements(batch.rows), batch.tag)
        accepted = annotations.accepted_elements(batch.rows).withColumn(
            "n_elements", F.lit(1)
        )
        candidates = accepted.unionByName(batch.matching(latest_annotations, _PATH_KEY))
        latest_annotations.upsert(annotations.latest_per_image(candidates), batch.tag)

    elements = annotations.validate_elements(
        job.source("annotation_files", spread_by="file_path")
    )
    job.for_each_batch(elements.drop("boxes", "box"), upsert_batch)
    return annotations.with_geometry(latest_annotations.read()).select(
        "image_path",
        "n_elements",
        *DELIVERY_KEY,
        *box_columns(F.col("box")),
        *first_point(F.col("coordinates")),
    )


def stream_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Decode image files as they arrive and upsert them into a copy of the image table.

    Assumes each path arrives once. In the copy, ``modified_at`` is null for rows never upserted.
    """
    job = StreamJob(
        spark, data_dir, get_output_dir(spark, "stream_images", out_dir), pace
    )
    schema = f"{SCHEMAS['face_images']}, modified_at timestamp"
    images = KeyedTable(spark, f"{job.folder}/pictures", _PATH_KEY, schema)
    quarantine = OutputTable(spark, f"{job.folder}/picture_rejects")
    original = read_table(spark, data_dir, "face_images")
    images.build_once(
        lambda: original.withColumn("modified_at", F.lit(None).cast("timestamp"))
    )

    def upsert_batch(batch: MicroBatch) -> None:
        is_decoded = F.col("height").isNotNull()
        quarantine.append(
            pixels.as_image_rejects(batch.rows.filter(~is_decoded)), batch.tag
        )
        images.upsert(batch.rows.filter(is_decoded), batch.tag)

    job.for_each_batch(
        pixels.decode_images(job.source("image_files", spread_by="image_path")),
        upsert_batch,
    )
    action = (
        F.when(F.col("modified_at").isNull(), "kept")
        .when(F.col("was_there"), "replaced")
        .otherwise("inserted")
    )
    return (
        samples.measure_images(images.read(), pixels.MEAN_LEVEL)
        .join(
            original.select("image_path", F.lit(True).alias("was_there")),
            "image_path",
            "left",
        )
        .select(
            "image_path",
            action.alias("action"),
            "readable",
            "height",
            "width",
            "mean_level",
        )
    )
