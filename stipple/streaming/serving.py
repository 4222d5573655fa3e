"""Streaming jobs for model serving: upload scoring, request metrics and output evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import get_output_dir
from stipple.constants import (
    CANDIDATE_NAME,
    CANDIDATE_VERSION,
    SERVED_NAME,
    SERVED_VERSION,
)
from stipple.functions.numbers import or_zero
from stipple.functions.points import (
    first_point,
    flatten_points,
    mean_point_distance,
    centroid,
)
from stipple.functions.times import utc_date
from stipple.operators import accuracy, monitoring, scoring
from stipple.operators.registry import VERSION_KEY
from stipple.plans import inputs
from stipple.sources.tables import read_table
from stipple.streaming.runner import MicroBatch, TriggerConfig, StreamJob

_DAILY_KEY = (*VERSION_KEY, "scored_on")
_DAILY_SUM_COLUMNS = ("n_samples", "n_skipped", "squared_error")
_DAILY_SCHEMA = (
    "model_name string, model_version int, scored_on date, "
    "n_samples bigint, n_skipped bigint, squared_error double"
)


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
) -> DataFrame:
    """Load a model once and append one JSON response per incoming upload to ``responses``."""
    job = StreamJob(
        spark, data_dir, get_output_dir(spark, "stream_predictions", out_dir), pace
    )
    model = inputs.load_if_available(
        inputs.registered_model, spark, data_dir, name, version
    )
    responses = scoring.score_uploads(
        scoring.deduplicate_uploads(job.source("uploads")), model
    )
    path = f"{job.folder}/responses"
    job.run(responses.writeStream.format("json").option("path", path))

    landmarks = F.col("landmarks")
    results = spark.read.schema(responses.schema).json(path)
    return results.select(
        "upload_id",
        "filename",
        monitoring.request_status(F.col("error").isNull()).alias("status"),
        or_zero(F.array_size(landmarks)).alias("n_points"),
        *centroid(landmarks).named("mean"),
        *first_point(flatten_points(landmarks)),
    )


def stream_shadow_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    name: str = SERVED_NAME,
    version: int = SERVED_VERSION,
    candidate_name: str = CANDIDATE_NAME,
    candidate_version: int = CANDIDATE_VERSION,
) -> DataFrame:
    """Score incoming uploads with the served and candidate models, and compare their landmarks.

    One JSON record per upload and model is appended to ``responses``. If a model fails to load,
    only that model's predictions fail.
    """
    job = StreamJob(
        spark,
        data_dir,
        get_output_dir(spark, "stream_shadow_predictions", out_dir),
        pace,
    )
    versions = {
        "served": (name, version),
        "candidate": (candidate_name, candidate_version),
    }
    models = {
        role: inputs.load_if_available(
            inputs.registered_model, spark, data_dir, *version_key
        )
        for role, version_key in versions.items()
    }
    id_cols = ["upload_id", "filename"]
    scored = scoring.score_uploads_per_model(
        scoring.deduplicate_uploads(job.source("uploads")), models
    )
    records = scored.unpivot(id_cols, list(models), "model", "of").select(
        *id_cols, "model", "of.*"
    )
    path = f"{job.folder}/responses"
    job.run(records.writeStream.format("json").option("path", path))

    landmarks = {
        role: F.when(F.col("model") == role, F.col("landmarks")) for role in models
    }
    grouped = spark.read.schema(records.schema).json(path).groupBy(*id_cols)
    return grouped.agg(
        *(F.first(col, True).alias(role) for role, col in landmarks.items())
    ).select(
        *id_cols,
        *(
            monitoring.request_status(F.isnotnull(role)).alias(f"{role}_status")
            for role in models
        ),
        *centroid(F.col("candidate")).named("mean"),
        mean_point_distance(*map(F.col, models)).alias("mean_gap"),
    )


def stream_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each instance's request and token counts, latest latency and throughput."""
    job = StreamJob(
        spark, data_dir, get_output_dir(spark, "stream_metrics", out_dir), pace
    )
    group_keys = ["instance_name"]
    outcomes = monitoring.request_outcomes(job.source("request_log"), group_keys)
    return job.keep_current(
        monitoring.metric_totals(outcomes, group_keys), "metrics", group_keys
    )


def stream_hourly_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track hourly request metrics per model version; late rows update their event-time hour."""
    job = StreamJob(
        spark, data_dir, get_output_dir(spark, "stream_hourly_requests", out_dir), pace
    )
    hourly_metrics = monitoring.hourly_requests(job.source("request_log"))
    return job.keep_current(
        hourly_metrics, "hourly_requests", [*VERSION_KEY, "hour_start"]
    )


def stream_model_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each model version's daily mean squared error as its outputs arrive.

    Each micro-batch validates and joins only the annotations it references, salting skewed keys.
    """
    job = StreamJob(
        spark, data_dir, get_output_dir(spark, "stream_model_errors", out_dir), pace
    )
    annotations = read_table(spark, data_dir, "face_annotations")
    daily_errors = job.keyed_table("daily_errors", _DAILY_KEY, _DAILY_SCHEMA)

    def update_daily_errors(batch: MicroBatch) -> None:
        prefiltered = batch.narrow(annotations, ["annotation_id"])
        new_sums = accuracy.logged_error_sums(batch.rows, prefiltered, _DAILY_KEY).drop(
            "distance"
        )
        partial_sums = new_sums.unionByName(batch.matching(daily_errors, _DAILY_KEY))
        totals = partial_sums.groupBy(*_DAILY_KEY).agg(
            *(F.sum(name).alias(name) for name in _DAILY_SUM_COLUMNS)
        )
        daily_errors.upsert(totals, batch.tag)

    outputs = accuracy.deduplicate_outputs(job.source("model_outputs"))
    job.for_each_batch(
        outputs.withColumn("scored_on", utc_date("scored_at")), update_daily_errors
    )
    return daily_errors.read().select(
        *_DAILY_KEY, "n_samples", "n_skipped", accuracy.mse()
    )
