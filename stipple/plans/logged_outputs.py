"""Jobs that evaluate the logged outputs of served models against the annotations."""

from pyspark.sql import DataFrame, SparkSession

from stipple.cluster import get_output_dir
from stipple.functions import points
from stipple.operators import accuracy
from stipple.operators.accuracy import OUTPUT_KEY
from stipple.sources.outputs import OutputTable
from stipple.sources.tables import read_table


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("model_outputs", "face_annotations")
    ]


def _read_scored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.get_scored_outputs(*_read_tables(spark, data_dir))


def outputs_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode complete output vectors into one row per landmark, in frame pixels."""
    outputs = accuracy.get_complete_outputs(
        read_table(spark, data_dir, "model_outputs")
    )
    frame_point = points.to_frame_pixels(accuracy.predicted_point())
    return outputs.select("*", points.explode_points()).select(
        *OUTPUT_KEY, "point_no", "annotation_id", *frame_point.named("frame")
    )


def outputs_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map predictions back to source image pixels by inverting the rotation and crop."""
    return accuracy.to_source_points(_read_scored_outputs(spark, data_dir)).select(
        *OUTPUT_KEY, "point_no", "image_path", "source_x", "source_y"
    )


def preview_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to eight samples from the start of each model version's latest batch."""
    return accuracy.preview_batches(*_read_tables(spark, data_dir))


def pair_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each predicted landmark with its ground truth, in frame pixels."""
    coordinate_cols = ("pred_x", "pred_y", "true_x", "true_y")
    return accuracy.pair_points(_read_scored_outputs(spark, data_dir)).select(
        *OUTPUT_KEY, "point_no", "annotation_id", *coordinate_cols, "distance"
    )


def batch_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error and number of skipped rows for each logged batch."""
    outputs, annotations = _read_tables(spark, data_dir)
    sums = accuracy.logged_error_sums(
        accuracy.deduplicate_outputs(outputs), annotations, ["batch_id"]
    )
    return sums.select("batch_id", "n_samples", "n_skipped", accuracy.mse())


def point_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landmarks have the highest error for each model version."""
    return accuracy.point_errors(_read_scored_outputs(spark, data_dir))


def errors_by_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each model version's error by source image folder."""
    # Materialize the sums, since they are used twice and are tiny compared with the log.
    table = OutputTable(
        spark, f"{get_output_dir(spark, 'errors_by_folder', out_dir)}/folder_sums"
    )
    sums = table.replace(
        accuracy.folder_error_sums(_read_scored_outputs(spark, data_dir))
    )
    return accuracy.errors_by_folder(sums)


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight samples with the highest error for each model version."""
    return accuracy.worst_predictions(_read_scored_outputs(spark, data_dir))


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model version's landmark errors."""
    return accuracy.error_quantiles(_read_scored_outputs(spark, data_dir))


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the annotation table each model version's random batches have covered."""
    return accuracy.sample_coverage(*_read_tables(spark, data_dir))
