"""Monitoring jobs that analyze the scoring services' request log."""

from pyspark.sql import DataFrame, SparkSession

from stipple.operators import monitoring
from stipple.sources.tables import read_table


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's status, duration, token counts and throughput."""
    return monitoring.request_outcomes(_read_request_log(spark, data_dir)).select(
        "request_id",
        "status",
        "elapsed_seconds",
        "input_tokens",
        "output_tokens",
        "throughput",
    )


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service metrics over the full log, each with a name, labels and a value."""
    return monitoring.service_metrics(
        monitoring.request_outcomes(_read_request_log(spark, data_dir))
    )


def metrics_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's metrics in the Prometheus text exposition format."""
    group_cols = ["instance_name"]
    outcomes_df = monitoring.request_outcomes(
        _read_request_log(spark, data_dir), group_cols
    )
    return monitoring.format_prometheus_lines(
        monitoring.service_metrics(outcomes_df, group_cols)
    )


def request_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a throughput report line for each successful request with a positive duration."""
    return monitoring.request_report_lines(
        monitoring.request_outcomes(_read_request_log(spark, data_dir))
    )


def metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct end-of-hour snapshots of each instance's counters and latency gauge."""
    return monitoring.metric_snapshots(_read_request_log(spark, data_dir))


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic across model versions, including unused and unregistered versions."""
    registry_df = read_table(spark, data_dir, "model_versions")
    return monitoring.model_usage(_read_request_log(spark, data_dir), registry_df)


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instance's median and tail latency, which a latest-value gauge cannot show."""
    return monitoring.latency_quantiles(_read_request_log(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed requests for each instance."""
    return monitoring.failure_streaks(_read_request_log(spark, data_dir))
