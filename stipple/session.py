"""SparkSession configuration tuned for image tables.

Every job also accepts a caller-provided session.
"""

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when not set by the caller or the cluster.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A row may hold megabytes of pixel data, so use a smaller reader batch size than the default.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    app_name: str = "stipple", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` overrides the startup settings and defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
