"""Request, token, latency and throughput metrics of the scoring services.

The aggregates are written once, over the columns of ``request_outcomes``, and serve batch jobs
and streams alike.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipple.constants import INPUT_TOKENS, OUTPUT_TOKENS
from stipple.functions import times
from stipple.functions.numbers import or_zero
from stipple.functions.quantiles import tail_quantiles
from stipple.operators.ordered import (
    with_cumulative_measures,
    range_blocks,
    running_count,
)
from stipple.operators.registry import VERSION_KEY
from stipple.operators.skew import deduplicate

SUCCESS, FAILED = "success", "failed"

# The published metric names and labels, and the column of ``metric_totals`` behind each.
METRICS = (
    ("inference_requests_total", SUCCESS, "n_success"),
    ("inference_requests_total", FAILED, "n_failed"),
    ("inference_tokens_total", "input", "input_tokens"),
    ("inference_tokens_total", "output", "output_tokens"),
    ("inference_latency_seconds", "", "latency_seconds"),
    ("inference_throughput_images_per_second_count", "", "throughput_count"),
    ("inference_throughput_images_per_second_sum", "", "throughput_sum"),
)
_LABEL_NAMES = {"inference_requests_total": "status", "inference_tokens_total": "type"}


def request_status(succeeded: Column) -> Column:
    """The status word for a request that did or did not succeed."""
    return F.when(succeeded, SUCCESS).otherwise(FAILED)


def request_throughput() -> Column:
    """Images per second, defined only for a success that took a positive time."""
    elapsed = F.col("elapsed_seconds")
    return F.when(
        F.col("succeeded") & (elapsed > 0), F.try_divide("num_images", elapsed)
    )


def with_outcome(requests: DataFrame) -> DataFrame:
    """Add status, tokens and throughput to ``succeeded``, ``num_images`` and the elapsed time."""
    images = or_zero("num_images").cast("long")
    return requests.withColumns(
        {
            "status": request_status(F.col("succeeded")),
            "input_tokens": images * INPUT_TOKENS,
            "output_tokens": images * OUTPUT_TOKENS,
            "throughput": request_throughput(),
        }
    )


def request_outcomes(request_log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each logged request once, with its outcome and the ``keep`` columns; works on streams too.

    Messages are reduced to a flag first, so long ones are never shuffled.
    """
    narrow = request_log.select(
        "request_id",
        *keep,
        "ended_at",
        "num_images",
        F.col("error_message").isNull().alias("succeeded"),
        times.elapsed_seconds("started_at", "ended_at").alias("elapsed_seconds"),
    )
    # A stream should remember only ids. A batch must group by text to keep its hash aggregate.
    identity = ["request_id"] if request_log.isStreaming else ["request_id", *keep]
    return with_outcome(deduplicate(narrow, identity))


def request_totals() -> list[Column]:
    """The aggregates ``n_success`` and ``n_failed``."""
    succeeded = F.col("succeeded")
    return [
        F.count_if(succeeded).alias("n_success"),
        F.count_if(~succeeded).alias("n_failed"),
    ]


def token_totals() -> list[Column]:
    """The aggregates ``input_tokens`` and ``output_tokens``, failed requests included."""
    return [
        or_zero(F.sum(name)).alias(name) for name in ("input_tokens", "output_tokens")
    ]


def latest_latency() -> Column:
    """The aggregate ``latency_seconds``: the duration of the request that ended last."""
    return F.max_by("elapsed_seconds", F.struct("ended_at", "request_id")).alias(
        "latency_seconds"
    )


def throughput_summary() -> list[Column]:
    """The aggregates ``throughput_count`` and ``throughput_sum``."""
    return [
        F.count("throughput").alias("throughput_count"),
        or_zero(F.sum("throughput")).alias("throughput_sum"),
    ]


def metric_totals(outcomes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """All four service metrics as one row per group; works on streams too."""
    return outcomes.groupBy(*group).agg(
        *request_totals(), *token_totals(), latest_latency(), *throughput_summary()
    )


def service_metrics(outcomes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The service metrics as rows of ``metric``, ``label`` and ``metric_value``."""
    series = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(label).alias("label"),
            or_zero(column).cast("double").alias("metric_value"),
        )
        for metric, label, column in METRICS
    ]
    return metric_totals(outcomes, group).select(*group, F.inline(F.array(*series)))


def format_prometheus_lines(metrics: DataFrame) -> DataFrame:
    """Add ``line``: a row of per-instance ``service_metrics`` in the Prometheus text format."""
    instance = F.replace(
        F.regexp_replace("instance_name", r'([\\"])', r"\\$1"),
        F.lit("\n"),
        F.lit(r"\n"),
    )
    label_name = F.create_map(
        *(F.lit(text) for pair in _LABEL_NAMES.items() for text in pair)
    )
    label = F.concat(
        F.lit(","), label_name[F.col("metric")], F.lit('="'), "label", F.lit('"')
    )
    parts = ("metric", instance, F.coalesce(label, F.lit("")), "metric_value")
    return metrics.withColumn("line", F.format_string('%s{instance="%s"%s} %s', *parts))


def request_report_lines(outcomes: DataFrame) -> DataFrame:
    """The line that a scoring process prints after each request that has a throughput."""
    rounded = F.expr("format_number(throughput, '0.00')")
    line = F.format_string("Throughput: %s images/sec", rounded)
    return outcomes.filter(F.col("throughput").isNotNull()).select(
        "request_id", line.alias("line")
    )


def hourly_requests(request_log: DataFrame) -> DataFrame:
    """Traffic, worst latency and throughput per model version and hour; works on streams too."""
    hour_start = times.hour_start(times.hour_number("ended_at")).alias("hour_start")
    return (
        request_outcomes(request_log, VERSION_KEY)
        .groupBy(*VERSION_KEY, hour_start)
        .agg(
            *request_totals(),
            *token_totals(),
            F.max("elapsed_seconds").alias("max_seconds"),
            F.avg("throughput").alias("mean_throughput"),
        )
    )


def metric_snapshots(request_log: DataFrame) -> DataFrame:
    """Each instance's counters and latency gauge as they stood after every hour, idle ones too.

    Requests are summed per hour first, so an instance's window holds one row per hour at most.
    """
    counters = ("n_success", "n_failed", "input_tokens", "output_tokens")
    hours = (
        request_outcomes(request_log, ["instance_name"])
        .groupBy("instance_name", times.hour_number("ended_at").alias("hour"))
        .agg(*request_totals(), *token_totals(), latest_latency())
    )
    history = Window.partitionBy("instance_name").orderBy("hour")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = hours.select(
        "instance_name",
        "hour",
        F.coalesce(F.lead("hour").over(history) - 1, "hour").alias("until"),
        *(F.sum(name).over(so_far).alias(name) for name in counters),
        "latency_seconds",
    )
    return standing.withColumn("hour", F.explode(F.sequence("hour", "until"))).select(
        "instance_name",
        times.hour_start(F.col("hour")).alias("hour_start"),
        *counters,
        "latency_seconds",
    )


def model_usage(request_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Traffic and throughput of every model version that is served, registered or both."""

    def measured(column: str) -> Column:
        return F.sum(F.when(F.col("throughput").isNotNull(), F.col(column)))

    usage = (
        request_outcomes(request_log, VERSION_KEY)
        .groupBy(*VERSION_KEY)
        .agg(
            *request_totals(),
            F.sum("num_images").alias("n_images"),
            F.avg("throughput").alias("mean_throughput"),
            (measured("num_images") / measured("elapsed_seconds")).alias(
                "overall_throughput"
            ),
            F.max("ended_at").alias("last_ended_at"),
        )
    )
    registered = registry.select(*VERSION_KEY, F.lit(True).alias("registered"))
    unused = {"registered": False, "n_success": 0, "n_failed": 0, "n_images": 0}
    return registered.join(usage, list(VERSION_KEY), "full").fillna(unused)


def latency_quantiles(request_log: DataFrame) -> DataFrame:
    """The median, tail and greatest duration per instance and status."""
    return (
        request_outcomes(request_log, ["instance_name"])
        .groupBy("instance_name", "status")
        .agg(
            F.count("*").alias("n_requests"),
            *tail_quantiles("elapsed_seconds"),
            F.max("elapsed_seconds").alias("max_seconds"),
        )
    )


def failure_streaks(request_log: DataFrame, min_length: int = 2) -> DataFrame:
    """Unbroken runs of failures of one instance, and whether a success came after them.

    The failures of one streak are those with the same number of successes before them.
    """
    order = ["ended_at", "request_id"]
    succeeded = F.col("error_message").isNull()
    requests = request_log.select("instance_name", *order, "error_message").distinct()
    blocks = range_blocks(
        request_log, "instance_name", F.unix_micros("ended_at"), "request_id"
    )
    successes = {"successes": running_count(succeeded)}
    return (
        with_cumulative_measures(
            requests, ["instance_name"], order, blocks, successes, with_totals=True
        )
        .filter(~succeeded)
        .groupBy("instance_name", "successes", "successes_total")
        .agg(
            F.min(F.struct(*order, "error_message")).alias("first"),
            F.max("ended_at").alias("last_ended_at"),
            F.count("*").alias("n_requests"),
        )
        .filter(F.col("n_requests") >= min_length)
        .select(
            "instance_name",
            F.col("first.request_id").alias("first_request_id"),
            F.col("first.ended_at").alias("first_ended_at"),
            "last_ended_at",
            "n_requests",
            F.col("first.error_message").alias("first_error"),
            (F.col("successes") < F.col("successes_total")).alias("recovered"),
        )
    )
