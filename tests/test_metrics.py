"""Tests for service metrics and their Prometheus text exposition."""

import json
import re

from stipple.plans import service
from stipple.streaming import serving
from tests.odd_tables import timestamp_at
from tests.support import run_reference_sql, write_tables


def test_metrics_match_hand_computed_values(spark, tmp_path):
    instance = 'odd "name"\\\n'
    requests = [(8, 2, None), (8, 0, None), (8, 1, ""), (None, 3, "broken")]
    log_rows = [
        (
            i,
            instance,
            "model",
            1,
            timestamp_at(10 * i),
            timestamp_at(10 * i + duration),
            image_count,
            error,
        )
        for i, (image_count, duration, error) in enumerate(requests)
    ]
    result = service.metrics_exposition(
        spark, write_tables(tmp_path, {"request_log": log_rows * 2})
    )
    label = r'instance="odd \"name\"\\\n"'
    assert [row.line for row in result.collect()] == [
        f'inference_requests_total{{{label},status="success"}} 2.0',
        f'inference_requests_total{{{label},status="failed"}} 2.0',
        f'inference_tokens_total{{{label},type="input"}} 4704.0',
        f'inference_tokens_total{{{label},type="output"}} 1632.0',
        f"inference_latency_seconds{{{label}}} 3.0",
        f"inference_throughput_images_per_second_count{{{label}}} 1.0",
        f"inference_throughput_images_per_second_sum{{{label}}} 4.0",
    ]


def test_parsed_exposition_matches_reference_sql(spark, data_dir):
    actual = {}
    for row in service.metrics_exposition(spark, data_dir).collect():
        instance, value = re.fullmatch(
            r'\w+\{instance=("[^"]*").*\} (\S+)', row.line
        ).groups()
        actual.setdefault(json.loads(instance), []).append(f"{float(value):.9g}")
    expected_rows = run_reference_sql(serving.stream_metrics, data_dir).to_pylist()
    assert actual == {
        row.pop("instance_name"): [f"{value:.9g}" for value in row.values()]
        for row in expected_rows
    }
