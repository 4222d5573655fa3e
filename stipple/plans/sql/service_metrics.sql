SELECT series[1] AS metric, series[2] AS label, coalesce(series[3], 0)::DOUBLE AS metric_value
FROM (
    SELECT unnest([
        ('inference_requests_total', 'success', count(*) FILTER (succeeded)),
        ('inference_requests_total', 'failed', count(*) FILTER (NOT succeeded)),
        ('inference_tokens_total', 'input', 196 * sum(images)),
        ('inference_tokens_total', 'output', 68 * sum(images)),
        ('inference_latency_seconds', '', last(seconds ORDER BY ended_at, request_id)),
        ('inference_throughput_images_per_second_count', '', count(throughput)),
        ('inference_throughput_images_per_second_sum', '', sum(throughput))
    ]) AS series
    FROM requests
)
