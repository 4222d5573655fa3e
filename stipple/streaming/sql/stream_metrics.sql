SELECT instance_name,
       count(*) FILTER (succeeded) AS n_success, count(*) FILTER (NOT succeeded) AS n_failed,
       196 * sum(images)::BIGINT AS input_tokens, 68 * sum(images)::BIGINT AS output_tokens,
       last(seconds ORDER BY ended_at, request_id) AS latency_seconds,
       count(throughput) AS throughput_count, coalesce(sum(throughput), 0) AS throughput_sum
FROM requests
GROUP BY instance_name
