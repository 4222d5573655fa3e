SELECT model_name, model_version, to_timestamp(hour_no * 3600) AS hour_start,
       count(*) FILTER (succeeded) AS n_success, count(*) FILTER (NOT succeeded) AS n_failed,
       196 * sum(images)::BIGINT AS input_tokens, 68 * sum(images)::BIGINT AS output_tokens,
       max(seconds) AS max_seconds, avg(throughput) AS mean_throughput
FROM requests
GROUP BY model_name, model_version, hour_no
