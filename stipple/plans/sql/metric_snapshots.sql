WITH hours AS (
    SELECT instance_name, unnest(range(min(hour_no), max(hour_no) + 1)) AS hour_no
    FROM requests
    GROUP BY instance_name
),
standing AS (
    SELECT instance_name, hour_no, seconds AS latency_seconds,
           count(*) FILTER (succeeded) OVER so_far AS n_success,
           count(*) FILTER (NOT succeeded) OVER so_far AS n_failed,
           (sum(images) OVER so_far)::BIGINT AS n_images
    FROM requests
    WINDOW so_far AS (PARTITION BY instance_name ORDER BY ended_at, request_id)
    QUALIFY lead(hour_no) OVER so_far IS DISTINCT FROM hour_no
)
SELECT instance_name, to_timestamp(hour_no * 3600) AS hour_start, n_success, n_failed,
       196 * n_images AS input_tokens, 68 * n_images AS output_tokens, latency_seconds
FROM hours ASOF JOIN standing USING (instance_name, hour_no)
