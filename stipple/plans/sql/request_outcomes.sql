SELECT request_id, CASE WHEN succeeded THEN 'success' ELSE 'failed' END AS status,
       seconds AS elapsed_seconds, 196 * images AS input_tokens, 68 * images AS output_tokens,
       throughput
FROM requests
