WITH numbered AS (
    SELECT *, lead(succeeded, 1, false) OVER in_order AS success_follows,
           row_number() OVER in_order - row_number() OVER (
               PARTITION BY instance_name, succeeded ORDER BY ended_at, request_id
           ) AS stretch
    FROM requests
    WINDOW in_order AS (PARTITION BY instance_name ORDER BY ended_at, request_id)
)
SELECT instance_name, first(request_id ORDER BY ended_at, request_id) AS first_request_id,
       min(ended_at) AS first_ended_at, max(ended_at) AS last_ended_at, count(*) AS n_requests,
       first(error_message ORDER BY ended_at, request_id) AS first_error,
       bool_or(success_follows) AS recovered
FROM numbered
WHERE NOT succeeded
GROUP BY instance_name, stretch
HAVING count(*) >= 2
