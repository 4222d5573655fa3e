SELECT request_id, printf('Throughput: %.2f images/sec', throughput) AS line
FROM requests
WHERE throughput IS NOT NULL
