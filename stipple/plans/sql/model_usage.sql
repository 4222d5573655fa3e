SELECT model_name, model_version, count(registered_at) > 0 AS registered,
       count(*) FILTER (succeeded) AS n_success, count(*) FILTER (NOT succeeded) AS n_failed,
       coalesce(sum(images), 0)::BIGINT AS n_images, avg(throughput) AS mean_throughput,
       sum(images) FILTER (throughput IS NOT NULL) / sum(seconds) FILTER (throughput IS NOT NULL)
           AS overall_throughput,
       max(ended_at) AS last_ended_at
FROM requests FULL JOIN model_versions USING (model_name, model_version)
GROUP BY model_name, model_version
