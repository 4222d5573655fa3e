WITH last_weights AS (
    SELECT run_id, arg_max(weights, epoch) AS weights FROM epoch_weights GROUP BY run_id
),
highest AS (SELECT model_name, max(model_version) AS version FROM model_versions GROUP BY 1),
afterwards AS (
    SELECT model_name, model_version, run_id, false AS is_new, weights FROM model_versions
    UNION ALL
    SELECT model_name,
           coalesce(version, 0) + row_number() OVER (
               PARTITION BY model_name ORDER BY ended_at NULLS LAST, run_id
           )::INTEGER,
           run_id, true, weights
    FROM training_runs
    ANTI JOIN model_versions USING (model_name, run_id)
    JOIN last_weights USING (run_id)
    LEFT JOIN highest USING (model_name)
    WHERE status = 'FINISHED' AND model_name IS NOT NULL
)
SELECT * EXCLUDE (weights), len(weights)::INTEGER AS n_weights,
       CASE WHEN weights IS NOT NULL
            THEN coalesce(list_sum([abs(w::DOUBLE) FOR w IN weights]), 0) END AS weight_size
FROM afterwards
