WITH resolved AS (
    SELECT model_name, model_version,
           'models:/' || model_name || '/' || model_version AS model_uri, best_epoch,
           CASE WHEN saved.weights IS NULL THEN 'registry' ELSE 'checkpoint' END AS weights_from,
           coalesce(saved.weights, entry.weights) AS taken
    FROM model_versions AS entry
    LEFT JOIN best_epochs USING (run_id)
    LEFT JOIN epoch_weights AS saved ON saved.run_id = entry.run_id AND saved.epoch = best_epoch
)
SELECT * EXCLUDE (taken),
       coalesce(
           len([w FOR w IN taken IF isfinite(w)]) = len(taken)
           AND len(taken) IN [(g * g + 1) * 136 FOR g IN range(1, 225) IF 224 % g = 0],
           false
       ) AS loadable,
       len(taken)::INTEGER AS n_weights,
       CASE WHEN taken IS NOT NULL
            THEN coalesce(list_sum([abs(w::DOUBLE) FOR w IN taken]), 0) END AS weight_size
FROM resolved
