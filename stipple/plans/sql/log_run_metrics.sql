SELECT run_id, experiment, run_name, 'MSE_Validation_loss' AS metric_key,
       coalesce(best_loss, 'infinity'::DOUBLE) AS metric_value, num_epochs AS step
FROM training_runs LEFT JOIN best_epochs USING (run_id)
WHERE status = 'FINISHED'
