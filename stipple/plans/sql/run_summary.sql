WITH last_epochs AS (
    SELECT run_id, max(epoch) AS last_epoch, arg_max(valid_loss, epoch) AS last_loss
    FROM validated_epochs
    GROUP BY run_id
)
SELECT run_id, status, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
       (SELECT count(*) FROM steps WHERE steps.run_id = training_runs.run_id) AS n_steps,
       last_epoch, last_loss, best_loss, coalesce(last_loss = best_loss, false) AS last_is_best
FROM training_runs
LEFT JOIN last_epochs USING (run_id)
LEFT JOIN best_epochs USING (run_id)
