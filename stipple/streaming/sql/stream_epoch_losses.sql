SELECT run_id, epoch, phase, count(*) AS n_steps, max(step) AS last_step,
       arg_max(loss, step) AS last_loss, avg(loss) AS mean_loss,
       min(step) FILTER (isnan(loss)) AS first_nan_step
FROM steps
GROUP BY run_id, epoch, phase
