SELECT experiment,
       row_number() OVER (PARTITION BY experiment ORDER BY best_loss, run_id)::INTEGER AS place,
       run_id, run_name, best_epoch, best_loss
FROM training_runs JOIN best_epochs USING (run_id)
WHERE status = 'FINISHED'
QUALIFY place <= 3
