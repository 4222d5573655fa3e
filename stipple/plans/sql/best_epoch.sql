SELECT run_id, coalesce(n_candidates, 0) AS n_candidates, best_epoch, best_loss
FROM (SELECT DISTINCT run_id FROM step_log) LEFT JOIN best_epochs USING (run_id)
