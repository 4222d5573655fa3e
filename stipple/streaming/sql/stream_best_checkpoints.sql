SELECT run_id, epoch, valid_loss, len(weights)::INTEGER AS n_weights,
       coalesce(list_sum([abs(w::DOUBLE) FOR w IN weights]), 0) AS weight_size
FROM validated_epochs JOIN epoch_weights USING (run_id, epoch)
WHERE isfinite(valid_loss)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY valid_loss, epoch) = 1
