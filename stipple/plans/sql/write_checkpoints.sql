SELECT run_id, epoch, valid_loss, len(weights)::INTEGER AS n_weights,
       coalesce(list_sum([abs(w::DOUBLE) FOR w IN weights]), 0) AS weight_size,
       epoch = max(epoch) OVER (PARTITION BY run_id) AS is_current
FROM validated_epochs JOIN epoch_weights USING (run_id, epoch)
WHERE improved
