-- A NaN is printed without its sign bit.
SELECT run_id, epoch,
       replace(
           printf('Epoch: %d  Train Loss: %.4f  Valid Loss: %.4f', epoch, train_loss, e.valid_loss),
           '-nan', 'nan'
       ) AS epoch_line,
       CASE WHEN improved THEN printf(
           'Minimum Validation Loss of %.4f at epoch %d/%d', e.valid_loss, epoch, num_epochs
       ) END AS saved_line
FROM epochs AS e
JOIN validated_epochs USING (run_id, epoch)
JOIN training_runs USING (run_id)
WHERE train_steps > 0
