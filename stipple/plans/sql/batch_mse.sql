SELECT batch_id, count(sample_mse) AS n_samples, count(*) - count(sample_mse) AS n_skipped,
       avg(sample_mse) AS mse
FROM outputs LEFT JOIN sample_errors USING (batch_id, slot)
GROUP BY batch_id
