SELECT model_name, model_version,
       row_number() OVER (
           PARTITION BY model_name, model_version ORDER BY sample_mse DESC, batch_id, slot
       )::INTEGER AS place,
       batch_id, slot, annotation_id, image_path, sample_mse AS mse
FROM outputs JOIN sample_errors USING (batch_id, slot)
QUALIFY place <= 8
