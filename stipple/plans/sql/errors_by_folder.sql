SELECT model_name, model_version, regexp_extract(image_path, '(?s)^(.*)/', 1) AS folder,
       count(*) AS n_samples, count(DISTINCT image_path) AS n_pictures, avg(sample_mse) AS mse,
       mse / nullif(any_value(overall), 0) AS mse_ratio
FROM (
    SELECT *, avg(sample_mse) OVER (PARTITION BY model_name, model_version) AS overall
    FROM outputs JOIN sample_errors USING (batch_id, slot)
)
GROUP BY model_name, model_version, folder
