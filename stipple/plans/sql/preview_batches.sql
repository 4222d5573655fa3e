WITH latest AS (
    SELECT model_name, model_version, last(batch_id ORDER BY scored_at, batch_id) AS batch_id
    FROM outputs
    GROUP BY model_name, model_version
)
SELECT model_name, model_version, slot, batch_id, annotation_id, image_path, is_complete
FROM outputs
JOIN latest USING (model_name, model_version, batch_id)
LEFT JOIN face_annotations USING (annotation_id)
QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY slot) <= 8
