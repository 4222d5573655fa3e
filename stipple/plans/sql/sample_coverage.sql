WITH counted AS (
    SELECT model_name, model_version, count(known.annotation_id) AS n_draws,
           (SELECT count(*) FROM face_annotations) AS n_annotations,
           count(DISTINCT known.annotation_id) AS n_seen
    FROM outputs LEFT JOIN face_annotations AS known USING (annotation_id)
    GROUP BY model_name, model_version
)
SELECT *, n_seen / nullif(n_annotations, 0) AS coverage FROM counted
