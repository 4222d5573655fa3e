WITH turned AS (
    SELECT split, annotation_id,
           cx * cos(radians(angle)) + cy * sin(radians(angle)) AS x,
           cy * cos(radians(angle)) - cx * sin(radians(angle)) AS y
    FROM annotated_points JOIN augmentation USING (annotation_id)
    WHERE epoch = 1
)
SELECT split, (SELECT count(*) FROM valid_annotations) AS n_total,
       count(DISTINCT annotation_id) AS n_images, count(x) AS n_points,
       count(*) FILTER (abs(x) > 0.5 OR abs(y) > 0.5) AS n_outside,
       avg(x) AS mean_x, avg(y) AS mean_y
FROM (VALUES ('train'), ('valid')) AS splits (split) LEFT JOIN turned USING (split)
GROUP BY split
