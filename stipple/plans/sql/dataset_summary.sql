WITH both_tables AS (
    SELECT *, annotation_id IS NOT NULL AND reason IS NULL AS is_valid
    FROM judged_annotations FULL JOIN judged_pictures USING (image_path)
)
SELECT regexp_extract(image_path, '(?s)^(.*)/', 1) AS folder,
       count(annotation_id) AS n_annotations,
       count(reason) AS n_invalid,
       count(*) FILTER (is_valid AND readable IS NULL) AS n_missing,
       count(*) FILTER (is_valid AND NOT readable) AS n_unreadable,
       count(*) FILTER (is_valid AND readable) AS n_usable,
       count(*) FILTER (is_valid AND readable AND (
           box_left < 0 OR box_top < 0
           OR box_left::BIGINT + box_width > width OR box_top::BIGINT + box_height > height
       )) AS n_overhanging,
       count(DISTINCT image_path) FILTER (readable IS NOT NULL) AS n_pictures,
       count(*) FILTER (annotation_id IS NULL) AS n_unannotated
FROM both_tables
GROUP BY folder
