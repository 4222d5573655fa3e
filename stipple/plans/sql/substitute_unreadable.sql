WITH usable AS (
    SELECT annotation_id AS source_id, image_path AS source_path, box_width,
           landmarks[1][1] AS first_x, landmarks[1][2] AS first_y,
           list_sum(levels)::BIGINT AS pixel_sum
    FROM valid_annotations JOIN readable_pictures USING (image_path)
),
chosen AS (
    SELECT annotation_id, coalesce(
        (SELECT min(source_id) FROM usable WHERE source_id >= annotation_id),
        (SELECT min(source_id) FROM usable)
    ) AS source_id
    FROM valid_annotations
)
SELECT * FROM chosen JOIN usable USING (source_id)
