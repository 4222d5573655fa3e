SELECT annotation_id, image_path,
       CASE readable WHEN true THEN 'readable' WHEN false THEN 'unreadable' ELSE 'missing' END
           AS status,
       whole.height, whole.width, list_sum(levels)::BIGINT AS pixel_sum
FROM face_annotations
LEFT JOIN judged_pictures USING (image_path)
LEFT JOIN readable_pictures AS whole USING (image_path)
