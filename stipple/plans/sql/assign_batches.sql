WITH placed AS (
    SELECT *, CASE split WHEN 'train' THEN 64 ELSE 8 END AS batch_size,
           row_number() OVER (
               PARTITION BY epoch, split
               ORDER BY md5('42|shuffle|' || epoch || '|' || annotation_id)
           ) - 1 AS place
    FROM (SELECT annotation_id, split, unnest(range(1, 6))::INTEGER AS epoch FROM valid_annotations)
)
SELECT annotation_id, epoch, split, (place // batch_size + 1)::INTEGER AS step,
       (place % batch_size)::INTEGER AS slot
FROM placed
