SELECT split, (SELECT count(*) FROM valid_annotations) AS n_total,
       count(annotation_id) AS n_rows, batch_size, ceil(n_rows / batch_size)::BIGINT AS n_steps,
       (n_rows - greatest(n_steps - 1, 0) * batch_size)::INTEGER AS last_batch_size
FROM (VALUES ('train', 64), ('valid', 8)) AS splits (split, batch_size)
LEFT JOIN valid_annotations USING (split)
GROUP BY split, batch_size
