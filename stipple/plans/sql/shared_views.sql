-- Definitions that the other statements build on.
WITH typed_annotations AS (
    SELECT annotation_id, image_path, landmarks,
           box[1] AS box_left, box[2] AS box_top, box[3] AS box_width, box[4] AS box_height
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(crops[field], ' *[+-]?[0-9]+ *')
                 THEN try_cast(trim(crops[field]) AS INTEGER) END
            FOR field IN ['left', 'top', 'width', 'height']
        ] AS box
        FROM face_annotations
    )
),
judged_annotations AS (
    SELECT *, CASE
        WHEN box_left IS NULL OR box_top IS NULL OR box_width IS NULL OR box_height IS NULL
            THEN 'bad_box_field'
        WHEN box_width <= 0 OR box_height <= 0 THEN 'empty_box'
        WHEN len(landmarks) <> 68 THEN 'point_count'
        WHEN len([p FOR p IN landmarks IF len(p) = 2 AND isfinite(p[1]) AND isfinite(p[2])]) <> 68
            THEN 'bad_point'
    END AS reason
    FROM typed_annotations
),
valid_annotations AS (
    SELECT *, CASE
        WHEN ('0x' || md5('42|split|' || annotation_id)[1:8])::BIGINT / 2 ** 32 < 0.9::DOUBLE
        THEN 'train' ELSE 'valid'
    END AS split
    FROM judged_annotations
    WHERE reason IS NULL
),
annotated_points AS (
    SELECT * EXCLUDE (landmarks),
           (landmarks[point_no + 1][1]::DOUBLE - box_left) / box_width AS unit_x,
           (landmarks[point_no + 1][2]::DOUBLE - box_top) / box_height AS unit_y,
           unit_x - 0.5 AS cx, unit_y - 0.5 AS cy
    FROM (SELECT *, unnest(range(68))::INTEGER AS point_no FROM valid_annotations)
),
augmentation AS (
    SELECT annotation_id, epoch, -10 + 20 * u[1] AS angle, 0.7 + 0.6 * u[2] AS brightness,
           0.7 + 0.6 * u[3] AS contrast, u[4] < 0.5 AS brightness_first
    FROM (
        SELECT *, [
            ('0x' || md5('42|augment|' || epoch || '|' || annotation_id)[i:i + 7])::BIGINT / 2 ** 32
            FOR i IN [1, 9, 17, 25]
        ] AS u
        FROM (SELECT annotation_id, unnest(range(1, 6))::INTEGER AS epoch FROM valid_annotations)
    )
),
judged_pictures AS (
    SELECT *, coalesce(
        height > 0 AND width > 0 AND octet_length(pixels) = height::BIGINT * width, false
    ) AS readable
    FROM face_images
),
readable_pictures AS (
    SELECT image_path, height, width,
           [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(pixels), '..')] AS levels
    FROM judged_pictures
    WHERE readable
),
steps AS (SELECT DISTINCT * FROM step_log),
epochs AS (
    SELECT run_id, epoch,
           count(*) FILTER (phase = 'train') AS train_steps,
           count(*) FILTER (phase = 'valid') AS valid_steps,
           avg(loss) FILTER (phase = 'train') AS train_loss,
           avg(loss) FILTER (phase = 'valid') AS valid_loss
    FROM steps
    WHERE phase IN ('train', 'valid')
    GROUP BY run_id, epoch
),
validated_epochs AS (
    SELECT run_id, epoch, valid_loss,
           min(CASE WHEN isfinite(valid_loss) THEN valid_loss END) OVER (
               PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS best_before,
           isfinite(valid_loss) AND coalesce(valid_loss < best_before, true) AS improved
    FROM epochs
    WHERE valid_steps > 0
),
best_epochs AS (
    SELECT run_id, count(*)::INTEGER AS n_candidates,
           first(epoch ORDER BY valid_loss, epoch) AS best_epoch, min(valid_loss) AS best_loss
    FROM epochs
    WHERE isfinite(valid_loss)
    GROUP BY run_id
),
outputs AS (
    SELECT *, coalesce(
        len(raw_output) = 136 AND len([v FOR v IN raw_output IF isfinite(v)]) = 136, false
    ) AS is_complete
    FROM (SELECT DISTINCT ON (batch_id, slot) * FROM model_outputs)
),
output_points AS (
    SELECT * EXCLUDE (raw_output), radians(coalesce(angle, 0)) AS t,
           raw_output[2 * point_no + 1]::DOUBLE AS u, raw_output[2 * point_no + 2]::DOUBLE AS v
    FROM (SELECT *, unnest(range(68))::INTEGER AS point_no FROM outputs WHERE is_complete)
),
paired_points AS (
    SELECT *, cx * cos(t) + cy * sin(t) AS tx, cy * cos(t) - cx * sin(t) AS ty,
           (u - tx) ** 2 + (v - ty) ** 2 AS square, 224 * sqrt(square) AS distance
    FROM output_points JOIN annotated_points USING (annotation_id, point_no)
),
sample_errors AS (
    SELECT batch_id, slot, image_path, sum(square ORDER BY point_no) / 136 AS sample_mse
    FROM paired_points
    GROUP BY ALL
),
requests AS (
    SELECT *, error_message IS NULL AS succeeded,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
           coalesce(num_images, 0)::BIGINT AS images,
           CASE WHEN succeeded AND seconds > 0 THEN num_images / seconds END AS throughput,
           floor(epoch_us(ended_at) / 3600e6)::BIGINT AS hour_no
    FROM (SELECT DISTINCT * FROM request_log)
)
