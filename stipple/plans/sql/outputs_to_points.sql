SELECT batch_id, slot, point_no, annotation_id,
       (u + 0.5) * 224 AS frame_x, (v + 0.5) * 224 AS frame_y
FROM output_points
