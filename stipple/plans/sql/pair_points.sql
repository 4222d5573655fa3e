SELECT batch_id, slot, point_no, annotation_id,
       (u + 0.5) * 224 AS pred_x, (v + 0.5) * 224 AS pred_y,
       (tx + 0.5) * 224 AS true_x, (ty + 0.5) * 224 AS true_y, distance
FROM paired_points
