SELECT annotation_id, box_left, box_top, box_width, box_height,
       len(landmarks)::INTEGER AS n_points, reason
FROM judged_annotations
