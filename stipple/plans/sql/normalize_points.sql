SELECT annotation_id, point_no, unit_x, unit_y, cx AS centred_x, cy AS centred_y
FROM annotated_points
