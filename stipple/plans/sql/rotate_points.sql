SELECT annotation_id, angle, point_no,
       cx * cos(radians(angle)) + cy * sin(radians(angle)) AS target_x,
       cy * cos(radians(angle)) - cx * sin(radians(angle)) AS target_y
FROM (SELECT *, unnest([-10, 10]) AS angle FROM annotated_points)
