SELECT batch_id, slot, point_no, image_path,
       box_left + box_width * (u * cos(t) - v * sin(t) + 0.5) AS source_x,
       box_top + box_height * (u * sin(t) + v * cos(t) + 0.5) AS source_y
FROM paired_points
