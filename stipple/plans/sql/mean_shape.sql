SELECT point_no, count(*) AS n_points, avg(unit_x * 224) AS mean_x, avg(unit_y * 224) AS mean_y,
       stddev_pop(unit_x * 224) AS spread_x, stddev_pop(unit_y * 224) AS spread_y
FROM annotated_points
GROUP BY point_no
