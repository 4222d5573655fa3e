SELECT model_name, model_version, point_no, count(*) AS n_points, avg(distance) AS mean_distance,
       sqrt(avg(distance ** 2)) AS rms_distance, max(distance) AS max_distance
FROM paired_points
GROUP BY model_name, model_version, point_no
