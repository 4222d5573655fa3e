WITH turned AS (
    SELECT angle, point_no, greatest(
        abs(cx * cos(radians(angle)) + cy * sin(radians(angle))),
        abs(cy * cos(radians(angle)) - cx * sin(radians(angle)))
    ) AS reach
    FROM (SELECT *, unnest([-10, 0, 10]) AS angle FROM annotated_points)
)
SELECT angle, point_no, count(*) AS n_points, count(*) FILTER (reach > 0.5) AS n_outside,
       max(reach) AS max_reach
FROM turned
GROUP BY angle, point_no
