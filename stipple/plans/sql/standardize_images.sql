SELECT image_path, row_no,
       [
           (level::FLOAT / 255::FLOAT - 0.5::FLOAT) / 0.5::FLOAT
           FOR level IN row_levels
       ] AS row_values,
       list_min(row_values) AS min_value, list_max(row_values) AS max_value
FROM (
    SELECT image_path, (place // width)::INTEGER AS row_no, list(level ORDER BY place) AS row_levels
    FROM (
        SELECT image_path, width, unnest(levels) AS level, unnest(range(len(levels))) AS place
        FROM readable_pictures
    )
    GROUP BY ALL
)
