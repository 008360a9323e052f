SELECT zip_code_prefix, count(*) AS point_count, avg(lat) AS lat, avg(lng) AS lng
FROM valid_points
GROUP BY zip_code_prefix
