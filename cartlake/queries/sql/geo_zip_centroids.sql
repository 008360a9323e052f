SELECT zip_code_prefix, coalesce(point_count, 0) AS point_count, lat, lng
FROM (SELECT geolocation_zip_code_prefix AS zip_code_prefix FROM first_points)
LEFT JOIN zip_positions USING (zip_code_prefix)
