SELECT
    zip_code_prefix, lat AS stored_lat, lng AS stored_lng, centre_lat, centre_lng,
    if(abs(y) <= 90 AND abs(x) <= 180, 2 * 6371 * asin(least(1, sqrt(abs(
        sin(radians(y - centre_lat) / 2) ** 2
        + cos(radians(y)) * cos(radians(centre_lat)) * sin(radians(x - centre_lng) / 2) ** 2
    )))), NULL) AS distance_km,
    (SELECT count(*) FROM newest_customers WHERE customer_zip_code_prefix = zip_code_prefix) AS customer_count
FROM (SELECT *, try_cast(lat AS DOUBLE) AS y, try_cast(lng AS DOUBLE) AS x FROM first_points)
JOIN (
    SELECT zip_code_prefix, median(lat) AS centre_lat, median(lng) AS centre_lng FROM valid_points GROUP BY ALL
) ON zip_code_prefix = geolocation_zip_code_prefix
WHERE coalesce(distance_km > 25, true)
