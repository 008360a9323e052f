SELECT *, 2 * 6371 * asin(sqrt(
    sin(radians(lat - centre_lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(lng - centre_lng) / 2) ** 2
)) AS distance_km
FROM (
    SELECT *, median(lat) OVER prefix AS centre_lat, median(lng) OVER prefix AS centre_lng
    FROM valid_points
    WINDOW prefix AS (PARTITION BY zip_code_prefix)
)
WHERE distance_km > 25
