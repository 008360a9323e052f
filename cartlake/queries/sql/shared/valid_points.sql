SELECT DISTINCT
    geolocation_zip_code_prefix AS zip_code_prefix,
    try_cast(geolocation_lat AS DOUBLE) AS lat,
    try_cast(geolocation_lng AS DOUBLE) AS lng
FROM bronze_geolocation
WHERE zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
