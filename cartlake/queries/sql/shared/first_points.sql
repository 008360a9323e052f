SELECT
    geolocation_zip_code_prefix,
    geolocation_lat AS lat, geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state
FROM bronze_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY geolocation_zip_code_prefix
    ORDER BY run_date, ingested_at, lat NULLS LAST, lng NULLS LAST, city NULLS LAST, state NULLS LAST
) = 1
