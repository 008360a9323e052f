SELECT zip_code_prefix, first(name ORDER BY votes DESC, name) AS city, max(votes) AS city_votes,
    sum(votes)::BIGINT AS total_votes, count(*) AS name_count
FROM (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
        trim(regexp_replace(strip_accents(lower(geolocation_city)), '[\s\p{Z}]+', ' ', 'g')) AS name,
        count(*) AS votes
    FROM bronze_geolocation
    GROUP BY ALL
)
WHERE zip_code_prefix IS NOT NULL AND name <> ''
GROUP BY zip_code_prefix
