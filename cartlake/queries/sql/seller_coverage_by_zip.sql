WITH demand AS (
    SELECT zip_code_prefix, lat, lng, count(*) AS customer_count
    FROM newest_customers JOIN zip_positions ON zip_code_prefix = customer_zip_code_prefix
    GROUP BY ALL
), distances AS (
    SELECT a.zip_code_prefix, if(a.zip_code_prefix = b.zip_code_prefix, 0, 2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
    ))) AS km
    FROM demand a, newest_sellers JOIN zip_positions b ON b.zip_code_prefix = seller_zip_code_prefix
)
SELECT zip_code_prefix, customer_count, count(km) AS sellers_in_reach, min(km) AS nearest_seller_km
FROM demand LEFT JOIN (FROM distances WHERE km <= 50) USING (zip_code_prefix)
GROUP BY ALL
