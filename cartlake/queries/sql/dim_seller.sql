SELECT seller_id AS seller_key, seller_city, seller_state, lat AS seller_lat, lng AS seller_lng
FROM newest_sellers LEFT JOIN first_points ON seller_zip_code_prefix = geolocation_zip_code_prefix
