SELECT customer_id AS customer_key, customer_unique_id, customer_city, customer_state,
    lat AS customer_lat, lng AS customer_lng
FROM newest_customers LEFT JOIN first_points ON customer_zip_code_prefix = geolocation_zip_code_prefix
