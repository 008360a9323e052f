SELECT
    freight_value::DOUBLE AS freight, weight_g, weight_class,
    2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
    )) AS km
FROM sold_items
JOIN newest_products USING (product_id)
JOIN newest_sellers USING (seller_id)
JOIN newest_customers USING (customer_id)
JOIN zip_positions a ON a.zip_code_prefix = seller_zip_code_prefix
JOIN zip_positions b ON b.zip_code_prefix = customer_zip_code_prefix
