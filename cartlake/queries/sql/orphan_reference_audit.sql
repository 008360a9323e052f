WITH pointers(entity, column_name, missing_value, target) AS (
    SELECT 'order_items', 'order_id', order_id, 'orders' FROM newest_items
    UNION ALL SELECT 'order_items', 'product_id', product_id, 'products' FROM newest_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id, 'sellers' FROM newest_items
    UNION ALL SELECT 'order_payments', 'order_id', order_id, 'orders' FROM newest_payments
    UNION ALL SELECT 'order_reviews', 'order_id', order_id, 'orders' FROM newest_reviews
    UNION ALL SELECT 'orders', 'customer_id', customer_id, 'customers' FROM newest_orders
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', customer_zip_code_prefix, 'geolocation'
        FROM newest_customers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix, 'geolocation' FROM newest_sellers
)
SELECT entity, column_name, missing_value, count(*) AS row_count
FROM pointers p
WHERE missing_value IS NOT NULL
    AND NOT EXISTS (FROM entity_rows e WHERE e.entity = p.target AND e.key[1] = p.missing_value)
GROUP BY ALL
