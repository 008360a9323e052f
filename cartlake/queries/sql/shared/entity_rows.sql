-- Every bronze row with its key, null if a key column is, and its other source values.
SELECT 'orders' AS entity, if(order_id IS NULL, NULL, [order_id]) AS key, run_date, ingested_at, source_file,
    [customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
     order_delivered_customer_date, order_estimated_delivery_date] AS raw_values
FROM bronze_orders
UNION ALL
SELECT 'order_items', if(order_id || order_item_id IS NULL, NULL, [order_id, order_item_id]),
    run_date, ingested_at, source_file, [product_id, seller_id, shipping_limit_date, price, freight_value]
FROM bronze_order_items
UNION ALL
SELECT 'order_payments', if(order_id || payment_sequential IS NULL, NULL, [order_id, payment_sequential]),
    run_date, ingested_at, source_file, [payment_type, payment_installments, payment_value]
FROM bronze_order_payments
UNION ALL
SELECT 'order_reviews', if(review_id IS NULL, NULL, [review_id]), run_date, ingested_at, source_file,
    [order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
     review_answer_timestamp]
FROM bronze_order_reviews
UNION ALL
SELECT 'products', if(product_id IS NULL, NULL, [product_id]), run_date, ingested_at, source_file,
    [product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
     product_weight_g, product_length_cm, product_height_cm, product_width_cm]
FROM bronze_products
UNION ALL
SELECT 'customers', if(customer_id IS NULL, NULL, [customer_id]), run_date, ingested_at, source_file,
    [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state]
FROM bronze_customers
UNION ALL
SELECT 'sellers', if(seller_id IS NULL, NULL, [seller_id]), run_date, ingested_at, source_file,
    [seller_zip_code_prefix, seller_city, seller_state]
FROM bronze_sellers
UNION ALL
SELECT 'geolocation', if(geolocation_zip_code_prefix IS NULL, NULL, [geolocation_zip_code_prefix]),
    run_date, ingested_at, source_file, [geolocation_lat, geolocation_lng, geolocation_city, geolocation_state]
FROM bronze_geolocation
