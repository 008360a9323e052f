SELECT
    order_id, order_item_id, product_id, seller_id,
    try_cast(trim(shipping_limit_date) AS TIMESTAMP) AS shipping_limit_ts,
    try_cast(price AS DECIMAL(18, 2)) AS price,
    try_cast(freight_value AS DECIMAL(18, 2)) AS freight_value,
    run_date, ingested_at
FROM bronze_order_items
