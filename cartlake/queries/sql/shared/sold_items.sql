SELECT
    order_id, order_item_id, customer_id, product_id, seller_id, order_purchase_date AS date_key,
    price, freight_value, price + freight_value AS total, order_status, shipping_limit_ts, shipped_ts, delay_days
FROM newest_items JOIN newest_orders USING (order_id)
