SELECT
    order_id, order_item_id, customer_id AS customer_key, product_id AS product_key, seller_id AS seller_key, date_key,
    price::DOUBLE AS sales_amount, freight_value::DOUBLE AS freight_amount, total::DOUBLE AS total_amount,
    order_status, coalesce(price > 500, false) AS is_high_ticket
FROM sold_items
