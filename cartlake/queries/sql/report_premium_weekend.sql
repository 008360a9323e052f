SELECT order_id, order_item_id, customer_city, total::DOUBLE AS total_amount, dayname(date_key) AS day_name
FROM sold_items JOIN newest_customers USING (customer_id)
WHERE price > 500 AND isodow(date_key) >= 6 AND year(date_key) BETWEEN 2016 AND 2025
ORDER BY total DESC NULLS LAST, order_id, order_item_id
LIMIT 20
