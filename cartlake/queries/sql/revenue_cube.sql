SELECT grouping(year, customer_state, category)::INT AS level, year, customer_state, category,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(total)::DOUBLE AS revenue
FROM (
    SELECT order_id, total, year(date_key)::INT AS year, customer_state, product_category_name AS category
    FROM sold_items LEFT JOIN newest_customers USING (customer_id) LEFT JOIN newest_products USING (product_id)
)
GROUP BY CUBE (year, customer_state, category)
HAVING count(*) > 0
