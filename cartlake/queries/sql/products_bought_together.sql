WITH counts AS (SELECT product_id, count(*) AS baskets FROM basket_products GROUP BY product_id)
SELECT product_a, product_b, pair_orders, a.baskets AS orders_a, b.baskets AS orders_b,
    pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT order_id) FROM basket_products) / (orders_a * orders_b) AS lift
FROM product_links JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
WHERE product_a < product_b
