SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM basket_products a JOIN basket_products b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
HAVING count(*) >= 2
