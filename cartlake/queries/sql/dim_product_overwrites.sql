WITH classed AS (
    SELECT product_id, run_date, ingested_at, product_category_name AS category,
        CASE WHEN product_weight_g < 2000 THEN 'Light' WHEN product_weight_g < 10000 THEN 'Medium' ELSE 'Heavy' END
            AS weight_class
    FROM typed_products
)
SELECT product_id AS product_key, o.category AS old_category, n.category AS new_category,
    o.weight_class AS old_weight_class, n.weight_class AS new_weight_class, n.run_date
FROM (
    FROM classed WHERE run_date < '2018-01-01'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run_date DESC, ingested_at DESC) = 1
) o JOIN (
    FROM classed QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run_date DESC, ingested_at DESC) = 1
) n USING (product_id)
WHERE o.category IS DISTINCT FROM n.category OR o.weight_class <> n.weight_class
