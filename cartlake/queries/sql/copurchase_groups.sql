WITH RECURSIVE neighbours AS (
    SELECT product_id, count(product_b) AS link_count, min(product_b) AS smallest
    FROM (SELECT DISTINCT product_id FROM basket_products) LEFT JOIN product_links ON product_a = product_id
    GROUP BY product_id
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM neighbours WHERE smallest IS NULL OR product_id < smallest
    UNION
    SELECT product_b, origin FROM reached JOIN product_links ON product_a = product_id WHERE origin < product_b
)
SELECT product_id AS product_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size,
    link_count
FROM reached JOIN neighbours USING (product_id)
GROUP BY product_id, link_count
