SELECT
    category, (row_number() OVER (PARTITION BY category ORDER BY amount DESC, product_key))::INT AS position,
    product_key, units, amount::DOUBLE AS gmv, gmv / nullif(sum(amount) OVER (PARTITION BY category), 0) AS gmv_share
FROM (
    SELECT product_category_name AS category, product_id AS product_key, count(*) AS units, sum(price) AS amount
    FROM sold_items JOIN newest_products USING (product_id)
    WHERE price IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
