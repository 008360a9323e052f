SELECT product_key, position, amount::DOUBLE AS gmv, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN so_far - amount < 0.80 * whole THEN 'A' WHEN so_far - amount < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT product_id AS product_key, sum(price) AS amount, row_number() OVER w AS position,
        sum(sum(price)) OVER w AS so_far, sum(sum(price)) OVER () AS whole
    FROM sold_items
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(price) > 0
    WINDOW w AS (ORDER BY sum(price) DESC, product_id)
)
