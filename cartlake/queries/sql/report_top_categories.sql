SELECT category, cents / 100 AS gmv,
    sign(cents) * ((2 * abs(cents) + prices) // nullif(2 * prices, 0)) / 100 AS avg_ticket
FROM (
    SELECT product_category_name AS category, (sum(price) * 100)::BIGINT AS cents, count(price) AS prices
    FROM sold_items JOIN newest_products USING (product_id)
    GROUP BY ALL
)
ORDER BY cents DESC NULLS LAST, category NULLS LAST
LIMIT 10
