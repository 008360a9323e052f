WITH dated AS (
    FROM sold_items WHERE year(date_key) BETWEEN 2016 AND 2025
), days AS (
    SELECT date_key, count(DISTINCT order_id) AS order_count, coalesce(sum(total), 0) AS amount
    FROM (SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS date_key FROM dated)
    LEFT JOIN dated USING (date_key)
    GROUP BY date_key
)
SELECT
    date_key, order_count, amount::DOUBLE AS revenue,
    (SELECT sum(amount) FROM days e WHERE d.date_key - e.date_key BETWEEN 0 AND 6)::DOUBLE AS revenue_7d,
    (SELECT sum(amount) FROM days e WHERE e.date_key BETWEEN date_trunc('month', d.date_key) AND d.date_key)::DOUBLE
        AS revenue_month_to_date,
    (SELECT amount FROM days e WHERE e.date_key = d.date_key - 364)::DOUBLE AS revenue_year_ago
FROM days d
