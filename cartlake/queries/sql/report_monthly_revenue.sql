SELECT
    year(date_key)::INT AS year, month(date_key)::INT AS month, quarter(date_key)::INT AS quarter,
    format('{:,.2f}', sum(total)::DOUBLE) AS total_revenue_brl, count(DISTINCT order_id) AS total_orders
FROM sold_items
WHERE year(date_key) BETWEEN 2016 AND 2025
GROUP BY ALL
ORDER BY year DESC, month DESC
