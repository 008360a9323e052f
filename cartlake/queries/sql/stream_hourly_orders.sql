SELECT date_trunc('hour', purchase_ts) AS window_start, date_trunc('hour', purchase_ts) + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT order_id) AS order_count
FROM typed_orders
WHERE purchase_ts IS NOT NULL
GROUP BY ALL
