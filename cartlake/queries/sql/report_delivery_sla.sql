SELECT delivery_status_detail, speed_class, order_count,
    ((20 * days_late + late_orders) // nullif(2 * late_orders, 0)) / 10 AS avg_delay_days
FROM (
    SELECT delivery_status_detail, speed_class, count(*) AS order_count,
        sum(delay_days) FILTER (delay_days > 0) AS days_late, count(*) FILTER (delay_days > 0) AS late_orders
    FROM order_deliveries
    WHERE year(date_key) >= 2017
    GROUP BY ALL
)
ORDER BY order_count DESC, delivery_status_detail, speed_class
