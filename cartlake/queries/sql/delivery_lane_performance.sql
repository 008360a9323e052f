SELECT seller_state, customer_state, count(*) AS order_count, count(*) FILTER (delay_days > 0) AS late_orders,
    late_orders / order_count AS late_share, median(lead_time_days)::DOUBLE AS median_lead_days
FROM (
    SELECT DISTINCT order_id, seller_state, customer_state, delay_days, lead_time_days
    FROM newest_orders JOIN newest_items USING (order_id)
    JOIN newest_sellers USING (seller_id) JOIN newest_customers USING (customer_id)
    WHERE order_status = 'delivered'
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY seller_state, customer_state
