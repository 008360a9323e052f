SELECT order_id, order_purchase_date, date_trunc('month', purchase_ts)::DATE AS purchase_month,
    customer_unique_id, customer_state
FROM newest_orders JOIN newest_customers USING (customer_id)
WHERE year(purchase_ts) BETWEEN 2016 AND 2025 AND customer_unique_id IS NOT NULL
