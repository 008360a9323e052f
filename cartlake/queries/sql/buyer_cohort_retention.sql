SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS order_count, cohort_size,
    active_buyers / cohort_size AS retention
FROM buyer_orders JOIN (
    SELECT customer_unique_id, min(purchase_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM buyer_orders GROUP BY customer_unique_id
) USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
