SELECT customer_unique_id, recency_days, frequency, spent::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_unique_id, (DATE '2018-07-01' - max(order_purchase_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency, coalesce(sum(price + freight_value), 0) AS spent
    FROM newest_orders JOIN newest_customers USING (customer_id) LEFT JOIN newest_items USING (order_id)
    WHERE order_purchase_date BETWEEN '2016-01-01' AND '2018-06-30'
        AND order_status IS DISTINCT FROM 'canceled' AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
