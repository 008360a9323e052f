SELECT customer_state, count(DISTINCT order_id) AS num_orders, format('{:,.2f}', sum(total)::DOUBLE) AS total_revenue
FROM sold_items JOIN newest_customers USING (customer_id)
GROUP BY customer_state
ORDER BY sum(total) DESC NULLS LAST, customer_state NULLS LAST
