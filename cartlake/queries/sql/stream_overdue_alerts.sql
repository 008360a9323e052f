SELECT order_id, min(v.run_date) AS first_alert_run, count(DISTINCT v.run_date) AS overdue_runs,
    n.order_status AS current_status, coalesce(n.order_status IN ('delivered', 'canceled'), false) AS is_resolved
FROM typed_orders v JOIN newest_orders n USING (order_id)
WHERE coalesce(v.order_status, '') NOT IN ('delivered', 'canceled') AND v.estimated_ts < v.run_date::TIMESTAMP
GROUP BY order_id, n.order_status
