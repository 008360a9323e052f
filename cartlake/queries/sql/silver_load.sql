SELECT
    entity,
    count(run_date) AS bronze_rows,
    count(run_date) - count(key) AS rejected_rows,
    count(DISTINCT key) FILTER (run_date < '2018-01-01') AS first_load_rows,
    count(DISTINCT key) - first_load_rows AS inserted_rows,
    count(DISTINCT key) AS silver_rows
FROM unnest([
    'customers', 'orders', 'order_items', 'order_payments', 'order_reviews', 'products', 'sellers', 'geolocation'
]) AS listed(entity)
LEFT JOIN entity_rows USING (entity)
GROUP BY entity
