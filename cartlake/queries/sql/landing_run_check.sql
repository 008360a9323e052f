WITH registered AS (
    SELECT unnest([
        'customers', 'orders', 'order_items', 'order_payments', 'order_reviews', 'products', 'sellers',
        'geolocation', 'product_category_name_translation'
    ]) AS entity
)
SELECT
    run_date, entity, count(source_file) AS file_count, coalesce(sum(file_size), 0)::BIGINT AS total_bytes,
    epoch_ms(max(file_mod_time_ms)) AS last_modified,
    min(count(source_file)) OVER (PARTITION BY run_date) > 0 AS run_complete
FROM (SELECT DISTINCT run_date, registered.entity FROM landing_files, registered)
LEFT JOIN landing_files USING (run_date, entity)
GROUP BY run_date, entity
