SELECT
    entity, count(key) AS key_count, count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
    coalesce(max(copies), 0) AS max_rows_per_key
FROM unnest(['customers', 'orders', 'order_items', 'order_payments', 'order_reviews', 'products', 'sellers'])
    AS listed(entity)
LEFT JOIN (
    SELECT entity, key, count(*) AS copies, count(DISTINCT raw_values) AS variants
    FROM entity_rows WHERE key IS NOT NULL GROUP BY entity, key
) USING (entity)
GROUP BY entity
