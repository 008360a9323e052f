SELECT
    CASE
        WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
        WHEN age > 1 THEN 'superseded'
        WHEN source_file IS NULL THEN 'no_order'
        WHEN NOT coalesce(year(purchase_ts) BETWEEN 2016 AND 2025, false) THEN 'off_calendar'
        WHEN price + freight_value IS NULL THEN 'no_amount'
        ELSE 'reported'
    END AS outcome,
    count(*) AS row_count,
    sum(price + freight_value)::DOUBLE AS amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY run_date DESC, ingested_at DESC) AS age
    FROM typed_items
) LEFT JOIN newest_orders USING (order_id)
GROUP BY outcome
