SELECT * FROM typed_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY run_date DESC, ingested_at DESC) = 1
