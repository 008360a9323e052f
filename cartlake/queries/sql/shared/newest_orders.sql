SELECT * FROM typed_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, ingested_at DESC) = 1
