SELECT * FROM bronze_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC, ingested_at DESC) = 1
