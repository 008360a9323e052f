SELECT * FROM bronze_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY run_date DESC, ingested_at DESC) = 1
