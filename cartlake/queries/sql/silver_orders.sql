SELECT * EXCLUDE (run_date, ingested_at, source_file) FROM newest_orders
