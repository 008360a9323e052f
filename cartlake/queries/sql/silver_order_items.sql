SELECT * EXCLUDE (run_date, ingested_at) REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value)
FROM newest_items
