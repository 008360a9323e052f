SELECT
    product_id, product_category_name, run_date, ingested_at,
    try_cast(replace(COLUMNS('_(lenght|qty|g|cm)$'), '.', 'x') AS INT)
FROM bronze_products
WHERE product_id IS NOT NULL
