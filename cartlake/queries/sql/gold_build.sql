SELECT 'dim_date' AS table_name, DATE '2025-12-31' - DATE '2016-01-01' + 1 AS row_count,
    NULL::BIGINT AS date_count, NULL::DOUBLE AS total_amount
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM newest_products
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM newest_customers
UNION ALL SELECT 'dim_seller', count(*), NULL, NULL FROM newest_sellers
UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT date_key), sum(total) FROM sold_items
UNION ALL SELECT 'fact_logistics', count(*), count(DISTINCT date_key), NULL FROM order_deliveries
