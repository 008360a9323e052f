WITH labels(entity, column_name, label) AS (
    SELECT 'orders', 'order_status', order_status FROM newest_orders
    UNION ALL SELECT 'order_payments', 'payment_type', payment_type FROM newest_payments
    UNION ALL SELECT 'products', 'product_category_name', product_category_name FROM newest_products
    UNION ALL SELECT 'customers', 'customer_state', customer_state FROM newest_customers
    UNION ALL SELECT 'sellers', 'seller_state', seller_state FROM newest_sellers
)
SELECT *, first(label) OVER alike AS usual_label, first(row_count) OVER alike AS usual_row_count
FROM (SELECT *, count(*) AS row_count FROM labels GROUP BY ALL)
WINDOW alike AS (PARTITION BY entity, column_name, lower(trim(label)) ORDER BY row_count DESC, label)
QUALIFY label <> usual_label
