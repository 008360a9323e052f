SELECT DISTINCT order_id, product_id FROM newest_items WHERE product_id IS NOT NULL
