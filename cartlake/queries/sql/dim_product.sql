SELECT product_id AS product_key, product_category_name AS category,
    weight_g, length_cm, height_cm, width_cm, volume_cm3, weight_class
FROM newest_products
