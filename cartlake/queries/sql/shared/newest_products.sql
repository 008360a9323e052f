SELECT
    product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
    coalesce(product_weight_g, 0) AS weight_g,
    coalesce(product_length_cm, 0) AS length_cm,
    coalesce(product_height_cm, 0) AS height_cm,
    coalesce(product_width_cm, 0) AS width_cm,
    try_cast(length_cm::HUGEINT * height_cm * width_cm AS BIGINT) AS volume_cm3,
    CASE WHEN product_weight_g < 2000 THEN 'Light' WHEN product_weight_g < 10000 THEN 'Medium' ELSE 'Heavy' END
        AS weight_class
FROM typed_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run_date DESC, ingested_at DESC) = 1
