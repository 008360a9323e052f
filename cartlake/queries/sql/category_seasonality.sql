WITH translations AS (
    SELECT product_category_name, product_category_name_english FROM bronze_category_translation
    QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY run_date DESC, ingested_at DESC) = 1
), named AS (
    SELECT coalesce(product_category_name_english, product_category_name, 'unknown') AS category_english,
        year(date_key)::INT AS year, month(date_key)::INT AS month, date_key, price,
        sum(price) OVER (PARTITION BY category_english, year, month) AS month_gmv
    FROM sold_items LEFT JOIN newest_products USING (product_id) LEFT JOIN translations USING (product_category_name)
    WHERE price IS NOT NULL AND year(date_key) BETWEEN 2016 AND 2025
)
SELECT category_english, year, count(*) AS item_count, sum(price)::DOUBLE AS gmv,
    sum(if(isodow(date_key) >= 6, price, 0))::DOUBLE AS weekend_gmv,
    sum(if(month >= 11, price, 0))::DOUBLE AS holiday_gmv,
    first(month ORDER BY month_gmv DESC, month) AS peak_month
FROM named
GROUP BY category_english, year
