WITH typed_columns(entity, column_name, position, kind) AS (VALUES
    ('orders', 'order_purchase_timestamp', 3, 'time'),
    ('orders', 'order_approved_at', 4, 'time'),
    ('orders', 'order_delivered_carrier_date', 5, 'time'),
    ('orders', 'order_delivered_customer_date', 6, 'time'),
    ('orders', 'order_estimated_delivery_date', 7, 'time'),
    ('order_items', 'shipping_limit_date', 3, 'time'),
    ('order_items', 'price', 4, 'number'),
    ('order_items', 'freight_value', 5, 'number'),
    ('order_payments', 'payment_installments', 2, 'whole'),
    ('order_payments', 'payment_value', 3, 'number'),
    ('order_reviews', 'review_score', 2, 'whole'),
    ('order_reviews', 'review_creation_date', 5, 'time'),
    ('order_reviews', 'review_answer_timestamp', 6, 'time'),
    ('products', 'product_name_lenght', 2, 'whole'),
    ('products', 'product_description_lenght', 3, 'whole'),
    ('products', 'product_photos_qty', 4, 'whole'),
    ('products', 'product_weight_g', 5, 'whole'),
    ('products', 'product_length_cm', 6, 'whole'),
    ('products', 'product_height_cm', 7, 'whole'),
    ('products', 'product_width_cm', 8, 'whole')
), judged AS (
    SELECT entity, column_name, run_date, trim(raw_values[position]) AS raw,
        raw IS NOT NULL AND CASE kind
            WHEN 'time' THEN try_cast(raw AS TIMESTAMP) IS NULL
            WHEN 'number' THEN NOT regexp_full_match(raw, '[+-]?(\d+\.?\d*|\.\d+)')
            ELSE NOT regexp_full_match(raw, '[+-]?\d+') OR try_cast(raw AS INT) IS NULL
        END AS unreadable
    FROM typed_columns LEFT JOIN entity_rows USING (entity)
)
SELECT entity, column_name, count(run_date) AS total_rows, count(run_date) - count(raw) AS null_values,
    count(*) FILTER (unreadable) AS unreadable_values, min(run_date) FILTER (unreadable) AS first_bad_run
FROM judged
GROUP BY entity, column_name
