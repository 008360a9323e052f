WITH old_orders AS (
    SELECT * FROM typed_orders WHERE run_date < '2018-07-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, ingested_at DESC) = 1
), old_items AS (
    SELECT * FROM typed_items WHERE run_date < '2018-07-01'
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY run_date DESC, ingested_at DESC) = 1
), pairs AS (
    SELECT
        n.date_key AS new_date, o.order_purchase_date AS old_date, o.order_id IS NOT NULL AS known,
        (n.customer_id, n.product_id, n.seller_id, n.order_status, n.price, n.freight_value) IS DISTINCT FROM
            (o.customer_id, o.product_id, o.seller_id, o.order_status, o.price, o.freight_value) AS differs
    FROM sold_items n
    LEFT JOIN (FROM old_items JOIN old_orders USING (order_id)) o
        ON o.order_id = n.order_id AND o.order_item_id = n.order_item_id
), placed AS (
    SELECT new_date AS date_key, known AND old_date IS NOT DISTINCT FROM new_date AS was_here, true AS is_here, *
    FROM pairs
    UNION ALL
    SELECT old_date, true, false, * FROM pairs WHERE known AND old_date IS DISTINCT FROM new_date
)
SELECT
    date_key,
    count(*) FILTER (was_here) AS rows_before,
    count(*) FILTER (NOT known) AS inserted,
    count(*) FILTER (known AND NOT was_here) AS moved_in,
    count(*) FILTER (NOT is_here) AS moved_out,
    count(*) FILTER (was_here AND is_here AND differs) AS updated,
    count(*) FILTER (is_here) AS rows_after
FROM placed
GROUP BY date_key
