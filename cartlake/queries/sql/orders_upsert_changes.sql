WITH sides AS (
    SELECT order_id, run_date < '2018-01-01' AS is_target,
        struct_pack(customer_id, order_status, purchase_ts, approved_ts, shipped_ts, delivered_ts, estimated_ts) AS r
    FROM typed_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, is_target ORDER BY run_date DESC, ingested_at DESC) = 1
), paired AS (
    SELECT order_id, any_value(r) FILTER (is_target) AS stored, any_value(r) FILTER (NOT is_target) AS sent
    FROM sides
    GROUP BY order_id
)
SELECT
    order_id, merged.customer_id, merged.order_status, merged.purchase_ts, merged.delivered_ts,
    stored.order_status AS previous_status,
    CASE WHEN stored IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'kept'
        WHEN stored IS DISTINCT FROM sent THEN 'updated' ELSE 'unchanged' END AS change_type
FROM (SELECT *, coalesce(sent, stored) AS merged FROM paired)
